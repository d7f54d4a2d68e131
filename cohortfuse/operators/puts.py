"""Validate and parse puts: single-record writes whose ID, event time and values arrive as name/value strings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import literal, literals, evaluate_once, quoted
from cohortfuse.functions.values import integer, missing_to_null, number
from cohortfuse.schemas import GROUP_SCHEMAS, GroupSchema

# Event times at or above this limit are assumed to be in milliseconds or otherwise invalid.
MAX_EVENTTIME = 4e9

# Sort key for last-write-wins resolution of multiple puts to the same record.
PUT_ORDER = "struct(eventtime, sent_at, put_id)"


def _field_type_expr(schemas: Mapping[str, GroupSchema]) -> str:
    """Return a SQL expression mapping ``name`` in the put's group to 'id', 'time', a value column's type, or null."""
    branches = ["WHEN name = 'eventtime' THEN 'time'"]
    for group, schema in schemas.items():
        names_by_type = {"id": [schema.record_id]}
        for name, data_type in schema.values.items():
            names_by_type.setdefault(data_type, []).append(name)
        type_branches = " ".join(
            f"WHEN name IN ({literals(names)}) THEN '{field_type}'"
            for field_type, names in names_by_type.items()
        )
        branches.append(
            f"WHEN feature_group = {literal(group)} THEN CASE {type_branches} END"
        )
    return f"CASE {' '.join(branches)} END"


def deduplicate_puts(puts: DataFrame) -> DataFrame:
    """Deduplicate by ``put_id``. Streaming state retains every ID because retries can arrive arbitrarily late."""
    return puts.dropDuplicates(["put_id"])


def validate(
    puts: DataFrame, schemas: Mapping[str, GroupSchema] = GROUP_SCHEMAS
) -> DataFrame:
    """Validate each put against its feature group's schema, without a shuffle.

    Adds ``verdict`` ('ok' or the first validation error), ``record_id``, ``eventtime``, and ``values``: the name,
    type (``kind``) and ``text`` of each value column that the put populates.
    """
    fields_expr = f"""zip_with(
        transform(entries.feature_name, name -> lower(name)),
        entries.value_as_string,
        (name, text) -> struct(name AS name, {_field_type_expr(schemas)} AS kind, {missing_to_null("text")} AS text))"""
    is_unparseable = f"""CASE v.kind WHEN 'double' THEN {number("v.text")} IS NULL
        WHEN 'bigint' THEN {integer("v.text")} IS NULL ELSE false END"""
    verdict_expr = f"""CASE
        WHEN NOT array_contains(array({literals(schemas)})::array<string>, feature_group) THEN 'unknown_group'
        WHEN exists(fields, f -> f.kind IS NULL) OR size(array_distinct(fields.name)) < size(fields)
            THEN 'bad_name'
        WHEN record_id IS NULL THEN 'no_id'
        WHEN eventtime IS NULL OR eventtime < 0 OR eventtime >= {MAX_EVENTTIME}D THEN 'bad_time'
        WHEN exists(`values`, v -> {is_unparseable}) THEN 'bad_value'
        ELSE 'ok' END"""
    return (
        puts.selectExpr("*", f"{evaluate_once(fields_expr)} AS fields")
        .selectExpr(
            "*",
            "get(filter(fields, f -> f.kind = 'id'), 0).text AS record_id",
            f"get(transform(filter(fields, f -> f.kind = 'time'), f -> {number('f.text')}), 0) AS eventtime",
            "filter(fields, f -> f.kind NOT IN ('id', 'time') AND f.text IS NOT NULL) AS `values`",
        )
        .selectExpr("* EXCEPT (fields)", f"{evaluate_once(verdict_expr)} AS verdict")
    )


def accepted(validated_puts: DataFrame) -> DataFrame:
    """Return the valid puts, with parsed ``values`` in place of the raw entries."""
    return validated_puts.filter("verdict = 'ok'").drop("entries", "verdict")


def rejected(validated_puts: DataFrame) -> DataFrame:
    """Return the invalid puts with their original payload and ``verdict``."""
    return validated_puts.filter("verdict != 'ok'").select(
        "put_id", "feature_group", "sent_at", "entries", "verdict"
    )


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest of the accepted puts for each record. Supports batch and streaming input."""
    latest_put = expr(
        f"max_by(struct(put_id, sent_at, eventtime, `values`), {PUT_ORDER}) AS best"
    )
    return (
        puts.groupBy("feature_group", "record_id")
        .agg(latest_put)
        .select("feature_group", "record_id", "best.*")
    )


def to_typed_values(puts: DataFrame) -> DataFrame:
    """Explode accepted puts into one row per value, stored in the column for its data type."""
    return puts.selectExpr(
        "put_id", "feature_group", "record_id", "eventtime", "inline(`values`)"
    ).selectExpr(
        "put_id",
        "name AS feature_name",
        "feature_group",
        "record_id",
        "eventtime",
        "IF(kind = 'bigint', try_cast(text AS BIGINT), NULL) AS integral_value",
        "IF(kind = 'double', try_cast(text AS DOUBLE), NULL) AS fractional_value",
        "IF(kind = 'string', text, NULL) AS string_value",
    )


def to_typed_records(
    puts: DataFrame, group: str, schemas: Mapping[str, GroupSchema] = GROUP_SCHEMAS
) -> DataFrame:
    """Convert a feature group's accepted puts to typed records, with null for omitted values."""
    schema = schemas[group]
    return (
        puts.filter(f"feature_group = {literal(group)}")
        .selectExpr("*", "map_from_arrays(`values`.name, `values`.text) AS texts")
        .selectExpr(
            f"record_id AS {quoted(schema.record_id)}",
            *(
                f"try_cast(texts[{literal(name)}] AS {data_type}) AS {quoted(name)}"
                for name, data_type in schema.values.items()
            ),
            "eventtime",
            "sent_at AS api_invocation_time",
            "'put' AS origin",
            "put_id AS origin_no",
        )
    )
