"""Append-only feature groups as tables: their definitions, their current records and their health.

The first column of such a table is the record id. Every write of a record is a row of its own.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from cohortfuse.functions.sql import (
    array_of,
    literal,
    literals,
    aliased_columns,
    quoted,
)
from cohortfuse.functions.times import utc_day
from cohortfuse.functions.values import finite_or_null
from cohortfuse.operators.basics import union_all
from cohortfuse.schemas import (
    METADATA_COLUMNS,
    EXPECTED_IMAGING_RECORDS,
    ORIGIN_COLUMNS,
    VERSION_COLUMNS,
    GroupSchema,
)

Stores = Mapping[str, DataFrame]

# How long training waits for records to become readable, in seconds.
WAIT_LIMIT_SECONDS = 900


def record_id(store: DataFrame) -> str:
    return store.columns[0]


def get_value_columns(store: DataFrame) -> list[str]:
    """The columns other than the id, the bookkeeping and the origin."""
    return [
        name
        for name in store.columns[1:]
        if name not in METADATA_COLUMNS + ORIGIN_COLUMNS
    ]


def infer_group_schema(store: DataFrame) -> GroupSchema:
    """What puts must look like to fit this store."""
    types = dict(store.dtypes)
    return GroupSchema(
        record_id(store), {name: types[name] for name in get_value_columns(store)}
    )


def conform_to_schema(records: DataFrame, schema: GroupSchema) -> DataFrame:
    """Records with the types of a group, and null for its values that they lack. Fractions are rounded to fit."""
    types, changes = dict(records.dtypes), {}
    for name, wanted in schema.values.items():
        if types.get(name) != wanted:
            value = quoted(name) if name in types else "NULL"
            rounded = (
                f"round({value})"
                if (types.get(name), wanted) == ("double", "bigint")
                else value
            )
            changes[name] = expr(f"try_cast({rounded} AS {wanted})")
    return records.withColumns(changes)


def version_order_expr(store: DataFrame) -> str:
    """SQL that orders the rows of one id. Rows written together are told apart by their origin."""
    return f"struct({', '.join(name for name in VERSION_COLUMNS + ORIGIN_COLUMNS if name in store.columns)})"


def get_latest_rows(
    store: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Each id's latest row, deletion markers included: the id and the given expressions, or all columns.

    This is an aggregation, so a much rewritten id is reduced in every task before the shuffle.
    """
    fields = ", ".join(map(quoted, store.columns[1:]) if columns is None else columns)
    latest = store.groupBy(record_id(store)).agg(
        expr(f"max_by(struct({fields}), {version_order_expr(store)}) AS latest")
    )
    return latest.select(record_id(store), "latest.*")


def current_records(
    store: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like ``latest_rows``, but without the ids whose latest row is a deletion."""
    if columns is None:
        return get_latest_rows(store).filter("NOT is_deleted")
    return (
        get_latest_rows(store, [*columns, "is_deleted"])
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def populated_count_expr(store: DataFrame, names: Sequence[str]) -> str:
    """SQL for how many of a row's columns hold a value. NaN and infinities do not."""
    types = dict(store.dtypes)
    counts = []
    for data_type in sorted({types[name] for name in names}):
        values = array_of(quoted(name) for name in names if types[name] == data_type)
        counts.append(
            f"size(filter({values}, v -> {_null_if_non_finite('v', data_type)} IS NOT NULL))"
        )
    return " + ".join(counts) or "0"


def _null_if_non_finite(column: str, data_type: str) -> str:
    return finite_or_null(column) if data_type in ("double", "float") else column


def feature_type(data_type: DataType) -> str:
    """The three types that a feature can have. Whatever is not a number is a String."""
    if isinstance(data_type, FractionalType):
        return "Fractional"
    return "Integral" if isinstance(data_type, IntegralType) else "String"


def build_feature_definitions(schema: StructType) -> list[dict]:
    """Name, position, role and type of what a writer supplies: the id, the values and the event time."""
    roles = {schema.names[0]: "record_id", "eventtime": "event_time"}
    return [
        {
            "feature_name": field.name,
            "position": position,
            "role": roles.get(field.name, "feature"),
            "feature_type": feature_type(field.dataType),
        }
        for position, field in enumerate(schema)
        if field.name in roles or field.name not in METADATA_COLUMNS + ORIGIN_COLUMNS
    ]


def get_definitions_with_counts(store: DataFrame) -> DataFrame:
    """The store's definitions, each with the number of rows that fill it."""
    types = dict(store.dtypes)
    definitions = array_of(
        f"""struct({literal(name)} AS feature_name, {position} AS position, '{role}' AS role,
            '{kind}' AS feature_type, count({_null_if_non_finite(quoted(name), types[name])}) AS n_filled)"""
        for name, position, role, kind in map(
            dict.values, build_feature_definitions(store.schema)
        )
    )
    return store.selectExpr(f"{definitions} AS definitions").selectExpr(
        "inline(definitions)"
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Records as name and text pairs, without absent values. Doubles keep every digit."""
    types = dict(records.dtypes)
    definitions = build_feature_definitions(records.schema)
    names = [definition["feature_name"] for definition in definitions]
    texts = array_of(
        f"CAST({_null_if_non_finite(quoted(name), types[name])} AS STRING)"
        for name in names
    )
    positions = array_of(str(definition["position"]) for definition in definitions)
    is_fractional = array_of(
        str(definition["feature_type"] == "Fractional") for definition in definitions
    )
    return (
        records.selectExpr(
            record_id(records), f"posexplode({texts}) AS (place, value_as_string)"
        )
        .filter("value_as_string IS NOT NULL")
        .selectExpr(
            record_id(records),
            f"array({literals(names)})[place] AS feature_name",
            f"{positions}[place] AS position",
            "value_as_string",
            f"IF({is_fractional}[place], try_cast(value_as_string AS DOUBLE), NULL) AS read_back",
        )
    )


def completeness(
    store: DataFrame, expected: int = EXPECTED_IMAGING_RECORDS
) -> DataFrame:
    """One row: whether the store has the expected number of entries, and how many ids they really cover."""
    per_id = store.groupBy(record_id(store)).agg(
        *aliased_columns(
            {
                "n": f"count({record_id(store)})",
                "deleted": f"max_by(is_deleted, {version_order_expr(store)})",
            }
        )
    )
    return per_id.filter("n > 0").selectExpr(
        "coalesce(sum(n), 0) AS n_entries",
        f"{expected}L AS expected",
        f"coalesce(sum(n), 0) >= {expected} AS complete",
        "count(*) AS n_subjects",
        "count_if(NOT deleted) AS n_current",
    )


def _union_record_versions(stores: Stores) -> DataFrame:
    return union_all(
        store.selectExpr(
            f"{literal(group)} AS feature_group",
            f"{record_id(store)} AS record_id",
            *VERSION_COLUMNS,
        )
        for group, store in stores.items()
    )


def count_versions(stores: Stores) -> DataFrame:
    """How many versions each id has in each group; copies count once."""
    return (
        _union_record_versions(stores)
        .distinct()
        .groupBy("feature_group", "record_id")
        .agg(expr("count(*) AS n_versions"))
    )


def estimate_record_counts(stores: Stores) -> DataFrame:
    """Rows and estimated distinct ids per group, by UTC month of writing and over all months.

    The monthly HyperLogLog sketches (standard error under 1%) are merged for the total.
    """
    months = (
        _union_record_versions(stores)
        .groupBy(
            "feature_group", expr(f"trunc({utc_day('write_time')}, 'MONTH') AS month")
        )
        .agg(
            *aliased_columns(
                {"n_rows": "count(*)", "ids": "hll_sketch_agg(xxhash64(record_id), 14)"}
            )
        )
    )
    return (
        months.selectExpr(
            "*", "explode(array(left(CAST(month AS STRING), 7), 'all')) AS period"
        )
        .groupBy("feature_group", "period")
        .agg(
            *aliased_columns(
                {
                    "n_rows": "sum(n_rows)",
                    "n_ids": "hll_sketch_estimate(hll_union_agg(ids))",
                }
            )
        )
    )


def estimate_write_latency(
    stores: Stores, limit: float = WAIT_LIMIT_SECONDS
) -> DataFrame:
    """Per group, estimated quantiles of the seconds between the request to write a row and its storing."""
    delays = _union_record_versions(stores).selectExpr(
        "feature_group",
        "(unix_micros(write_time) - unix_micros(api_invocation_time)) / 1e6 AS delay",
    )
    summary = {
        "n": "count(*)",
        "n_over_limit": f"count_if(delay > {limit})",
        "quantiles": "approx_percentile(delay, array(0.5, 0.95, 0.99), 10000)",
        "max_delay": "max(delay)",
    }
    return (
        delays.groupBy("feature_group")
        .agg(*aliased_columns(summary))
        .selectExpr(
            "feature_group",
            "n",
            "n_over_limit",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
            "max_delay",
        )
    )
