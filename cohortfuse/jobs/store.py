"""Apply put requests to the feature groups and maintain their latest-record tables."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortfuse.operators.puts import (
    accepted,
    get_latest_puts,
    rejected,
    to_typed_records,
    validate,
    deduplicate_puts,
)
from cohortfuse.operators.records import (
    Stores,
    current_records,
    infer_group_schema,
    get_latest_rows,
    record_id,
)
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import GROUP_SCHEMAS, GroupSchema
from cohortfuse.sources.feature_group import FeatureGroup, with_metadata_columns
from cohortfuse.sources.tables import KeyedTable, LoadTable, save_table

# On an event time tie, a put replaces the existing row unless that row came from a put sent no earlier.
_UPSERT_CONDITION = """held IS NULL OR eventtime > held.eventtime OR eventtime = held.eventtime AND (held.origin != 'put'
    OR struct(api_invocation_time, origin_no) > struct(held.api_invocation_time, held.origin_no))"""


def _for_each_group(stores: Stores, func: Callable[[str], Any]) -> dict[str, Any]:
    spark = next(iter(stores.values())).sparkSession
    return dict(
        zip(
            stores, run_concurrently(spark, *(partial(func, group) for group in stores))
        )
    )


def save_current_records(stores: Stores, output: str) -> dict[str, DataFrame]:
    """Write each group's current records to ``output/<group>``."""
    return _for_each_group(
        stores,
        lambda group: save_table(current_records(stores[group]), f"{output}/{group}"),
    )


def validate_puts(
    puts: DataFrame, output: str, schemas: Mapping[str, GroupSchema] = GROUP_SCHEMAS
) -> DataFrame:
    """Judge each put once. Rejected puts that are not there yet are added to ``output/rejected_puts``."""
    validated = checkpoint(validate(deduplicate_puts(puts), schemas))
    quarantine = LoadTable(puts.sparkSession, f"{output}/rejected_puts")
    invalid = rejected(validated)
    quarantine.append(
        invalid.join(quarantine.read(), "put_id", "left_anti")
        if quarantine.loads()
        else invalid
    )
    return validated


def append_puts(
    puts: DataFrame, stores: Stores, output: str
) -> dict[str, FeatureGroup]:
    """Append accepted puts to the feature groups at ``output/<group>``, which are initialised from the stores.

    The job is idempotent: no put is appended twice, even after an interrupted run.
    """
    schemas = {group: infer_group_schema(store) for group, store in stores.items()}
    groups = {
        group: FeatureGroup(puts.sparkSession, f"{output}/{group}") for group in stores
    }
    validated, _ = run_concurrently(
        puts.sparkSession,
        lambda: validate_puts(puts, output, schemas),
        lambda: _for_each_group(
            stores, lambda group: groups[group].append(stores[group], load=0)
        ),
    )
    _for_each_group(
        stores,
        lambda group: groups[group].append_new(
            to_typed_records(accepted(validated), group, schemas)
        ),
    )
    return groups


def upsert_puts(puts: DataFrame, stores: Stores, output: str) -> dict[str, DataFrame]:
    """Upsert accepted puts into the latest-record tables at ``output/<group>``, and return those tables.

    The tables are initialised from the latest rows of the stores. Tombstones are retained so that an older put
    cannot restore a deleted record. ``action`` is the last operation on a row: 'kept', 'inserted' or 'updated'.
    """
    schemas = {group: infer_group_schema(store) for group, store in stores.items()}
    tables = {
        group: KeyedTable(
            puts.sparkSession, f"{output}/{group}", [record_id(stores[group])]
        )
        for group in stores
    }

    def initialise_table(group: str) -> None:
        tables[group].upsert(
            with_metadata_columns(get_latest_rows(stores[group])).withColumn(
                "action", lit("kept")
            ),
            load=0,
        )

    def upsert_group(group: str) -> DataFrame:
        key = schemas[group].record_id
        table = tables[group]
        version_expr = (
            "struct(eventtime, api_invocation_time, origin, origin_no, is_deleted)"
        )
        existing = table.read().selectExpr(key, f"{version_expr} AS held")
        updates = (
            with_metadata_columns(to_typed_records(latest_puts, group, schemas))
            .join(existing, key, "left")
            .filter(_UPSERT_CONDITION)
        )
        table.upsert(
            updates.selectExpr(
                "* EXCEPT (held)",
                "IF(NOT held.is_deleted, 'updated', 'inserted') AS action",
            )
        )
        return table.read()

    latest_puts, _ = run_concurrently(
        puts.sparkSession,
        lambda: get_latest_puts(accepted(validate_puts(puts, output, schemas))),
        lambda: _for_each_group(stores, initialise_table),
    )
    return _for_each_group(stores, upsert_group)
