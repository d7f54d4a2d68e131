"""Queries on the feature groups and their put requests."""

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.times import utc_day_of_epoch
from cohortfuse.jobs.store import (
    append_puts,
    save_current_records,
    validate_puts,
    upsert_puts,
)
from cohortfuse.operators import puts, records
from cohortfuse.operators.basics import union_all
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import GROUP_SCHEMAS, VERSION_COLUMNS
from cohortfuse.sources.tables import read_stores, read_table


def describe_records(groups: records.Stores, *extra_exprs: str) -> DataFrame:
    """Union all groups, selecting the group name, record id, ``extra_exprs`` and populated value count."""
    return union_all(
        df.selectExpr(
            f"'{group}' AS feature_group",
            f"{records.record_id(df)} AS record_id",
            *extra_exprs,
            f"{records.populated_count_expr(df, list(GROUP_SCHEMAS[group].values))} AS n_values",
        )
        for group, df in groups.items()
    )


def store_feature_definitions(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each group's feature definitions from its schema and count the populated rows per feature."""
    return union_all(
        records.get_definitions_with_counts(store_df).selectExpr(
            f"'{group}' AS feature_group", "*"
        )
        for group, store_df in read_stores(spark, tables).items()
    )


def store_current_records(spark: SparkSession, tables: str) -> DataFrame:
    """Save the current record per id in each group and return the records with their version counts."""
    stores = read_stores(spark, tables)
    current_df = describe_records(
        save_current_records(stores, new_folder(spark, "current-records")),
        *VERSION_COLUMNS,
    )
    return current_df.join(
        records.count_versions(stores), ["feature_group", "record_id"]
    )


def store_record_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the current imaging records as the (feature name, string value) pairs used in put requests."""
    return records.encode_records(
        records.current_records(read_table(spark, tables, "imaging_store"))
    )


def put_record_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation result for each put. Rejected puts are quarantined in full."""
    validated_df = validate_puts(
        read_table(spark, tables, "put_records"), new_folder(spark, "put-validation")
    )
    return validated_df.selectExpr(
        "put_id",
        "feature_group",
        "verdict",
        "IF(verdict = 'ok', record_id, NULL) AS record_id",
    )


def put_record_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Return the values of the accepted puts, cast to the types in their group's schema."""
    puts_df = puts.deduplicate_puts(read_table(spark, tables, "put_records"))
    return puts.to_typed_values(puts.accepted(puts.validate(puts_df)))


def store_append_puts(spark: SparkSession, tables: str) -> DataFrame:
    """Append the accepted puts to copies of the groups, then count rows and ids per group and event date."""
    puts_df = read_table(spark, tables, "put_records")
    output_dir = new_folder(spark, "appended-groups")
    groups = {
        name: group.read()
        for name, group in append_puts(
            puts_df, read_stores(spark, tables), output_dir
        ).items()
    }
    agg_exprs = {
        "n_before": "count_if(origin != 'put')",
        "n_appended": "count_if(origin = 'put')",
        "n_after": "count(*)",
        "n_ids": "count(DISTINCT record_id)",
    }
    records_df = describe_records(
        groups, f"{utc_day_of_epoch('eventtime')} AS event_date", "origin"
    )
    return records_df.groupBy("feature_group", "event_date").agg(
        *aliased_columns(agg_exprs)
    )


def store_upsert_puts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the accepted puts into latest-record tables and return non-deleted records with their upsert action."""
    puts_df = read_table(spark, tables, "put_records")
    output_dir = new_folder(spark, "latest-records")
    latest_by_group = upsert_puts(puts_df, read_stores(spark, tables), output_dir)
    active_by_group = {
        group: df.filter("NOT is_deleted") for group, df in latest_by_group.items()
    }
    return describe_records(
        active_by_group,
        "action",
        "IF(origin = 'put', origin_no, NULL) AS put_id",
        "eventtime",
    )


def imaging_completeness_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether the imaging group has enough entries to start training."""
    return records.completeness(read_table(spark, tables, "imaging_store"))


def approx_store_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct record count per group, by month and overall."""
    return records.estimate_record_counts(read_stores(spark, tables))


def approx_store_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate write latency quantiles for each group."""
    return records.estimate_write_latency(read_stores(spark, tables))
