"""Queries that replay a table through a streaming job and return the job's final output."""

import time

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.pictures import pixel_sum, count_tumour_pixels, tumour_sum
from cohortfuse.functions.sql import aliased_columns
from cohortfuse.jobs.clinical import ingest_clinical
from cohortfuse.jobs.training import train_model
from cohortfuse.plans.clinical import NON_INDICATOR_COLUMNS, indicator_list_expr
from cohortfuse.plans.store import describe_records
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import GROUP_SCHEMAS, STREAM_COLUMNS
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import read_stores, read_table
from cohortfuse.streaming.imaging import StudyArrivals, VolumeRefresh
from cohortfuse.streaming.monitors import (
    CaseReadinessMonitor,
    CompletenessMonitor,
    EndpointMetricsMonitor,
)
from cohortfuse.streaming.puts import LatestRecords, PutIngest, Scoring
from cohortfuse.streaming.runner import replay_table


def _replay_as_stream(
    spark: SparkSession, tables: str, name: str, *columns: str
) -> DataFrame:
    column_types = {
        column: STREAM_COLUMNS[name][column]
        for column in columns or STREAM_COLUMNS[name]
    }
    return replay_table(
        spark,
        f"{tables}/{name}.parquet",
        new_folder(spark, f"replay-{name}"),
        column_types,
    )


def stream_put_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream puts into their feature groups exactly once and summarise the typed records appended."""
    job = PutIngest(spark, new_folder(spark, "put-ingest"))
    job.start(_replay_as_stream(spark, tables, "put_records")).awaitTermination()
    appended_df = describe_records(
        job.read(), "origin_no AS put_id", "eventtime", "api_invocation_time"
    )
    return appended_df.selectExpr("put_id", "* EXCEPT (put_id)")


def stream_put_existing_group(spark: SparkSession, tables: str) -> DataFrame:
    """Create the clinical group from the extract, then stream puts into it using its own feature definitions.

    Returns every put with its validation result and, if accepted, the appended record.
    """
    output_dir = new_folder(spark, "put-existing")
    ingest_clinical(
        read_table(spark, tables, "clinical_cases"),
        FeatureGroup(spark, f"{output_dir}/clinical"),
        time.time(),
    )
    job = PutIngest(spark, output_dir, new_groups={})
    job.start(_replay_as_stream(spark, tables, "put_records")).awaitTermination()
    records_df = job.read()["clinical"].filter("origin = 'put'")
    appended_df = records_df.selectExpr(
        *(
            "origin_no AS put_id",
            "'clinical' AS feature_group",
            "'ok' AS verdict",
            "case_id",
        ),
        f"{indicator_list_expr(records_df, 'value = 1')} AS indicators",
        f"{indicator_list_expr(records_df, 'value IS NULL')} AS null_indicators",
        *NON_INDICATOR_COLUMNS,
        "eventtime",
    )
    rejected_df = job.quarantine.read().select("put_id", "feature_group", "verdict")
    return appended_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_latest_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest record per id, updated incrementally as puts arrive."""
    job = LatestRecords(spark, new_folder(spark, "latest-records"))
    job.start(_replay_as_stream(spark, tables, "put_records")).awaitTermination()
    return describe_records(
        job.read(), "origin_no AS put_id", "eventtime", "api_invocation_time AS sent_at"
    )


def stream_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Count imaging group writes per 15-second window and flag when there are enough to start training."""
    job = CompletenessMonitor(spark, new_folder(spark, "completeness"))
    job.start(
        _replay_as_stream(spark, tables, "imaging_store", "write_time")
    ).awaitTermination()
    return job.read()


def stream_case_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cases with records in all three groups, and which group's record arrived last."""
    job = CaseReadinessMonitor(spark, new_folder(spark, "case-readiness"))
    streams_by_group = {
        group: _replay_as_stream(
            spark,
            tables,
            f"{group}_store",
            schema.record_id,
            "write_time",
            "is_deleted",
        )
        for group, schema in GROUP_SCHEMAS.items()
    }
    job.start(streams_by_group).awaitTermination()
    return job.read()


def stream_study_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise file arrivals per study, including when it first had enough slices and a segmentation."""
    job = StudyArrivals(spark, new_folder(spark, "study-arrivals"))
    metadata_columns = (
        "file_path",
        "subject",
        "study_uid",
        "modality",
        "sop_uid",
        "arrived_at",
    )
    job.start(
        _replay_as_stream(spark, tables, "scan_files", *metadata_columns)
    ).awaitTermination()
    return job.read()


def stream_volume_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the saved volumes as scan files arrive, then return totals for each volume."""
    job = VolumeRefresh(spark, new_folder(spark, "volume-refresh"))
    job.start(
        _replay_as_stream(spark, tables, "scan_files"),
        read_table(spark, tables, "seg_frames"),
    ).awaitTermination()
    agg_exprs = {
        "nz": "int(count(*))",
        "n_voxels": "sum(size(pixels) * size(pixels[0]))",
        "intensity_sum": f"sum({pixel_sum('pixels')})",
        "n_region": f"sum({count_tumour_pixels('mask')})",
        "region_sum": f"sum({tumour_sum('pixels', 'mask')})",
    }
    totals_df = job.volumes.slices().groupBy("subject").agg(*aliased_columns(agg_exprs))
    return (
        job.volumes.subjects().select("subject", "study_uid").join(totals_df, "subject")
    )


def stream_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model, then score each genomic put as it arrives."""
    stores = read_stores(spark, tables)
    model_folder = train_model(stores, new_folder(spark, "training")).model_folder
    job = Scoring(spark, new_folder(spark, "scoring"))
    job.start(
        _replay_as_stream(spark, tables, "put_records"), stores, model_folder
    ).awaitTermination()
    return job.read()


def stream_endpoint_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each deployed model's daily confusion counts, accuracy and malformed response count."""
    job = EndpointMetricsMonitor(spark, new_folder(spark, "endpoint-metrics"))
    job.start(_replay_as_stream(spark, tables, "endpoint_replies")).awaitTermination()
    return job.read()
