"""Helpers for reading tables as streams and starting streaming queries with idempotent batch writers."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortfuse.functions.sql import quoted
from cohortfuse.sources.files import publish_atomically, scratch_folder, get_total_bytes

BatchWriter = Callable[[DataFrame, int], None]

# Cap the micro-batch size regardless of the backlog, which bounds the work lost if the query is interrupted.
MAX_BATCH_BYTES = 64 * 1024**3


def _build_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, using the declared columns (see ``STREAM_COLUMNS``)."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(_build_schema_ddl(columns))
        .options(**rate_limit)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    path: str,
    staging_path: str,
    columns: Mapping[str, str],
    num_batches: int = 3,
) -> DataFrame:
    """Replay the declared columns of a static table as a stream, to backfill a streaming job's output.

    Targets ``num_batches`` micro-batches, or more if they would exceed ``MAX_BATCH_BYTES``. Batches consist of whole
    files, so a table with too few files is first repartitioned and written to ``staging_path``.
    """
    reader = spark.read.schema(_build_schema_ddl(columns))
    df = reader.parquet(path)
    if len(df.inputFiles()) < num_batches:
        num_partitions = num_batches * max(df.rdd.getNumPartitions(), 1)
        publish_atomically(
            spark,
            staging_path,
            lambda folder: df.repartition(num_partitions)
            .write.mode("append")
            .parquet(folder),
        )
        path, df = staging_path, reader.parquet(staging_path)
    is_large = get_total_bytes(spark, path) > num_batches * MAX_BATCH_BYTES
    return watch_folder(
        spark,
        path,
        columns,
        None if is_large else math.ceil(len(df.inputFiles()) / num_batches),
    )


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, by default, processes the available input and stops.

    Each micro-batch contains the new or updated rows. The checkpoint is stored in ``output/progress``. On restart,
    an unfinished batch is replayed with the same batch id, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output}/progress")


def start_stateful(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``start``, but for a stateful stream that aggregates or deduplicates.

    Evaluating a micro-batch updates the state, so each batch is materialised exactly once to a temporary table. The
    writer can then read it repeatedly or, after a restart, skip it entirely. The writer also runs in the job's own
    session, where adaptive query execution is not disabled.

    None of these jobs drop late rows, so state never expires. ``build_session`` therefore stores it in RocksDB.
    """
    spark = stream_df.sparkSession

    def stage_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark, "batch") as folder:
            batch_df.write.parquet(folder)
            write_batch(spark.read.schema(batch_df.schema).parquet(folder), batch_id)

    return start(stream_df, stage_and_write, output, interval)
