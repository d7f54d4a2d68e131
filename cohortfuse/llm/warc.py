"""Read and write web archives as seekable Zstandard bundles of WARC records.

An archive contains ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each record id to its bundle,
frame and offset within that frame. Each frame contains many whole records, which compress far better together than
individually, and reading a record requires decompressing only one frame.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_list, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cohortfuse.llm.seekable import FrameReader, FrameWriter
from cohortfuse.llm.tasks import attempt_file_name, column, slices
from cohortfuse.llm.warc_records import format_record, parse_record
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.runtime import checkpoint
from cohortfuse.sources import files, task_files

FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 1024 * 1024 * 1024
_FRAMES_PER_TASK = 64

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_bytes: int = 1000,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    level: int = 3,
) -> None:
    """Write one record per row to a new archive, with the page's UTF-8 encoded HTML as the payload.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Null HTML becomes an empty payload. A null or empty URL is stored as
    ``about:blank``; whitespace and non-ASCII characters in URLs are percent-encoded. Rows with a null id are always
    responses, as are all rows that tie for the largest id. Duplicate rows produce duplicate records. The archive is
    complete once its index has been written.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    payloads = pages.select(
        column(page_id).cast("long").alias("page_id"),
        column(url).cast("string").alias("url"),
        coalesce(column(html).cast("binary"), lit(b"")).alias("payload"),
    )
    # Use SHA-256 as the deduplication key, because SHA-1 collisions can be crafted.
    keyed_df = payloads.selectExpr(
        "*",
        f"IF(length(payload) >= {revisit_bytes}, unhex(sha2(payload, 256)), NULL) AS key",
    )
    originals = (
        keyed_df.where(f"length(payload) >= {revisit_bytes} AND page_id IS NOT NULL")
        .groupBy("key")
        .agg(
            expr("max(struct(page_id, url)) AS original"),
            expr("min(page_id) AS least_id"),
        )
        .where("least_id < original.page_id")
        .drop("least_id")
    )
    records = broadcast_or_salted_join(
        keyed_df, originals, "key", spread_by="page_id, url", how="left"
    ).selectExpr(
        "page_id",
        "url",
        "length(payload) AS size",
        "sha1(payload) AS digest",
        "IF(page_id < original.page_id, original, NULL) AS original",
        "IF(page_id < original.page_id, NULL, payload) AS payload",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles_uri = files.as_uri(spark, f"{folder}/bundles")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_bundles(
            _pack_frames(batches, date, frame_bytes), bundles_uri, bundle_bytes, level
        )

    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse all records from the bundles. A checksum mismatch fails the job.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) always describe the full payload. A revisit has a null
    ``payload``, and references its response by page id in ``refers_to`` and by record id in ``refers_to_record``.
    """
    frames = read_index(spark, folder).where("offset = 0")
    return _read_frames(
        frames.selectExpr("bundle", "frame", "CAST(NULL AS array<long>) AS offsets"),
        folder,
    )


def fetch_records(
    requested_ids: DataFrame, folder: str, record_id: str = "record_id"
) -> DataFrame:
    """Look up records by id, reading only the frames that contain them. The schema matches ``read_archive``.

    Null and unknown ids are ignored, and requested ids are deduplicated.
    """
    distinct_ids = requested_ids.select(column(record_id).alias("record_id")).distinct()
    index_entries = read_index(requested_ids.sparkSession, folder).join(
        distinct_ids, "record_id", "left_semi"
    )
    return _read_frames(
        index_entries.groupBy("bundle", "frame").agg(
            collect_list("offset").alias("offsets")
        ),
        folder,
    )


def _pack_frames(
    batches: Iterable[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each frame's uncompressed content with the index entries for its records."""
    content, index_entries = bytearray(), []
    for batch in batches:
        for page in chain.from_iterable(
            batch[row_slice].to_pylist() for row_slice in slices(batch["payload"])
        ):
            record_id, record = format_record(page, date)
            byte_range = {"offset": len(content), "length": len(record)}
            index_entries.append(
                {"record_id": record_id, "page_id": page["page_id"]} | byte_range
            )
            content += record
            if len(content) >= frame_bytes:
                yield content, index_entries
                content, index_entries = bytearray(), []
    if index_entries:
        yield content, index_entries


def _write_bundles(
    frames: Iterator, folder: str, bundle_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    for bundle_index, first_frame in enumerate(frames):
        file_name = attempt_file_name(bundle_index, ".warc.zst")
        with task_files.replacing(folder, file_name) as stream:
            writer = FrameWriter(stream, level)
            for content, index_entries in chain([first_frame], frames):
                frame_location = {"bundle": file_name, "frame": writer.add(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | frame_location for entry in index_entries], _INDEX_SCHEMA
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(frames: DataFrame, folder: str) -> DataFrame:
    """Read frames in contiguous range partitions, so that parallelism does not depend on the number of bundles."""
    spark = frames.sparkSession
    frames = checkpoint(frames)
    num_frames = frames.count()
    num_partitions = max(
        1,
        num_frames // _FRAMES_PER_TASK,
        min(num_frames, spark.sparkContext.defaultParallelism),
    )
    partitioned_df = frames.repartitionByRange(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    parse_partition = partial(_parse_frames, files.as_uri(spark, f"{folder}/bundles"))
    return partitioned_df.mapInArrow(
        parse_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _parse_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, frames in groupby(requests, itemgetter("bundle")):
        with task_files.open_input_file(folder, bundle) as stream:
            reader = FrameReader(stream)
            for frame in frames:
                records = _parse_records(reader.read(frame["frame"]), frame["offsets"])
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _parse_records(content: bytes, offsets: list[int] | None) -> list[dict]:
    """Parse the records at the given offsets in a frame, or all records if ``offsets`` is None."""
    if offsets is not None:
        return [parse_record(content, offset)[0] for offset in offsets]
    records, offset = [], 0
    while offset < len(content):
        record, offset = parse_record(content, offset)
        records.append(record)
    return records
