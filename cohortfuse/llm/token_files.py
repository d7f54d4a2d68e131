"""Store a corpus as entropy-coded token ids, sorted by document id.

A token folder contains ``data/*.rans`` and the Parquet table ``checkpoints``. Each file consists of the magic bytes
followed by sections, each prefixed with its size and CRC-32. The first section is the frequency table for all token
ids in the file. The rest are blocks of whole documents, which can be decoded independently given that table:

    header | document ids | token counts | coder states | encoded words

A checkpoint records a block's location, document id range and global token offset, so any number of tasks can decode
one file in parallel. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from cohortfuse.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    from_bytes,
    list_offsets,
    chunk_row_ranges,
)
from cohortfuse.llm.pre_tokens import make_tokenizer_factory
from cohortfuse.llm.rans import FrequencyTable
from cohortfuse.llm.tasks import (
    WorkerSingleton,
    attempt_file_name,
    column,
    slices,
    text_column,
)
from cohortfuse.llm.word_table import IdCache
from cohortfuse.operators.skew import with_running_total
from cohortfuse.runtime import checkpoint
from cohortfuse.sources import files, task_files

BLOCK_TOKENS = 1 << 20
# A file's token ids are buffered in memory (32 MB) until their frequencies have been counted.
FILE_TOKENS = 1 << 23
_BLOCKS_PER_TASK = 16
# Length of the text prefix in the range partitioning key, which lets a skewed id be split across partitions.
_RANGE_BOUND_CHARS = 64

_MAGIC = b"TOKRANS1"
_SECTION, _SECTION_SIZE = "<QI", 12
# Document count, number of leading null document ids, lane count, and CRC-32 of the token ids as 32-bit integers.
_BLOCK_HEADER, _BLOCK_HEADER_SIZE = "<4I", 16
_CHECKPOINT_NUMBERS = (
    "part",
    "offset",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_CHECKPOINT_SCHEMA = "file string, " + ", ".join(
    f"{name} long" for name in _CHECKPOINT_NUMBERS
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new folder.

    Texts are range-partitioned by document id in a single shuffle; tokens are written without being shuffled. A null
    or empty text produces only ``end_id``. Every row is written: null ids sort first, and rows with duplicate ids
    are ordered by text. The output is complete once the checkpoints table has been written.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/checkpoints"):
        raise FileExistsError(f"{folder} already holds token files")
    cache = WorkerSingleton(
        spark, _build_id_cache, make_tokenizer_factory(tokenizer_file)
    )
    data_uri = files.as_uri(spark, f"{folder}/data")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, file_docs in enumerate(
            _group_into_files(_tokenize_batches(batches, cache, end_id), file_tokens)
        ):
            yield _write_file(
                data_uri,
                attempt_file_name(file_index, ".rans"),
                file_docs,
                block_tokens,
            )

    texts = documents.select(
        column(doc_id).cast("long").alias("doc_id"), text_column(text).alias("text")
    )
    partitioned_df = texts.repartitionByRange(
        "doc_id", substring("text", 1, _RANGE_BOUND_CHARS)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    blocks = checkpoint(sorted_df.mapInArrow(write_partition, _CHECKPOINT_SCHEMA))
    cumulative_df = with_running_total(
        blocks, [], ["part", "file", "offset"], "part", "n_tokens", "end"
    )
    cumulative_df.selectExpr(
        "* EXCEPT (part, end)", "end - n_tokens AS start"
    ).write.parquet(f"{folder}/checkpoints")


def read_token_files(
    spark: SparkSession,
    folder: str,
    id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is set. With ``id_range`` (inclusive),
    only blocks that overlap that range of document ids are read. A checksum mismatch fails the job.
    """
    blocks = spark.read.parquet(f"{folder}/checkpoints")
    if id_range:
        blocks = blocks.filter(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )
    num_blocks = blocks.count()
    num_partitions = max(
        1,
        num_blocks // _BLOCKS_PER_TASK,
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )
    read_partition = partial(
        _read_blocks, files.as_uri(spark, f"{folder}/data"), packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    documents = (
        blocks.select("file", "offset", "start")
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )
    return documents.filter(col("doc_id").between(*id_range)) if id_range else documents


def _build_id_cache(recipe) -> IdCache:
    tokenizer = recipe()
    return IdCache(tokenizer.cut, tokenizer.encode)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], cache: WorkerSingleton, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            token_lists = cache.get().ids(batch["text"][row_slice])
            offsets = list_offsets(token_lists)
            with_end_id = as_lists(
                np.insert(token_lists.flatten().to_numpy(), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.arange(row_slice.start, row_slice.stop)
                    ),
                    "ids": with_end_id,
                }
            )


def _group_into_files(
    batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.Table]:
    buffer, num_tokens = [], 0
    for batch in batches:
        offsets = list_offsets(batch["ids"])
        for start, end in chunk_row_ranges(offsets, file_tokens):
            buffer.append(batch[start:end])
            num_tokens += offsets[end] - offsets[start]
            if num_tokens >= file_tokens:
                yield pa.Table.from_batches(buffer)
                buffer, num_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(
    folder: str, file_name: str, documents: pa.Table, block_tokens: int
) -> pa.RecordBatch:
    """Write one file and return its checkpoints."""
    chunks = [chunk.flatten().to_numpy() for chunk in documents["ids"].chunks]
    vocab_size = max(chunk.max() for chunk in chunks) + 1
    freq_table = FrequencyTable.from_counts(
        sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)
    )
    offsets = list_offsets(documents["ids"])
    partition_id = TaskContext.get().partitionId()
    checkpoints = []
    with task_files.replacing(folder, file_name) as stream:
        stream.write(_MAGIC + _encode_section(freq_table.to_bytes()))
        for start, end in chunk_row_ranges(offsets, block_tokens):
            doc_ids, token_lists = (
                values.combine_chunks() for values in documents[start:end].columns
            )
            non_null_ids = doc_ids.drop_null().to_pylist() or [None]
            checkpoints.append(
                (
                    partition_id,
                    stream.tell(),
                    non_null_ids[0],
                    non_null_ids[-1],
                    end - start,
                    offsets[end] - offsets[start],
                )
            )
            stream.write(
                _encode_section(_encode_block(freq_table, doc_ids, token_lists))
            )
    numeric_columns = [pa.array(values, pa.int64()) for values in zip(*checkpoints)]
    return pa.record_batch(
        [pa.repeat(file_name, len(checkpoints)), *numeric_columns],
        ["file", *_CHECKPOINT_NUMBERS],
    )


def _read_blocks(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    load_freq_table = lru_cache(1)(
        lambda file_name: FrequencyTable.from_bytes(
            _read_section(folder, file_name, len(_MAGIC))
        )
    )
    for batch in batches:
        for block in batch.sort_by("start").to_pylist():
            content = _read_section(folder, block["file"], block["offset"])
            doc_ids, offsets, token_ids = _decode_block(
                load_freq_table(block["file"]), content
            )
            ids_column = (
                from_bytes(token_ids, 4 * offsets, pa.binary())
                if packed
                else as_lists(token_ids, offsets)
            )
            starts = block["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "ids": ids_column,
                }
            )


def _encode_section(content: bytes) -> bytes:
    return struct.pack(_SECTION, len(content), zlib.crc32(content)) + content


def _read_section(folder: str, file_name: str, offset: int) -> bytes:
    with task_files.open_input_file(folder, file_name) as stream:
        size, checksum = struct.unpack(_SECTION, stream.read_at(_SECTION_SIZE, offset))
        content = stream.read_at(min(size, stream.size()), offset + _SECTION_SIZE)
    if zlib.crc32(content) != checksum:
        raise ValueError(f"{file_name} fails its checksum at byte {offset}.")
    return content


def _encode_block(
    freq_table: FrequencyTable, doc_ids: pa.Array, token_lists: pa.ListArray
) -> bytes:
    token_ids = token_lists.flatten().to_numpy().astype("<i4", copy=False)
    states, words = freq_table.encode(token_ids)
    header = struct.pack(
        _BLOCK_HEADER,
        len(doc_ids),
        doc_ids.null_count,
        len(states),
        zlib.crc32(token_ids),
    )
    doc_metadata = np.concatenate(
        [doc_ids.fill_null(0).to_numpy(), np.diff(list_offsets(token_lists))]
    ).astype("<i8")
    return b"".join([header, doc_metadata, states, words])


def _decode_block(
    freq_table: FrequencyTable, content: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    num_docs, num_null_ids, num_lanes, checksum = struct.unpack_from(
        _BLOCK_HEADER, content
    )
    metadata = np.frombuffer(
        content, "<i8", 2 * num_docs + num_lanes, _BLOCK_HEADER_SIZE
    )
    doc_ids, lengths, states = np.split(metadata, [num_docs, 2 * num_docs])
    words = np.frombuffer(content, "<u4", offset=_BLOCK_HEADER_SIZE + metadata.nbytes)
    token_ids = freq_table.decode(states.view("<u8"), words, lengths.sum())
    if zlib.crc32(token_ids) != checksum:
        raise ValueError("The decoded ids of a block fail their checksum.")
    return (
        pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
        lengths_to_offsets(lengths),
        token_ids,
    )
