"""Shared helpers for the operators' Python tasks: bounded batches, per-worker state and output file names."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from cohortfuse.functions.sql import quoted
from cohortfuse.llm.arrays import as_bytes, list_offsets, chunk_row_ranges

# Target slice size in bytes. Kernels allocate temporary arrays tens of times larger than their input.
SLICE_SIZE = 1024 * 1024


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains a dot."""
    return expr(quoted(name))


def text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so that a malformed row cannot fail the job."""
    return make_valid_utf8(column(name).cast("string"))


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array at row boundaries into slices of about ``SLICE_SIZE`` bytes or elements."""
    offsets = (
        list_offsets(values) if pa.types.is_list(values.type) else as_bytes(values)[1]
    )
    return (slice(*row_range) for row_range in chunk_row_ranges(offsets, SLICE_SIZE))


def apply_in_slices(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, input_col: Column
) -> Column:
    """Apply an Arrow kernel to a string or list column, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slices(batch):
                yield kernel(batch[rows])

    return arrow_udf(apply, return_type)(input_col)


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The instance is cached in the worker's copy of the broadcast, so Spark frees it when the worker moves on to other
    work. Eviction is safe: the instance is rebuilt on the next access.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args):
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self):
        cache = self._broadcast.value
        if "built" not in cache:
            factory, args = pickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
        return cache["built"]


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return an output file name that is unique to the current task attempt.

    Writers record their files in a manifest table that Spark commits. Readers use that manifest, so they never see
    orphaned files from failed or speculative attempts.
    """
    context = TaskContext.get()
    return f"part-{context.partitionId():06}-{file_index:05}-{context.taskAttemptId()}{suffix}"
