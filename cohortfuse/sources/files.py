"""Small-file I/O and atomic folder writes on any Hadoop file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from cohortfuse.runtime import new_folder


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark's file sources report it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI for use outside the JVM."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return [entries[index].getPath().getName() for index in range(len(entries))]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=1) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in the shared folder for an intermediate table, and delete it on exit."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created during the current run."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def publish_atomically(
    spark: SparkSession, folder: str, write_fn: Callable[[str], Any]
) -> bool:
    """Write a folder atomically and return whether this call created it.

    ``write_fn`` populates a hidden staging folder next to the target, and the staging folder is then renamed.
    An existing target is treated as complete and left untouched, so a restarted job skips it.
    """
    fs, target_path = _locate(spark, folder)
    if fs.exists(target_path):
        return False
    staging_name = f"_draft-{uuid.uuid4().hex}"
    _, staging_path = _locate(
        spark, f"{fs.makeQualified(target_path).getParent().toString()}/{staging_name}"
    )
    try:
        fs.mkdirs(staging_path)
        write_fn(staging_path.toString())
        # If the target was created concurrently, rename moves the staging folder inside it instead of failing.
        if not fs.rename(staging_path, target_path) or exists(
            spark, f"{folder}/{staging_name}"
        ):
            raise FileExistsError(
                f"{folder} was written by another job at the same time"
            )
    finally:
        fs.delete(staging_path, True)
    return True
