"""Parquet tables: plain tables, append-only tables with atomic loads, and keyed tables with upserts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from cohortfuse.functions.sql import quoted
from cohortfuse.schemas import MODALITIES
from cohortfuse.sources import files

# RFC 4180 with whitespace preserved. By default, Spark escapes with backslashes and trims values on write.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a study table from the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_stores(
    spark: SparkSession, folder: str, groups: Iterable[str] = MODALITIES
) -> dict[str, DataFrame]:
    """Read the append-only feature groups from a folder of study tables, keyed by modality."""
    return {group: read_table(spark, folder, f"{group}_store") for group in groups}


def read_scans(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the tables of decoded image files and segmentation frames."""
    return read_table(spark, folder, "scan_files"), read_table(
        spark, folder, "seg_frames"
    )


def read_volumes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the voxels and spacings of the pre-stacked volumes."""
    return read_table(spark, folder, "ct_voxels"), read_table(
        spark, folder, "ct_volumes"
    )


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoadTable:
    """An append-only table of numbered loads, each committed atomically.

    Loads are ordinary ``load=N`` partitions, so any Parquet reader can open the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._written: set[int] = set()

    def loads(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        )

    def next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def append(
        self, rows: DataFrame, load: int | None = None, label: str | None = None
    ) -> None:
        """Append rows as the given load, or the next one by default. Repeating a load number is a no-op.

        An optional ``label`` is committed atomically with the load and can be retrieved with ``last_label``.
        """

        def write_load(folder: str) -> None:
            rows.write.mode("append").partitionBy(*self.partition_by).parquet(folder)
            files.write_json(
                self.spark, f"{folder}/_schema.json", rows.schema.jsonValue()
            )
            if label:
                files.write_json(self.spark, f"{folder}/_label.json", label)

        load = self.next_load() if load is None else load
        if files.publish_atomically(self.spark, self.folder_of(load), write_load):
            self._written.add(load)

    def last_label(self) -> str | None:
        """Return the label of the most recent labelled load, if any."""
        paths = (
            f"{self.folder_of(load)}/_label.json" for load in reversed(self.loads())
        )
        return next(
            (
                files.read_json(self.spark, path)
                for path in paths
                if files.exists(self.spark, path)
            ),
            None,
        )

    def retire(self, before: int) -> None:
        """Delete the loads older than ``before`` that this instance wrote. Loads from other runs are retained."""
        for load in sorted(load for load in self._written if load < before):
            files.remove_owned_folder(self.spark, self.folder_of(load))
            self._written.remove(load)

    def folder_of(self, load: int) -> str:
        return f"{self.path}/load={load}"

    def schema(self) -> StructType:
        loads = self.loads()
        if not loads:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return StructType.fromJson(
            files.read_json(self.spark, f"{self.folder_of(loads[0])}/_schema.json")
        )

    def read_with_load(self, loads: Iterable[int] | None = None) -> DataFrame:
        """Read the given loads (all by default) with the ``load`` column, without listing other loads' files."""
        reader = self.spark.read.schema(self.schema().add("load", "long")).option(
            "basePath", self.path
        )
        return reader.parquet(
            *([self.path] if loads is None else map(self.folder_of, loads))
        )

    def read(self, loads: Iterable[int] | None = None) -> DataFrame:
        return self.read_with_load(loads).drop("load")


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows, which reads merge with the latest snapshot. Every
    ``snapshot_every``-th load is a full snapshot, which bounds the number of loads to merge. A writer deletes its
    loads only once two newer snapshots exist, so in-flight reads can still find their files.
    """

    snapshot_every = 16

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.history = LoadTable(spark, path)
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self.history.loads())

    def upsert(self, updates_df: DataFrame, load: int | None = None) -> None:
        """Insert or replace rows. Expects at most one row per key. Repeating a load number is a no-op."""
        active_loads = self._live_loads()
        last_load = max(active_loads, default=-1)
        load = last_load + 1 if load is None else load
        if load <= last_load:
            return
        if active_loads and load % self.snapshot_every == 0:
            merged_df = self.history.read_with_load(active_loads).unionByName(
                updates_df.withColumn("load", lit(load))
            )
            self.history.append(self._newest(merged_df), load)
            self.history.retire(before=active_loads[0])
        else:
            self.history.append(updates_df, load)

    def read(self) -> DataFrame:
        active_loads = self._live_loads()
        return (
            self.history.read(active_loads)
            if len(active_loads) == 1
            else self._newest(self.history.read_with_load(active_loads))
        )

    def _live_loads(self) -> list[int]:
        """Return the load numbers of the latest snapshot and all subsequent loads."""
        loads = self.history.loads()
        snapshot_load = max(
            (load for load in loads if load % self.snapshot_every == 0), default=0
        )
        return [load for load in loads if load >= snapshot_load]

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != "load"]
        value_columns_sql = ", ".join(
            quoted(name) for name in columns if name not in self.keys
        )
        latest_df = rows.groupBy(*self.keys).agg(
            expr(f"max_by(struct({value_columns_sql}), load) AS newest")
        )
        return latest_df.select(*self.keys, "newest.*")
