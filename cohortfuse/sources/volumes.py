"""Parquet storage for CT volumes and masks, with one row per slice, partitioned for fast lookup by subject."""

from urllib.parse import parse_qs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortfuse.functions.pictures import has_tumour
from cohortfuse.functions.sql import literal
from cohortfuse.operators.imaging.stacking import study_bucket
from cohortfuse.operators.skew import broadcast_or_salted_join, prefilter_by_keys
from cohortfuse.sources.tables import KeyedTable, LoadTable

# Tumour slices get their own partition because they are rare and feature extraction needs no other slices.
PARTITION_COLUMNS = ("bucket", "shows_tumour")


def prepare_partitioned_write(slices_df: DataFrame) -> DataFrame:
    """Add ``shows_tumour`` to slices already partitioned by ``bucket`` and sort for a write by ``PARTITION_COLUMNS``."""
    flagged_df = slices_df.selectExpr("*", f"{has_tumour('mask')} AS shows_tumour")
    return flagged_df.sortWithinPartitions(*PARTITION_COLUMNS, "subject", "slice_no")


def build_locator_sql(column: str) -> str:
    """Build a SQL expression over the subjects table for the locator URI of each subject's ``pixels`` or ``mask``."""
    return f"concat(location, '?subject=', url_encode(subject), '&column={column}')"


def read_by_locator(spark: SparkSession, locator: str) -> DataFrame:
    """Read ``slice_no`` and the image column for the slices that a ``build_locator_sql`` URI refers to."""
    folder, _, query = locator.rpartition("?")
    (subject,), (column,) = parse_qs(query, keep_blank_values=True).values()
    return (
        spark.read.parquet(folder)
        .filter(col("subject") == subject)
        .select("slice_no", column)
    )


class VolumeStore:
    """Stores volumes in two tables: ``slices`` and ``subjects`` (status, failure reason, geometry and slice location).

    A subject's row is written last and commits its slices. An interrupted run therefore exposes no partial
    volumes, and saving a subject again replaces or removes its volume without affecting other subjects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._subjects = KeyedTable(spark, f"{path}/subjects", ["subject"])
        self._slices = LoadTable(spark, f"{path}/slices", partition_by=["bucket"])

    def save_count(self) -> int:
        """Return the number of completed ``save`` calls."""
        return self._subjects.history.next_load()

    def save(self, subjects_df: DataFrame, slices_df: DataFrame) -> None:
        """Upsert the given subjects and replace their slices. Subjects absent from ``slices_df`` lose their volume."""
        slice_load = self._slices.next_load()
        self._slices.append(
            prepare_partitioned_write(
                slices_df.select("subject", "slice_no", "pixels", "mask", "bucket")
            ),
            slice_load,
        )
        path_prefix = literal(f"{self._slices.folder_of(slice_load)}/bucket=")
        bucketed_df = subjects_df.selectExpr(
            "*", f"{slice_load}L AS slice_load", study_bucket(subjects_df)
        )
        self._subjects.upsert(
            bucketed_df.selectExpr(
                "*", f"IF(outcome = 'ok', {path_prefix} || bucket, NULL) AS location"
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the subjects whose latest conversion failed, with the failure reason."""
        return (
            self.subjects()
            .filter("status = 'failed'")
            .select("subject", "study_uid", "reason")
        )

    def subjects(self) -> DataFrame:
        return self._subjects.read()

    def slices(
        self, subjects_df: DataFrame | None = None, with_tumour_only: bool = False
    ) -> DataFrame:
        """Return the current slices of all subjects or a subset of ``subjects()``, scanning only the relevant loads."""
        if subjects_df is None and len(self._slices.loads()) == 1:
            slices_df = self._slices.read_with_load()
        else:
            subject_loads_df = (
                self.subjects() if subjects_df is None else subjects_df
            ).select("subject", "slice_load")
            loads = [
                row.slice_load
                for row in subject_loads_df.select("slice_load").distinct().collect()
            ]
            slices_df = prefilter_by_keys(
                self._slices.read_with_load(loads), subject_loads_df.select("subject")
            )
            slices_df = broadcast_or_salted_join(
                slices_df, subject_loads_df, "subject", spread_by="slice_no DIV 16"
            ).filter("load = slice_load")
        return slices_df.filter("shows_tumour" if with_tumour_only else "true").drop(
            "load", "slice_load", *PARTITION_COLUMNS
        )

    def slices_of(self, subject: str) -> DataFrame:
        """Return one subject's slices, pruning the scan to the partition that contains them."""
        partition = (
            self.subjects()
            .filter(col("subject") == subject)
            .select("slice_load", "bucket")
            .first()
        )
        partition_filter = (
            f"load = {partition.slice_load} AND bucket = {partition.bucket}"
            if partition
            else "false"
        )
        return (
            self._slices.read_with_load()
            .filter(partition_filter)
            .filter(col("subject") == subject)
            .drop("load", *PARTITION_COLUMNS)
        )
