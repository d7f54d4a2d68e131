"""Streaming jobs for incoming image files. Each micro-batch recomputes only the affected studies or subjects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.jobs.imaging import convert_subjects
from cohortfuse.operators.imaging.catalogue import STUDY, image_files
from cohortfuse.operators.imaging.screening import MIN_SLICES, file_headers
from cohortfuse.operators.skew import semi_join_keys
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.sources.tables import KeyedTable, LoadTable
from cohortfuse.sources.volumes import VolumeStore
from cohortfuse.streaming.runner import start, start_stateful


def _summarise_studies(slices_df: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_ct_uids": "count(ct_uid)",
        "n_seg": "sum(n_seg)",
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "seg_at": "min(seg_at)",
    }
    # Spark optimises the rank filter into a per-task top-k before the shuffle.
    threshold_reached_df = (
        slices_df.filter("ct_uid IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(STUDY)} ORDER BY first_at) AS place",
        )
        .filter(f"place = {MIN_SLICES}")
        .selectExpr(*STUDY, "first_at AS enough_at")
    )
    ready_at_sql = (
        "IF(seg_at IS NULL OR enough_at IS NULL, NULL, greatest(seg_at, enough_at))"
    )
    studies_df = (
        slices_df.groupBy(STUDY)
        .agg(*aliased_columns(agg_exprs))
        .join(threshold_reached_df, STUDY, "left")
    )
    return studies_df.selectExpr(
        "* EXCEPT (seg_at, enough_at)", f"{ready_at_sql} AS ready_at"
    )


class StudyArrivals:
    """Tracks each study's file arrivals, and when it became ready for conversion, in ``output/studies``.

    The state holds one small row per slice UID, so even a large study is distributed across all state partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.slices = KeyedTable(spark, f"{output}/slices", [*STUDY, "ct_uid"])
        self.studies = KeyedTable(spark, f"{output}/studies", STUDY)

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        agg_exprs = {
            "first_at": "min(arrived_at)",
            "last_at": "max(arrived_at)",
            "n_seg": "count_if(modality = 'SEG')",
            "seg_at": "min(IF(modality = 'SEG', arrived_at, NULL))",
        }
        by_slice = image_files(files_df).groupBy(
            *STUDY, expr("IF(modality = 'CT', sop_uid, NULL) AS ct_uid")
        )
        return start_stateful(
            by_slice.agg(*aliased_columns(agg_exprs)),
            self._write,
            self.output,
            interval,
        )

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        self.slices.upsert(updates_df.sortWithinPartitions(STUDY), batch_id)
        affected_slices_df = semi_join_keys(
            self.slices.read(), updates_df.select(STUDY).distinct()
        )
        self.studies.upsert(_summarise_studies(affected_slices_df), batch_id)

    def read(self) -> DataFrame:
        return self.studies.read()


class VolumeRefresh:
    """Incrementally updates ``output/volumes`` to match a full conversion of all files received so far.

    Each micro-batch looks up its subjects' headers and reads only the earlier batches with files for those subjects.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.volumes = VolumeStore(spark, f"{output}/volumes")
        self._pictures = LoadTable(spark, f"{output}/pictures")
        self._headers = LoadTable(spark, f"{output}/headers")

    def start(
        self, files_df: DataFrame, frames_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(files_df, partial(self._write, frames_df), self.output, interval)

    def _write(self, frames_df: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.volumes.save_count():
            return
        ct_images_df = batch_df.filter("modality = 'CT'").select(
            "file_path", *STUDY, "modality", "pixels"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._pictures.append(ct_images_df, batch_id),
            lambda: self._headers.append(
                file_headers(batch_df).sortWithinPartitions("subject"), batch_id
            ),
        )
        affected_subjects_df = checkpoint(
            self._headers.read([batch_id]).select("subject").distinct()
        )
        headers_df = checkpoint(
            semi_join_keys(self._headers.read_with_load(), affected_subjects_df)
        )
        loads = {
            batch_id,
            *(row.load for row in headers_df.select("load").distinct().collect()),
        }
        convert_subjects(
            self._pictures.read(loads),
            frames_df,
            self.volumes,
            affected_subjects_df,
            headers_df.drop("load"),
        )
