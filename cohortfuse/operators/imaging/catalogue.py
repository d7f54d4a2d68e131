"""Inventory of each subject's image folders, built from file listings and headers only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.skew import with_row_number

STUDY = ["subject", "study_uid"]
IS_DICOM_FILE = "endswith(file_path, '.dcm')"


def numbered_subjects(
    spark: SparkSession, first: int = 1, last: int = 163
) -> DataFrame:
    """Generate the study's subject IDs from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1).selectExpr(
        "format_string('R01-%03d', id) AS subject"
    )


def image_files(files: DataFrame) -> DataFrame:
    """Return the DICOM files that have a readable header."""
    return files.filter(f"{IS_DICOM_FILE} AND study_uid IS NOT NULL")


def file_manifest(files: DataFrame, requested_subjects: DataFrame) -> DataFrame:
    """Report file counts, DICOM size and latest DICOM arrival for each subject that has files or was requested."""
    folder_expr = "left(file_path, length(file_path) - length(substring_index(file_path, '/', -1)) - 1)"
    folder_aggs = {
        "n": "count(*)",
        "bytes": "sum(size_bytes)",
        "n_empty": "count_if(size_bytes = 0)",
        "arrived_at": "max(arrived_at)",
    }
    folders = files.groupBy(
        "subject", expr(f"IF({IS_DICOM_FILE}, {folder_expr}, NULL) AS folder")
    ).agg(*aliased_columns(folder_aggs))
    dicom_filter = "FILTER (WHERE folder IS NOT NULL)"
    subject_aggs = {
        "requested": "count(requested) > 0",
        "n_files": "coalesce(sum(n), 0)",
        "n_dcm": f"coalesce(sum(n) {dicom_filter}, 0)",
        "dcm_bytes": f"coalesce(sum(bytes) {dicom_filter}, 0)",
        "n_empty": f"coalesce(sum(n_empty) {dicom_filter}, 0)",
        "n_folders": "count(folder)",
        "last_arrival": f"max(arrived_at) {dicom_filter}",
    }
    requests = requested_subjects.selectExpr("subject", "true AS requested")
    return (
        folders.unionByName(requests, allowMissingColumns=True)
        .groupBy("subject")
        .agg(*aliased_columns(subject_aggs))
    )


def study_catalogue(files: DataFrame) -> DataFrame:
    """Count each study's files by modality. ``study_no`` is the order in which a subject's studies are tried."""
    study_aggs = {
        "n_ct": "count_if(modality = 'CT')",
        "n_ct_uids": "count(DISTINCT IF(modality = 'CT', sop_uid, NULL))",
        "n_seg": "count_if(modality = 'SEG')",
        "n_other": "count_if(modality IS NULL OR modality NOT IN ('CT', 'SEG'))",
        "seg_path": "min(IF(modality = 'SEG', file_path, NULL))",
    }
    studies = image_files(files).groupBy(STUDY).agg(*aliased_columns(study_aggs))
    numbered = with_row_number(studies, ["subject"], ["study_uid"], "study_no")
    return numbered.selectExpr(*STUDY, "int(study_no) AS study_no", *study_aggs)
