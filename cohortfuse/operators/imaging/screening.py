"""Selection of a valid CT series and segmentation pair for each subject.

Pixel data is reduced to a few flags during the scan; only those flags and the headers are shuffled.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cohortfuse.functions.pictures import (
    IS_VALID_IMAGE,
    has_tumour,
    count_labelled_pixels,
    count_tumour_pixels,
)
from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.values import finite_or_null
from cohortfuse.operators.imaging.catalogue import IS_DICOM_FILE, STUDY, image_files
from cohortfuse.operators.skew import with_running_total
from cohortfuse.runtime import checkpoint, run_concurrently

# A volume needs two slices to define its spacing, and ten slices and ten frames for meaningful measurements.
MIN_MATCHED = 2
MIN_SLICES = 10
GAP_TOLERANCE_MM = 0.001

GEOMETRY = ("nx", "ny", "nz", "slices_cut", "frames_cut", "sx", "sy", "sz", "z_uniform")

# Segmentations with more frames than this are split into multiple window partitions.
FRAMES_PER_PART = 1024

_HAS_UNIFORM_SHAPE = (
    "bool_and(whole) AND min(n_rows) = max(n_rows) AND min(n_cols) = max(n_cols)"
)

_VALIDATION_STATUS = f"""CASE
    WHEN NOT has_ct THEN 'no_ct'
    WHEN seg_path IS NULL THEN 'no_seg'
    WHEN n_frames = 0 OR NOT frames_alike THEN 'bad_frames'
    WHEN NOT has_refs THEN 'no_refs'
    WHEN n_slices < {MIN_MATCHED} THEN 'few_matched'
    WHEN NOT slices_alike OR sx IS NULL OR sy IS NULL THEN 'bad_slices'
    WHEN nx != frame_rows OR ny != frame_cols THEN 'resolution'
    WHEN least(n_slices, n_frames) < {MIN_SLICES} THEN 'few_slices'
    ELSE 'ok' END"""


def file_headers(files: DataFrame) -> DataFrame:
    """Select header fields, replacing pixel data with the ``whole`` validity flag and non-finite values with null."""
    return files.selectExpr(
        *("file_path", *STUDY, "modality", "sop_uid", "ref_uids", "n_rows", "n_cols"),
        *(
            f"{finite_or_null(name)} AS {name}"
            for name in ("pos_z", "px_row", "px_col")
        ),
        f"{IS_VALID_IMAGE} AS whole",
    )


def study_segmentations(headers: DataFrame) -> DataFrame:
    """Return each study's ``has_ct`` flag, first segmentation by path, and the slice UIDs it references."""
    seg_path_expr = "IF(modality = 'SEG', file_path, NULL)"
    study_aggs = {
        "has_ct": "count_if(modality = 'CT') > 0",
        "seg_path": f"min({seg_path_expr})",
        "has_refs": f"min_by(coalesce(size(ref_uids) > 0, false), {seg_path_expr})",
        "ref_uids": f"min_by(ref_uids, {seg_path_expr})",
    }
    return image_files(headers).groupBy(STUDY).agg(*aliased_columns(study_aggs))


def match_slices(headers: DataFrame) -> DataFrame:
    """Return the CT slices referenced by each study's segmentation, with a zero-based ``slice_no`` in z order.

    Slices are deduplicated by keeping the last file path, and those without a z position are dropped. Each window
    partition is bounded by the length of one segmentation's reference list, regardless of the study's file count.
    """
    slice_columns = ("pos_z", "px_row", "px_col", "n_rows", "n_cols", "whole")
    dedup_aggs = {"file_path": "max(file_path)"} | {
        name: f"max_by({name}, file_path)" for name in slice_columns
    }
    slices = (
        image_files(headers)
        .filter("modality = 'CT'")
        .groupBy(*STUDY, "sop_uid")
        .agg(*aliased_columns(dedup_aggs))
    )
    segmentations = study_segmentations(headers.filter("modality = 'SEG'"))
    slice_refs = segmentations.selectExpr(
        *STUDY, "posexplode(ref_uids) AS (ref_no, sop_uid)"
    )
    z_window = f"PARTITION BY {', '.join(STUDY)} ORDER BY pos_z, ref_no"
    return slice_refs.join(
        slices.filter("pos_z IS NOT NULL"), [*STUDY, "sop_uid"]
    ).selectExpr(
        "*",
        f"row_number() OVER ({z_window}) - 1 AS slice_no",
        f"pos_z - lag(pos_z) OVER ({z_window}) AS gap",
        f"nth_value(pos_z, 2) OVER ({z_window}) - first(pos_z) OVER ({z_window}) AS first_gap",
    )


def index_frames(frames: DataFrame) -> DataFrame:
    """Drop pixel data and add ``place``, each frame's zero-based index within its segmentation (``seg_path``)."""
    frame_metadata = frames.selectExpr(
        "file_path AS seg_path",
        "frame_no",
        "ref_uid",
        f"{finite_or_null('pos_z')} AS pos_z",
        "n_rows",
        "n_cols",
        f"{IS_VALID_IMAGE} AS whole",
        f"{count_labelled_pixels('pixels')} > 0 AS marked",
        f"{has_tumour('pixels')} AS has_tumour",
    )
    numbered = with_running_total(
        frame_metadata,
        ["seg_path"],
        ["frame_no"],
        f"frame_no DIV {FRAMES_PER_PART}",
        "1",
        "so_far",
    )
    return numbered.selectExpr("* EXCEPT (so_far)", "so_far - 1 AS place")


def join_segmentation_stats(studies: DataFrame, seg_stats: DataFrame) -> DataFrame:
    """Left join segmentation statistics on ``seg_path``, salting null join keys to avoid skew."""
    salted_studies = studies.selectExpr(
        "*", "IF(seg_path IS NULL, hash(subject, study_uid), 0) AS spread"
    )
    return salted_studies.join(
        seg_stats.selectExpr("*", "0 AS spread"), ["seg_path", "spread"], "left"
    ).drop("spread")


@dataclass(frozen=True)
class Screening:
    """The three metadata tables (no pixel data) used to validate, select and stack studies."""

    segmentations: DataFrame
    slices: DataFrame
    frames: DataFrame

    @classmethod
    def of(cls, headers: DataFrame, frames: DataFrame) -> "Screening":
        return cls(
            study_segmentations(headers).drop("ref_uids"),
            match_slices(headers),
            index_frames(frames),
        )

    def kept(self) -> "Screening":
        """Checkpoint the slice and frame tables so a job can reuse them without rescanning the pixel data."""
        checkpoint_tasks = (
            partial(checkpoint, table) for table in (self.slices, self.frames)
        )
        return Screening(
            self.segmentations,
            *run_concurrently(self.slices.sparkSession, *checkpoint_tasks),
        )

    def studies(self) -> DataFrame:
        """Return each study's ``verdict`` ('ok' or the first failed check) and volume geometry.

        The geometry assumes that slices and frames are paired by index.
        """
        slice_aggs = {
            "n_slices": "count(*)",
            "slices_alike": _HAS_UNIFORM_SHAPE,
            "nx": "min(n_rows)",
            "ny": "min(n_cols)",
            "sx": "max(IF(slice_no = 0, px_row, NULL))",
            "sy": "max(IF(slice_no = 0, px_col, NULL))",
            "sz": "max(first_gap)",
            "first_uneven": f"min(IF(abs(gap - first_gap) > {GAP_TOLERANCE_MM}D, slice_no, NULL))",
        }
        frame_aggs = {
            "n_frames": "count(*)",
            "frames_alike": _HAS_UNIFORM_SHAPE,
            "frame_rows": "min(n_rows)",
            "frame_cols": "min(n_cols)",
            "first_marked": "min(IF(marked, place, NULL))",
            "first_tumour": "min(IF(has_tumour, place, NULL))",
        }
        study_stats = self.segmentations.join(
            self.slices.groupBy(STUDY).agg(*aliased_columns(slice_aggs)), STUDY, "left"
        )
        return (
            join_segmentation_stats(
                study_stats,
                self.frames.groupBy("seg_path").agg(*aliased_columns(frame_aggs)),
            )
            .fillna(0, ["n_slices", "n_frames"])
            .selectExpr("*", "int(least(n_slices, n_frames)) AS nz")
            .selectExpr(
                *STUDY,
                f"{_VALIDATION_STATUS} AS verdict",
                *("n_slices", "n_frames", "seg_path", "nx", "ny", "nz"),
                "int(n_slices - nz) AS slices_cut",
                "int(n_frames - nz) AS frames_cut",
                *("sx", "sy", "sz", "first_uneven"),
                "coalesce(first_uneven >= nz, true) AS z_uniform",
                "coalesce(first_marked < nz, false) AS marked",
                "coalesce(first_tumour < nz, false) AS has_tumour",
            )
        )


def choose_studies(headers: DataFrame, studies: DataFrame) -> DataFrame:
    """Select the first valid study by UID for each subject with files, and report its geometry and the ``outcome``.

    If the selected study's mask is empty, the subject fails with no fallback to later studies.
    """
    file_counts = headers.groupBy("subject").agg(
        *aliased_columns(
            {
                "n_files": "count(*)",
                "n_unreadable": f"count_if({IS_DICOM_FILE} AND study_uid IS NULL)",
            }
        )
    )
    study_columns = ", ".join(
        ["study_uid", "seg_path", *GEOMETRY, "marked", "has_tumour"]
    )
    subject_aggs = {
        "n_studies": "count(*)",
        "n_valid": "count_if(verdict = 'ok')",
        "chosen": f"min_by(struct({study_columns}), IF(verdict = 'ok', study_uid, NULL))",
    }
    return (
        file_counts.join(
            studies.groupBy("subject").agg(*aliased_columns(subject_aggs)),
            "subject",
            "left",
        )
        .fillna(0, ["n_studies", "n_valid"])
        .selectExpr(
            "* EXCEPT (chosen)",
            "IF(chosen IS NULL, 'no_valid_pair', IF(chosen.marked, 'ok', 'empty_mask')) AS outcome",
            "chosen.*",
        )
        .drop("marked")
    )


def check_masks(frames: DataFrame) -> DataFrame:
    """Count each segmentation's invalid frames and summarise the labelled pixels in its valid frames."""
    frame_stats = frames.selectExpr(
        "file_path", "frame_no", f"IF({IS_VALID_IMAGE}, pixels, array()) AS mask"
    ).selectExpr(
        "file_path",
        "frame_no",
        "size(mask) = 0 AS broken",
        f"{count_tumour_pixels('mask')} AS n_tumour",
        f"{count_labelled_pixels('mask')} AS n_marked",
        "array_max(flatten(mask)) AS max_label",
    )
    mask_aggs = {
        "n_frames": "count(*)",
        "n_broken": "count_if(broken)",
        "n_tumour_pixels": "sum(n_tumour)",
        "n_other_pixels": "sum(n_marked - n_tumour)",
        "n_marked_frames": "count_if(n_marked > 0)",
        "first_marked": "min(frame_no) FILTER (WHERE n_marked > 0)",
        "last_marked": "max(frame_no) FILTER (WHERE n_marked > 0)",
        "max_label": "max(max_label)",
        "is_empty": "sum(n_marked) = 0",
    }
    return frame_stats.groupBy("file_path").agg(*aliased_columns(mask_aggs))
