"""Align CT slices with segmentation frames and explode the pairs into voxels.

Each alignment strategy returns metadata only: one row per pair, with the slice's ``file_path`` and the frame's
``seg_path`` and ``frame_no``. Pixel data is attached afterwards, one image per row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cohortfuse.functions.pictures import TUMOUR_LABEL, count_labelled_pixels
from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.imaging.catalogue import STUDY, image_files
from cohortfuse.operators.imaging.screening import (
    FRAMES_PER_PART,
    Screening,
    join_segmentation_stats,
)
from cohortfuse.operators.skew import MAX_SALTED_KEYS, prefilter_by_keys
from cohortfuse.runtime import checkpoint

Pairing = Callable[[Screening, DataFrame], DataFrame]

_PAIR = [*STUDY, "slice_no", "file_path", "seg_path", "frame_no"]

# Studies with more slices than this are salted to spread their images across tasks.
SLICES_PER_PART = 2048


def pair_by_order(screening: Screening, studies: DataFrame) -> DataFrame:
    """Pair the n-th slice by z position with the n-th frame in the file, truncating the longer stack."""
    frames = screening.frames.selectExpr("seg_path", "place AS slice_no", "frame_no")
    return (
        screening.slices.join(studies.select(*STUDY, "seg_path"), STUDY)
        .join(frames, ["seg_path", "slice_no"])
        .select(_PAIR)
    )


def _pair_padded(
    screening: Screening, studies: DataFrame, slice_key: str, frame_key: str
) -> DataFrame:
    frames = screening.frames.groupBy("seg_path", frame_key).agg(
        *aliased_columns({"frame_no": "min(frame_no)"})
    )
    return (
        screening.slices.join(studies.select(*STUDY, "seg_path"), STUDY)
        .join(
            frames.withColumnRenamed(frame_key, slice_key),
            ["seg_path", slice_key],
            "left",
        )
        .select(_PAIR)
    )


def pair_by_height(screening: Screening, studies: DataFrame) -> DataFrame:
    """Left join each slice to the first frame at the same z position."""
    return _pair_padded(screening, studies, "pos_z", "pos_z")


def pair_by_uid(screening: Screening, studies: DataFrame) -> DataFrame:
    """Left join each slice to the first frame that references its SOP UID."""
    return _pair_padded(screening, studies, "sop_uid", "ref_uid")


ALIGNMENTS: dict[str, Pairing] = {
    "order": pair_by_order,
    "height": pair_by_height,
    "uid": pair_by_uid,
}


def aligned_studies(screening: Screening, alignment: str) -> DataFrame:
    """Return the screened studies with their depth and mask statistics under one of the ``ALIGNMENTS``."""
    if alignment == "order":
        return screening.studies()
    studies = checkpoint(screening.studies())
    mask_aggs = {
        "n_placed": "count(*)",
        "marked": "bool_or(marked)",
        "has_tumour": "bool_or(has_tumour)",
    }
    pairs = ALIGNMENTS[alignment](screening, studies.filter("verdict = 'ok'"))
    mask_stats = (
        screening.frames.join(pairs, ["seg_path", "frame_no"], "left_semi")
        .groupBy("seg_path")
        .agg(*aliased_columns(mask_aggs))
    )
    studies = studies.drop(
        "nz", "slices_cut", "frames_cut", "z_uniform", "marked", "has_tumour"
    )
    return (
        join_segmentation_stats(studies, mask_stats)
        .fillna({"n_placed": 0, "marked": False, "has_tumour": False})
        .selectExpr(
            "* EXCEPT (n_placed)",
            "int(n_slices) AS nz",
            "0 AS slices_cut",
            "int(n_frames - n_placed) AS frames_cut",
            "first_uneven IS NULL AS z_uniform",
        )
    )


def place_frames_by_uid(screening: Screening, studies: DataFrame) -> DataFrame:
    """Left join each frame to the first slice it references; ``stacked_no`` is its index when aligned by order."""
    salted_studies = studies.selectExpr(
        *STUDY,
        "seg_path",
        "n_slices",
        f"explode(sequence(0, (n_frames - 1) DIV {FRAMES_PER_PART})) AS part",
    )
    slices = (
        screening.slices.groupBy(*STUDY, "sop_uid")
        .agg(
            *aliased_columns(
                {"slice_no": "min(slice_no)", "file_path": "min(file_path)"}
            )
        )
        .join(salted_studies, STUDY)
        .selectExpr("seg_path", "part", "sop_uid AS ref_uid", "slice_no", "file_path")
    )
    return (
        screening.frames.selectExpr("*", f"place DIV {FRAMES_PER_PART} AS part")
        .join(salted_studies, ["seg_path", "part"])
        .join(slices, ["seg_path", "part", "ref_uid"], "left")
        .selectExpr(*_PAIR, "IF(place < n_slices, int(place), NULL) AS stacked_no")
    )


def study_bucket(rows: DataFrame) -> str:
    """Return a SQL expression for the ``bucket`` that a study's slices are written to."""
    n_buckets = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return f"int(pmod(xxhash64({', '.join(STUDY)}), {n_buckets})) AS bucket"


def with_pictures(
    pairs: DataFrame, studies: DataFrame, files: DataFrame, frames: DataFrame
) -> DataFrame:
    """Add the slice's ``pixels``, the frame's ``mask`` and the ``bucket`` to pairs built from ``studies``.

    Most frames have no labelled pixels, so their mask is an empty array, as is that of a slice without a frame.
    Masks are therefore the smaller side and are joined first. They also compress so well that Spark would
    underestimate their size, so a merge hint prevents a broadcast join.

    Pixels are shuffled once, by bucket, so the result is already partitioned for writing. A join would force a
    shuffle by path, so pairs and pixels are unioned and then matched with a window function instead.
    """
    mask_expr = f"IF({count_labelled_pixels('pixels')} > 0, pixels, NULL) AS drawn"
    masks = prefilter_by_keys(
        frames.withColumnRenamed("file_path", "seg_path"), studies.select("seg_path")
    )
    pairs_with_masks = pairs.join(
        masks.selectExpr("seg_path", "frame_no", mask_expr).hint("merge"),
        ["seg_path", "frame_no"],
        "left",
    )
    slices = prefilter_by_keys(
        image_files(files).filter("modality = 'CT'"),
        studies.select("study_uid", "subject"),
    )
    salt_counts = slices.groupBy(STUDY).agg(
        expr(f"ceil(count(*) / {SLICES_PER_PART}) AS parts")
    )
    skewed_studies = (
        salt_counts.filter("parts > 1")
        .orderBy(desc("parts"), *STUDY)
        .limit(MAX_SALTED_KEYS)
    )
    # Give each unmatched frame its own window key to avoid skew on null.
    window_key_expr = (
        "coalesce(file_path, concat_ws('#', seg_path, frame_no)) AS meeting"
    )
    return (
        pairs_with_masks.unionByName(
            slices.select(*STUDY, "file_path", "pixels"), allowMissingColumns=True
        )
        .join(broadcast(skewed_studies), STUDY, "left")
        .selectExpr(
            "*",
            window_key_expr,
            study_bucket(pairs),
            "pmod(xxhash64(meeting), coalesce(parts, 1)) AS part",
        )
        .withColumn(
            "part", expr(f"IF(file_path IS NULL, frame_no DIV {FRAMES_PER_PART}, part)")
        )
        .repartition("bucket", "part")
        .withColumn(
            "pixels",
            expr("first(pixels, true) OVER (PARTITION BY bucket, part, meeting)"),
        )
        .filter("seg_path IS NOT NULL")
        .selectExpr(
            *pairs.columns, "pixels", "coalesce(drawn, array()) AS mask", "bucket"
        )
    )


def voxels(slices: DataFrame, tumour_only: bool = False) -> DataFrame:
    """Explode paired slices into one row per voxel: ``x`` is the image row, ``y`` the column and ``z`` the slice."""
    pixel_rows = slices.selectExpr(
        "subject", "slice_no AS z", "mask", "posexplode(pixels) AS (x, line)"
    )
    pixel_rows = pixel_rows.selectExpr(
        "subject", "x", "z", "line", "get(mask, x) AS labels"
    )
    if tumour_only:
        pixel_rows = pixel_rows.filter(f"array_contains(labels, {TUMOUR_LABEL})")
    exploded = pixel_rows.selectExpr(
        "subject", "x", "z", "labels", "posexplode(line) AS (y, intensity)"
    ).selectExpr(
        "subject",
        "x",
        "y",
        "z",
        "intensity",
        "coalesce(get(labels, y), 0) AS mask_label",
    )
    return exploded.filter(f"mask_label = {TUMOUR_LABEL}") if tumour_only else exploded
