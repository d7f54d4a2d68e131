"""Tables for checking a segmentation against its image: diagnostics and the planes through its centroid."""

from pyspark.sql import DataFrame

from cohortfuse.functions.pictures import TUMOUR_LABEL
from cohortfuse.functions.sql import array_of, aliased_columns
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.schemas import AXES

# Salt joins by spatial block, so small volumes use few salt values and large volumes use all of them.
BY_NEIGHBOURHOOD = ", ".join(f"shiftright({axis}, 6)" for axis in AXES)


def mask_diagnostics(voxels: DataFrame) -> DataFrame:
    """Compute each subject's image intensity range and tumour size, bounding box and centroid."""
    tumour_filter = f"FILTER (WHERE mask_label = {TUMOUR_LABEL})"
    diagnostic_aggs = {
        "n_voxels": "count(*)",
        "image_min": "min(intensity)",
        "image_max": "max(intensity)",
        "image_mean": "avg(intensity)",
        "n_region": f"count(*) {tumour_filter}",
        "n_other_labels": f"count_if(mask_label NOT IN (0, {TUMOUR_LABEL}))",
        **{f"{axis}_min": f"min({axis}) {tumour_filter}" for axis in AXES},
        **{
            f"{axis}_size": f"max({axis}) {tumour_filter} - min({axis}) {tumour_filter} + 1"
            for axis in AXES
        },
        **{f"{axis}_centre": f"avg({axis}) {tumour_filter}" for axis in AXES},
    }
    return voxels.groupBy("subject").agg(*aliased_columns(diagnostic_aggs))


def bounding_boxes(voxels: DataFrame) -> DataFrame:
    """Compute each subject's bounding box: minimum corner (``x0``, ``y0``, ``z0``) and size (``nx``, ``ny``, ``nz``)."""
    bbox_aggs = {f"{axis}0": f"bigint(min({axis}))" for axis in AXES}
    bbox_aggs |= {f"n{axis}": f"bigint(max({axis})) - min({axis}) + 1" for axis in AXES}
    return voxels.groupBy("subject").agg(*aliased_columns(bbox_aggs))


def _rounded_mean(axis: str) -> str:
    """Return SQL for the integer mean, rounded half up. High and low bits are summed separately to avoid overflow."""
    sum_expr = f"CAST(sum(shiftright({axis}, 20)) AS DECIMAL(20)) * {1 << 20} + sum({axis} & {(1 << 20) - 1})"
    numerator_expr = f"(2 * ({sum_expr}) + count(*))"
    return (
        f"({numerator_expr} - pmod({numerator_expr}, 2 * count(*))) DIV (2 * count(*))"
    )


def _centres(labelled_voxels: DataFrame) -> DataFrame:
    return labelled_voxels.groupBy("subject").agg(
        *aliased_columns({axis: _rounded_mean(axis) for axis in AXES}, prefix="centre_")
    )


def _filter_centre_planes(voxels: DataFrame) -> DataFrame:
    planes_expr = array_of(
        f"IF({axis} = centre_{axis}, '{axis}', NULL)" for axis in AXES
    )
    return (
        voxels.filter(" OR ".join(f"{axis} = centre_{axis}" for axis in AXES))
        .selectExpr(
            "subject",
            f"explode({planes_expr}) AS axis",
            *AXES,
            "intensity",
            "mask_label != 0 AS marked",
        )
        .filter("axis IS NOT NULL")
    )


def centre_planes(voxels: DataFrame) -> DataFrame:
    """Return the three planes through the centroid of all labelled voxels, with one row per voxel and ``axis``."""
    return _filter_centre_planes(
        broadcast_or_salted_join(
            voxels,
            _centres(voxels.filter("mask_label != 0")),
            "subject",
            BY_NEIGHBOURHOOD,
        )
    )


def centre_planes_of_slices(slices: DataFrame) -> DataFrame:
    """Compute ``centre_planes`` from slices, exploding only the centre slice and one row and column of the others."""
    labelled_voxels = (
        slices.selectExpr("subject", "slice_no AS z", "posexplode(mask) AS (x, labels)")
        .filter("size(array_remove(labels, 0)) > 0")
        .selectExpr("subject", "x", "z", "posexplode(labels) AS (y, label)")
        .filter("label != 0")
    )
    y_indices_expr = "IF(z = centre_z OR x = centre_x, sequence(0, size(line) - 1), array(int(centre_y)))"
    return _filter_centre_planes(
        broadcast_or_salted_join(
            slices, _centres(labelled_voxels), "subject", spread_by="slice_no DIV 16"
        )
        .selectExpr(
            "* EXCEPT (pixels)", "slice_no AS z", "posexplode(pixels) AS (x, line)"
        )
        .selectExpr(
            "* EXCEPT (mask)",
            "get(mask, x) AS labels",
            f"explode({y_indices_expr}) AS y",
        )
        .selectExpr(
            "*", "line[y] AS intensity", "coalesce(get(labels, y), 0) AS mask_label"
        )
    )
