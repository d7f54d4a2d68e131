"""Tumour region of interest (ROI) extraction, grey-level discretisation and voxel spacing."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from cohortfuse.functions.pictures import TUMOUR_LABEL
from cohortfuse.functions.sql import array_of, aliased_columns
from cohortfuse.functions.values import finite_or_null
from cohortfuse.operators.basics import repartition_packed
from cohortfuse.runtime import get_task_count
from cohortfuse.schemas import AXES, SPACING

# Fixed intensity bin width, with bin edges anchored at 0. Grey levels are bins renumbered from 1 at the subject's
# lowest bin. Counts are computed on bins to avoid joining every voxel with its subject's minimum.
BIN_WIDTH = 25

# Coordinates are pre-aggregated in cubes of this side length to avoid precision loss far from the origin.
_LOCAL_SIDE = 4096

# Small tumours produce about one matrix cell per voxel, and a task can sort this many cells without spilling.
VOXELS_PER_TASK = 500_000


def bin_index_expr(intensity: str) -> str:
    return f"floor({intensity} / {BIN_WIDTH})"


def filter_tumour_region(voxels: DataFrame) -> DataFrame:
    """Return the coordinates and intensity of the voxels labelled as tumour."""
    return voxels.filter(f"mask_label = {TUMOUR_LABEL}").selectExpr(
        "subject", *(f"bigint({axis}) AS {axis}" for axis in AXES), "intensity"
    )


def get_region_task_count(region: DataFrame) -> int:
    """Return the number of tasks for processing the regions or their counts. Triggers a count of the voxels."""
    return get_task_count(region.sparkSession, region.count(), VOXELS_PER_TASK)


def _level_range(min_expr: str, max_expr: str) -> dict[str, str]:
    return {
        "base_bin": f"{bin_index_expr(min_expr)} - 1",
        "top_level": f"{bin_index_expr(max_expr)} - {bin_index_expr(min_expr)} + 1",
    }


def compute_level_ranges(region: DataFrame) -> DataFrame:
    """Compute each subject's ``top_level`` and ``base_bin``, where ``level = bin - base_bin``."""
    return region.groupBy("subject").agg(
        *aliased_columns(_level_range("min(intensity)", "max(intensity)"))
    )


def summarise_regions(region: DataFrame) -> DataFrame:
    """Compute each subject's level range, voxel count, bounding box and covariances ``xx`` to ``zz`` in one scan."""
    axis_pairs = list(combinations_with_replacement(AXES, 2))
    local_coords = {axis: f"pmod({axis}, {_LOCAL_SIDE})" for axis in AXES}
    cube_aggs = {
        "n": "count(*)",
        **{
            f"{func}_{name}": f"{func}({name})"
            for func in ("min", "max")
            for name in (*AXES, "intensity")
        },
        **{f"mean_{axis}": f"avg({local_coords[axis]})" for axis in AXES},
        **{
            a + b: f"covar_pop({local_coords[a]}, {local_coords[b]})"
            for a, b in axis_pairs
        },
    }
    bounding_box = [f"min(min_{axis})" for axis in AXES] + [
        f"max(max_{axis}) - min(min_{axis}) + 1" for axis in AXES
    ]
    subject_aggs = {
        "n_voxels": "sum(n)",
        "box": array_of(bounding_box),
        **{
            a + b: f"sum(n * ({a}{b} + off_{a} * off_{b})) / sum(n)"
            for a, b in axis_pairs
        },
        **_level_range("min(min_intensity)", "max(max_intensity)"),
    }
    window = "OVER (PARTITION BY subject)"
    return (
        region.groupBy(
            "subject",
            *aliased_columns(
                {axis: f"{axis} - {local_coords[axis]}" for axis in AXES},
                prefix="corner_",
            ),
        )
        .agg(*aliased_columns(cube_aggs))
        .selectExpr(
            "*",
            *(
                f"corner_{a} - min(corner_{a}) {window} + mean_{a} AS centre_{a}"
                for a in AXES
            ),
        )
        .selectExpr(
            "*",
            *(
                f"centre_{a} - sum(n * centre_{a}) {window} / sum(n) {window} AS off_{a}"
                for a in AXES
            ),
        )
        .groupBy("subject")
        .agg(*aliased_columns(subject_aggs))
    )


def merge_counts(
    counts: DataFrame,
    level_ranges: DataFrame,
    num_partitions: int,
    sums: Sequence[str] = ("n",),
) -> DataFrame:
    """Sum per-tile counts into matrices, replacing ``bin`` with ``level`` and ``top_level``.

    Voxels are already aggregated into cells per tile, so even a large tumour has few rows. A single shuffle
    partitions them by subject into ``num_partitions`` partitions, and downstream steps need no further shuffle.
    """
    group_cols = [name for name in counts.columns if name not in sums]
    level_ranges = level_ranges.select("subject", "base_bin", "top_level").repartition(
        num_partitions, "subject"
    )
    return (
        repartition_packed(counts, num_partitions, "subject")
        .groupBy(group_cols)
        .agg(*aliased_columns({name: f"sum({name})" for name in sums}))
        .join(level_ranges.hint("shuffle_hash"), "subject", "left")
        .selectExpr("* EXCEPT (bin, base_bin)", "int(bin - base_bin) AS level")
    )


def select_spacings(volumes: DataFrame) -> DataFrame:
    return volumes.selectExpr(
        "subject", *(f"{finite_or_null(column)} AS {column}" for column in SPACING)
    )


def select_valid_spacings(volumes: DataFrame) -> DataFrame:
    """Return the subjects with finite, positive spacing on every axis, as shape features require."""
    return select_spacings(volumes).filter(
        " AND ".join(f"{column} > 0" for column in SPACING)
    )
