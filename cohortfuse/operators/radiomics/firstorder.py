"""First-order statistics of tumour intensities.

The statistics are exact but computed from histograms. A subject's histogram size is bounded by the scanner's range
of stored values rather than the voxel count, so window partitions stay small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.values import ratio
from cohortfuse.operators.radiomics.region import (
    BIN_WIDTH,
    bin_index_expr,
    get_region_task_count,
    select_spacings,
)

PERCENTILES = (10, 25, 50, 75, 90)

_SUBJECT_WINDOW = "OVER (PARTITION BY subject)"


def _mean(value: str) -> str:
    return f"sum(n * {value}) / sum(n)"


def _central_moment(order: int) -> str:
    return _mean(f"pow(v - mean, {order})")


_FEATURES = {
    "10percentile": "max(p10)",
    "90percentile": "max(p90)",
    "energy": "sum(n * v * v)",
    "entropy": _mean("log2(size / bin_size)"),
    "interquartilerange": "max(p75 - p25)",
    "kurtosis": ratio(_central_moment(4), f"pow({_central_moment(2)}, 2)"),
    "maximum": "max(v)",
    "meanabsolutedeviation": _mean("abs(v - mean)"),
    "mean": "max(mean)",
    "median": "max(p50)",
    "minimum": "min(v)",
    "range": "max(v) - min(v)",
    "robustmeanabsolutedeviation": "sum(n_central * abs(v - central_mean)) / sum(n_central)",
    "rootmeansquared": f"sqrt({_mean('v * v')})",
    "skewness": ratio(_central_moment(3), f"pow({_central_moment(2)}, 1.5D)"),
    "totalenergy": "sum(n * v * v) * max(sx * sy * sz)",
    "uniformity": _mean("(bin_size / size)"),
    "variance": _central_moment(2),
}


def _percentile(percent: int) -> str:
    """Build SQL for a linearly interpolated percentile, locating the two adjacent ranks with integer arithmetic."""
    scaled_rank = f"{percent} * (size - 1)"
    lower, upper = (
        f"max(IF(before <= {scaled_rank} DIV 100 + {offset}, v, NULL)) {_SUBJECT_WINDOW}"
        for offset in (0, 1)
    )
    return f"{lower} + ({upper} - {lower}) * ({scaled_rank} % 100) / 100 AS p{percent}"


def firstorder_features(region: DataFrame, volumes: DataFrame) -> DataFrame:
    """Compute the 18 first-order features. Total energy is null for subjects with no voxel spacing."""
    histogram = region.groupBy("subject", "intensity").agg(expr("count(*) AS n"))
    return (
        histogram.selectExpr(
            "subject",
            "n",
            "double(intensity) AS v",
            f"{bin_index_expr('intensity')} AS bin",
        )
        .repartition(get_region_task_count(region), "subject")
        .selectExpr(
            "*",
            f"sum(n) {_SUBJECT_WINDOW} AS size",
            f"sum(n * v) {_SUBJECT_WINDOW} / sum(n) {_SUBJECT_WINDOW} AS mean",
            "sum(n) OVER (PARTITION BY subject ORDER BY bin, v ROWS UNBOUNDED PRECEDING) - n AS before",
            "sum(n) OVER (PARTITION BY subject, bin) AS bin_size",
        )
        .selectExpr("*", *map(_percentile, PERCENTILES))
        .selectExpr("*", "IF(v BETWEEN p10 AND p90, n, NULL) AS n_central")
        .selectExpr(
            "*",
            f"sum(n_central * v) {_SUBJECT_WINDOW} / sum(n_central) {_SUBJECT_WINDOW} AS central_mean",
        )
        .join(select_spacings(volumes), "subject", "left")
        .groupBy("subject")
        .agg(*aliased_columns(_FEATURES, prefix="original_firstorder_"))
    )


def compute_grey_level_histogram(region: DataFrame) -> DataFrame:
    """Return the voxel count and fraction of the region for each observed grey level."""
    bins = region.groupBy("subject", expr(f"{bin_index_expr('intensity')} AS bin")).agg(
        expr("count(*) AS n_voxels")
    )
    return bins.selectExpr(
        "subject",
        f"int(bin - min(bin) {_SUBJECT_WINDOW} + 1) AS level",
        f"bin * {BIN_WIDTH} AS lower_edge",
        "n_voxels",
        f"n_voxels / sum(n_voxels) {_SUBJECT_WINDOW} AS share",
    )


def estimate_percentiles(region: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate percentiles from mergeable sketches in one shuffle. Relative rank error is at most 1 / ``accuracy``."""
    quantiles = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    agg_exprs = {
        "n": "count(*)",
        "minimum": "min(intensity)",
        "maximum": "max(intensity)",
        "estimates": f"approx_percentile(intensity, array({quantiles}), {accuracy})",
    }
    estimates = (
        f"estimates[{index}] AS p{percent}" for index, percent in enumerate(PERCENTILES)
    )
    return (
        region.groupBy("subject")
        .agg(*aliased_columns(agg_exprs))
        .selectExpr("subject", "n", "minimum", *estimates, "maximum")
    )
