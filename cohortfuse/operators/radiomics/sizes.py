"""GLRLM, GLSZM and GLDM texture features, based on counts by grey level and size.

Runs (GLRLM) are consecutive collinear voxels, zones (GLSZM) are connected components, and dependence (GLDM) counts
a voxel plus its same-level neighbours. The matrices share the schema (``level``, ``size``, ``n``) and most formulas.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.connected import MAX_LOCAL_EDGES
from cohortfuse.operators.radiomics.region import merge_counts
from cohortfuse.operators.radiomics.tiles import OFFSET_COLUMNS, TileCounts
from cohortfuse.schemas import RADIOMIC_FAMILIES

# Each matrix is aggregated over three grouping sets in one pass: by cell, by level and by size.
_CELL_FILTER = "FILTER (WHERE i IS NOT NULL AND j IS NOT NULL)"
_LEVEL_MARGINAL_FILTER = "FILTER (WHERE j IS NULL)"
_SIZE_MARGINAL_FILTER = "FILTER (WHERE i IS NULL)"
_TOTAL_COUNT = f"sum(n) {_LEVEL_MARGINAL_FILTER}"


def _mean_square(value: str) -> str:
    return f"sum(n * ({value}) * ({value})) {_CELL_FILTER} / {_TOTAL_COUNT}"


def _variance(value: str, marginal_filter: str) -> str:
    """Return SQL for the variance, using decimals to avoid catastrophic cancellation on large, similar sizes."""
    n, value = (f"CAST({expr} AS DECIMAL(18))" for expr in ("n", value))
    count, total, sum_squares = (
        f"sum({term}) {marginal_filter}"
        for term in (n, f"{n} * {value}", f"{n} * {value} * {value}")
    )
    return (
        f"double({count} * {sum_squares} - {total} * {total}) / pow({_TOTAL_COUNT}, 2)"
    )


# Formulas over level i and size j, keyed by a name template that each family fills in. Some families use a subset.
_FORMULAS = {
    "{small}emphasis": _mean_square("1 / j"),
    "{large}emphasis": _mean_square("j"),
    "lowgraylevel{grey}emphasis": _mean_square("1 / i"),
    "highgraylevel{grey}emphasis": _mean_square("i"),
    "{small}lowgraylevelemphasis": _mean_square("1 / (i * j)"),
    "{small}highgraylevelemphasis": _mean_square("i / j"),
    "{large}lowgraylevelemphasis": _mean_square("j / i"),
    "{large}highgraylevelemphasis": _mean_square("i * j"),
    "graylevelvariance": _variance("i", _LEVEL_MARGINAL_FILTER),
    "{item}variance": _variance("j", _SIZE_MARGINAL_FILTER),
    "graylevelnonuniformity": f"sum(n * n) {_LEVEL_MARGINAL_FILTER} / {_TOTAL_COUNT}",
    "graylevelnonuniformitynormalized": f"sum(n * n) {_LEVEL_MARGINAL_FILTER} / pow({_TOTAL_COUNT}, 2)",
    "{size}nonuniformity": f"sum(n * n) {_SIZE_MARGINAL_FILTER} / {_TOTAL_COUNT}",
    "{size}nonuniformitynormalized": f"sum(n * n) {_SIZE_MARGINAL_FILTER} / pow({_TOTAL_COUNT}, 2)",
    "{item}percentage": f"{_TOTAL_COUNT} / sum(n * j) {_SIZE_MARGINAL_FILTER}",
    "{item}entropy": f"greatest(log2({_TOTAL_COUNT}) - sum(n * log2(n)) {_CELL_FILTER} / {_TOTAL_COUNT}, 0D)",
}
_FEATURE_NAME_PARTS = {
    "glrlm": {
        "small": "shortrun",
        "large": "longrun",
        "grey": "run",
        "item": "run",
        "size": "runlength",
    },
    "glszm": {
        "small": "smallarea",
        "large": "largearea",
        "grey": "zone",
        "item": "zone",
        "size": "sizezone",
    },
    "gldm": {
        "small": "smalldependence",
        "large": "largedependence",
        "grey": "",
        "item": "dependence",
        "size": "dependence",
    },
}


def build_dependence_matrices(counts: TileCounts, level_ranges: DataFrame) -> DataFrame:
    """Count voxels by grey level and dependence (1 to 27)."""
    return merge_counts(counts["dependence"], level_ranges, counts.tasks)


def build_run_length_matrices(counts: TileCounts, level_ranges: DataFrame) -> DataFrame:
    """Count runs by direction, grey level and length.

    When sorted along a grid line, the endpoints of cross-tile runs alternate between first and last voxel. A line
    has at most two such endpoints per tile it passes through.
    """
    line_window = "OVER (PARTITION BY subject, direction, x - t * dx, y - t * dy, z - t * dz ORDER BY t)"
    cross_tile_runs = (
        counts["run_ends"]
        .selectExpr("*", *OFFSET_COLUMNS)
        .selectExpr("*", "CASE WHEN dx = 1 THEN x WHEN dy = 1 THEN y ELSE z END AS t")
        .selectExpr(
            "*",
            f"lead(t) {line_window} - t + 1 AS size",
            f"row_number() {line_window} % 2 = 1 AS is_first",
        )
        .filter("is_first")
        .selectExpr("subject", "direction", "bin", "size", "1L AS n")
    )
    return merge_counts(
        counts["runs"].unionByName(cross_tile_runs), level_ranges, counts.tasks
    )


def build_size_zone_matrices(
    counts: TileCounts, level_ranges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Count zones by grey level and size, including zones merged from pieces in multiple tiles."""
    cross_tile_zones = (
        counts.joined_pieces(max_local_edges)
        .groupBy("subject", "bin", "component")
        .agg(F.sum("size").alias("size"))
        .selectExpr("subject", "bin", "size", "1L AS n")
    )
    return merge_counts(
        counts["zones"].unionByName(cross_tile_zones), level_ranges, counts.tasks
    )


def compute_size_features(matrices: DataFrame, family: str) -> DataFrame:
    """Compute the 'glrlm', 'glszm' or 'gldm' features, averaged over directions if the matrices have them."""
    keys = [key for key in ("subject", "direction") if key in matrices.columns]
    formulas = {
        f"original_{family}_{name.format(**_FEATURE_NAME_PARTS[family])}": sql
        for name, sql in _FORMULAS.items()
    }
    features = (
        matrices.selectExpr(
            *keys, "double(level) AS i", "double(size) AS j", "double(n) AS n"
        )
        .selectExpr(*keys, "n", "stack(3, i, j, i, NULL, NULL, j) AS (i, j)")
        .groupBy(*keys, "i", "j")
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                {name: formulas[name] for name in RADIOMIC_FAMILIES[family]}
            )
        )
    )
    if "direction" not in keys:
        return features
    return features.groupBy("subject").agg(
        *aliased_columns({name: f"avg({name})" for name in RADIOMIC_FAMILIES[family]})
    )
