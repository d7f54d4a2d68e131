"""Neighbouring grey-tone difference matrix (NGTDM) features: how voxels differ from their neighbourhood mean."""

from pyspark.sql import DataFrame

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.values import ratio
from cohortfuse.operators.radiomics.region import merge_counts
from cohortfuse.operators.radiomics.tiles import TileCounts

# Fallback coarseness for a homogeneous region, where all differences are zero.
FLAT_COARSENESS = 1e6


def _sum_over_level_pairs(term: str) -> str:
    """Return SQL that sums ``term`` over all ordered pairs ``a``, ``b`` of a subject's grey levels."""
    return f"aggregate(levels, 0D, (outer_sum, a) -> aggregate(levels, outer_sum, (sum, b) -> sum + {term}))"


# Levels hold counts rather than probabilities, so the busyness denominator is exactly 0 when it should be.
_FEATURES = {
    "busyness": ratio(
        "weighted * size", _sum_over_level_pairs("abs(a.i * a.n - b.i * b.n)")
    ),
    "coarseness": f"coalesce(try_divide(1, weighted), {FLAT_COARSENESS}D)",
    "complexity": f"{_sum_over_level_pairs('abs(a.i - b.i) * (a.n * a.s + b.n * b.s) / (a.n + b.n)')} / size",
    "contrast": ratio(
        f"{_sum_over_level_pairs('a.n * b.n * (a.i - b.i) * (a.i - b.i)')} * difference",
        "pow(size, 3) * n_levels * (n_levels - 1)",
    ),
    "strength": ratio(
        _sum_over_level_pairs("(a.n + b.n) * (a.i - b.i) * (a.i - b.i)"),
        "size * difference",
    ),
}


def build_tone_matrices(counts: TileCounts, level_ranges: DataFrame) -> DataFrame:
    """For each grey level, count the voxels that have a neighbour (``n``) and sum their differences (``s``)."""
    merged = merge_counts(
        counts["tones"], level_ranges, counts.tasks, sums=("n", "total")
    )
    return merged.selectExpr("subject", "level", "n", "total AS s")


def compute_tone_features(matrices: DataFrame) -> DataFrame:
    """Collect each subject's grey levels into one row and compute the five NGTDM features."""
    subject_aggs = {
        "levels": "collect_list(struct(double(level) AS i, double(n) AS n, s))",
        "n_levels": "count(*)",
        "size": "sum(n)",
        "difference": "sum(s)",
        "weighted": "sum(n * s) / sum(n)",
    }
    return (
        matrices.groupBy("subject")
        .agg(*aliased_columns(subject_aggs))
        .select("subject", *aliased_columns(_FEATURES, "original_ngtdm_"))
    )
