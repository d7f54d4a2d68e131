"""Grey-level co-occurrence matrix (GLCM): how often two grey levels are adjacent in each of 13 directions.

The matrices are symmetric, so only one triangle is stored, keyed by the lower ``level`` and the difference ``k``.
Matrix size is bounded by the square of the number of levels, regardless of tumour size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.values import ratio
from cohortfuse.operators.basics import list_slices
from cohortfuse.operators.radiomics.region import merge_counts
from cohortfuse.operators.radiomics.tiles import OFFSET_COLUMNS, TileCounts

_PREFIX = "original_glcm_"
_MATRIX_KEYS = ("subject", "direction")


def _mean_sum(term: str) -> str:
    """Build SQL that sums a term over each matrix's cells and averages the sums over a subject's matrices."""
    return f"sum({term}) / count_if(is_first_cell)"


def _mean(value: str) -> str:
    """Build SQL that averages a per-matrix value over a subject's matrices."""
    return f"avg({value}) FILTER (WHERE is_first_cell)"


def _expected_value(term: str) -> str:
    """Build SQL for the probability-weighted mean of a term over one matrix. The term refers to a cell as ``c``."""
    return f"aggregate(cells, 0D, (sum, c) -> sum + c.n / total * {term})"


# Computed per matrix, before averaging, because some features depend on them non-linearly.
_PER_MATRIX_EXPRS = {
    "contrast": _expected_value("c.k * c.k"),
    "tendency": _expected_value("pow(2D * c.level + c.k - mean_sum, 2)"),
    "jointentropy": _expected_value("log2(IF(c.k = 0, 1, 2) / (c.n / total))"),
}

# p is the combined probability of cells (i, j) and (j, i); spread is i + j minus its mean.
_MOMENT_FEATURES = {
    "autocorrelation": _mean_sum("p * i * j"),
    "jointaverage": _mean_sum("p * (i + j) / 2"),
    "sumaverage": _mean_sum("p * (i + j)"),
    "sumsquares": _mean("(tendency + contrast) / 4"),
    "clustertendency": _mean("tendency"),
    "clustershade": _mean_sum("p * spread * spread * spread"),
    "clusterprominence": _mean_sum("p * spread * spread * spread * spread"),
    "correlation": _mean(f"1 - 2 * {ratio('contrast', 'tendency + contrast')}"),
    "contrast": _mean("contrast"),
    "differenceaverage": _mean_sum("p * k"),
    "differencevariance": _mean_sum("p * (k - mean_k) * (k - mean_k)"),
    "id": _mean_sum("p / (1 + k)"),
    "idn": _mean_sum("p / (1 + k / top_level)"),
    "idm": _mean_sum("p / (1 + k * k)"),
    "idmn": _mean_sum("p / (1 + (k / top_level) * (k / top_level))"),
    "inversevariance": _mean_sum(ratio("p", "k * k")),
}

_JOINT_FEATURES = {
    "jointenergy": _mean_sum("p * p_cell"),
    "maximumprobability": _mean("top_share"),
    "jointentropy": _mean("jointentropy"),
}

# These require row or diagonal sums, so they are computed from each matrix's array of cells.
_MARGINAL_FEATURES = ("levelentropy", "sumentropy", "differenceentropy", "mcc")
_CELLS_PER_CHUNK = 65_536

# Mutual information below this threshold is rounding error, which the square root in imc2 would amplify.
_MUTUAL_INFORMATION = (
    "IF(2 * levelentropy - jointentropy < 1e-14, 0D, 2 * levelentropy - jointentropy)"
)
_INFORMATION_FEATURES = {
    **_JOINT_FEATURES,
    "sumentropy": _mean("sumentropy"),
    "differenceentropy": _mean("differenceentropy"),
    "imc1": _mean(ratio(f"0 - {_MUTUAL_INFORMATION}", "levelentropy")),
    "imc2": _mean(f"sqrt(0 - expm1(-2 * {_MUTUAL_INFORMATION}))"),
    "mcc": _mean("mcc"),
}


def build_triangular_matrices(counts: TileCounts, ranges: DataFrame) -> DataFrame:
    """Count neighbouring voxel pairs by direction, lower ``level`` and level difference ``k``."""
    return merge_counts(
        counts["pairs"].withColumnRenamed("size", "k"), ranges, counts.tasks
    )


def build_symmetric_matrices(triangular_df: DataFrame) -> DataFrame:
    """Expand triangular matrices to symmetric ones, with directions as offsets. Diagonal counts are doubled."""
    cells_expr = """IF(k = 0, array(struct(level AS i, level AS j, 2 * n AS n)),
        array(struct(level AS i, int(level + k) AS j, n), struct(int(level + k) AS i, level AS j, n)))"""
    return triangular_df.selectExpr("subject", *OFFSET_COLUMNS, f"inline({cells_expr})")


def _collect_matrix_cells(triangular_df: DataFrame) -> DataFrame:
    """Aggregate to one row per matrix with its ``cells``, their ``total`` and the means used for central moments."""
    agg_exprs = {
        "cells": "collect_list(struct(level, k, n))",
        "total": "sum(n)",
        "mean_sum": "sum(n * (2D * level + k)) / sum(n)",
        "mean_k": "sum(n * double(k)) / sum(n)",
        "top_share": "max(IF(k = 0, n, n / 2)) / sum(n)",
        "top_level": "max(top_level)",
    }
    return (
        triangular_df.groupBy(*_MATRIX_KEYS)
        .agg(*aliased_columns(agg_exprs))
        .select("*", *aliased_columns(_PER_MATRIX_EXPRS))
    )


def _explode_cell_probabilities(matrices: DataFrame) -> DataFrame:
    return (
        matrices.selectExpr("* EXCEPT (cells)", "posexplode(cells) AS (place, cell)")
        .selectExpr("* EXCEPT (place, cell)", "place = 0 AS is_first_cell", "cell.*")
        .selectExpr(
            "* EXCEPT (level, k)",
            "double(level) AS i",
            "double(level + k) AS j",
            "double(k) AS k",
        )
        .selectExpr("*", "n / total AS p", "i + j - mean_sum AS spread")
        .selectExpr("*", "IF(k = 0, p, p / 2) AS p_cell")
    )


def _entropies(
    matrix_ids: np.ndarray, outcomes: np.ndarray, p: np.ndarray
) -> np.ndarray:
    """Compute the outcome entropy per matrix, summing the probabilities of cells with the same outcome."""
    keys, group_ids = np.unique(matrix_ids << 32 | outcomes, return_inverse=True)
    probabilities = np.bincount(group_ids, p)
    return np.bincount(keys >> 32, probabilities * np.log2(1 / probabilities))


def _maximal_correlation(i: np.ndarray, j: np.ndarray, p: np.ndarray) -> float:
    """Return the second singular value of the matrix scaled by its marginals' square roots, or 1 for a single level."""
    levels = np.union1d(i, j)
    if len(levels) == 1:
        return 1.0
    rows = levels.searchsorted(i)
    columns = levels.searchsorted(j)
    joint = np.zeros((len(levels), len(levels)))
    joint[rows, columns] = joint[columns, rows] = p
    sqrt_marginals = np.sqrt(joint.sum(axis=0))
    return np.sort(
        np.abs(np.linalg.eigvalsh(joint / sqrt_marginals / sqrt_marginals[:, None]))
    )[-2]


def _compute_marginal_features(matrices: pa.ListArray) -> pa.StructArray:
    sizes = np.diff(matrices.offsets)
    matrix_ids = np.repeat(np.arange(len(sizes)), sizes)
    i, k, n = (field.to_numpy() for field in matrices.flatten().flatten())
    j = i + k
    p = n / np.bincount(matrix_ids, n)[matrix_ids]
    cells = i, j, np.where(k == 0, p, p / 2)
    features = (
        _entropies(np.tile(matrix_ids, 2), np.concatenate([i, j]), np.tile(p / 2, 2)),
        _entropies(matrix_ids, i + j, p),
        _entropies(matrix_ids, k, p),
        list(
            map(
                _maximal_correlation,
                *(np.split(field, sizes.cumsum()[:-1]) for field in cells),
            )
        ),
    )
    return pa.StructArray.from_arrays(features, _MARGINAL_FEATURES)


def _marginal_features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for matrices in batches:
        yield from (
            _compute_marginal_features(matrices[rows])
            for rows in list_slices(matrices, _CELLS_PER_CHUNK)
        )


def compute_cooccurrence_features(
    triangular_df: DataFrame, moments: bool = True, information: bool = True
) -> DataFrame:
    """Compute the 16 moment and 8 information features, each averaged over the directions that have voxel pairs.

    Spark loses track of the partitioning by subject after a Python UDF. Cells are therefore aggregated directly
    by subject, leaving one row to shuffle; an intermediate per-matrix aggregation would shuffle each matrix twice.
    """
    matrices = _collect_matrix_cells(triangular_df)
    features = dict(_MOMENT_FEATURES) if moments else {}
    if information:
        marginals_udf = arrow_udf(
            _marginal_features_udf,
            ", ".join(f"{name} double" for name in _MARGINAL_FEATURES),
        )
        matrices = matrices.withColumn("margins", marginals_udf("cells")).selectExpr(
            "* EXCEPT (margins)", "margins.*"
        )
        features |= _INFORMATION_FEATURES
    return (
        _explode_cell_probabilities(matrices)
        .groupBy("subject")
        .agg(*aliased_columns(features, _PREFIX))
    )
