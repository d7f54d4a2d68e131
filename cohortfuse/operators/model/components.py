"""Principal component analysis (PCA) of standardised features, with variance and loading tables.

Spark aggregates the cases into a covariance matrix. Its size depends only on the number of features, so it is
collected to the driver and decomposed with NumPy.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.values import ratio
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.scaler import Scaler

RETAINED_VARIANCE = 0.95
HEAT_MAP_COMPONENTS = 20
CIRCLE_FEATURES = 30


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def covariances(scaled: DataFrame, width: int) -> DataFrame:
    """Compute the population covariance of centred ``features`` for indices ``a`` <= ``b``; null on empty input."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, n = np.zeros((width, width)), 0
        for batch in batches:
            matrix = _as_matrix(batch["features"], width)
            products += matrix.T @ matrix
            n += len(matrix)
        a, b = np.triu_indices(width)
        yield pa.record_batch(
            {"a": a, "b": b, "product": products[a, b], "n": np.full(len(a), n)}
        )

    partial_sums = scaled.select("features").mapInArrow(
        sum_products, "a long, b long, product double, n long"
    )
    return partial_sums.groupBy("a", "b").agg(
        expr("try_divide(sum(product), sum(n)) AS covariance")
    )


def correlations(cases: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute pairwise Pearson correlations between features; null where either feature is constant."""
    scaler = Scaler.fit(cases)
    constant_indices = f"array({', '.join(str(index) for index, std in enumerate(scaler.stds) if not std)})::array<long>"
    feature_structs = ", ".join(
        f"struct({features.name_at(col)} name, {features.modality_at(col)} modality)"
        for col in "ab"
    )
    return (
        covariances(scaler.transform(cases), len(features.names))
        .filter("a < b")
        .selectExpr("*", f"sort_array(array({feature_structs})) AS ends")
        .selectExpr(
            "ends[0].name AS feature_a",
            "ends[1].name AS feature_b",
            "ends[0].modality AS modality_a",
            "ends[1].modality AS modality_b",
            f"""IF(covariance IS NULL OR arrays_overlap({constant_indices}, array(a, b)), NULL,
                least(greatest(covariance, -1D), 1D)) AS correlation""",
        )
    )


@dataclass(frozen=True)
class Components:
    """A fitted PCA: the variance and loadings of each retained component, and the total feature variance."""

    variances: list[float]
    total_variance: float
    loadings: list[list[float]]

    @classmethod
    def fit(
        cls,
        scaled: DataFrame,
        features: FeatureSet,
        retained_variance: float = RETAINED_VARIANCE,
    ) -> "Components":
        """Fit PCA, keeping the fewest components that explain strictly more than ``retained_variance``."""
        names = features.names
        entries = covariances(scaled, len(names)).toArrow()
        upper_cov = np.zeros((len(names), len(names)))
        upper_cov[entries["a"].to_numpy(), entries["b"].to_numpy()] = (
            entries["covariance"].fill_null(0.0).to_numpy()
        )
        nonconstant = np.flatnonzero(upper_cov.diagonal())
        if not len(nonconstant):
            return cls([], 0.0, [])
        eigenvalues, eigenvectors = np.linalg.eigh(
            upper_cov[np.ix_(nonconstant, nonconstant)], UPLO="U"
        )
        variances = eigenvalues[::-1].clip(0)
        total = upper_cov.trace()
        n_components = min(
            np.searchsorted(variances.cumsum() / total, retained_variance, side="right")
            + 1,
            len(nonconstant),
        )
        loadings = np.zeros((n_components, len(names)))
        loadings[:, nonconstant] = eigenvectors.T[::-1][:n_components]
        return cls(
            variances[:n_components].tolist(),
            float(total),
            [_fix_sign(row, names) for row in loadings],
        )

    def project(self, scaled: DataFrame) -> DataFrame:
        """Replace ``features`` with ``scores``, one per component."""
        if not self.loadings:
            return scaled.selectExpr(
                "* EXCEPT (features)", "array()::array<double> AS scores"
            )
        loadings = np.array(self.loadings)
        n_components, width = loadings.shape

        @arrow_udf("array<double>")
        def compute_scores(vectors: pa.Array) -> pa.Array:
            # Unlike a blocked matrix product, einsum rounds identically regardless of a row's position in the batch.
            projected = np.einsum("nf,kf->nk", _as_matrix(vectors, width), loadings)
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * n_components, projected.ravel()
            )

        return scaled.withColumn("scores", compute_scores("features")).drop("features")

    def variance_curve(self, spark: SparkSession) -> DataFrame:
        n_components = len(self.variances)
        ratios = np.array(self.variances) / (self.total_variance or 1.0)
        columns = {
            "pc": range(n_components),
            "variance": self.variances,
            "ratio": ratios,
            "cumulative_ratio": ratios.cumsum(),
            "n_components": [n_components] * n_components,
        }
        return create_local_dataframe(
            spark,
            columns,
            "pc int, variance double, ratio double, cumulative_ratio double, n_components int",
        )

    def loading_table(self, spark: SparkSession, features: FeatureSet) -> DataFrame:
        """Return one row per component and feature, with the component's explained variance ``ratio``."""
        rows = [
            (pc, variance / self.total_variance, loadings)
            for pc, (variance, loadings) in enumerate(
                zip(self.variances, self.loadings)
            )
        ]
        return (
            create_local_dataframe(
                spark, rows, "pc int, ratio double, loadings array<double>"
            )
            .selectExpr("pc", "ratio", "posexplode(loadings) AS (place, loading)")
            .selectExpr(
                "pc",
                f"{features.name_at('place')} AS feature",
                f"{features.modality_at('place')} AS modality",
                "loading",
                "ratio",
            )
        )


def _fix_sign(loadings: np.ndarray, names: Sequence[str]) -> list[float]:
    """Make the largest-magnitude loading positive. Complementary indicators tie, so break ties by feature name."""
    magnitudes = np.abs(loadings)
    max_index = min(
        np.flatnonzero(magnitudes >= magnitudes.max() - 1e-6), key=names.__getitem__
    )
    return (loadings * np.sign(loadings[max_index]) + 0.0).tolist()


def feature_importance(
    loadings: DataFrame, n_components: int = HEAT_MAP_COMPONENTS
) -> DataFrame:
    """Compute feature importance for the first ``n_components``, min-max scaled within each component."""
    min_weight, max_weight = (
        f"{agg}(weight) OVER (PARTITION BY pc)" for agg in ("min", "max")
    )
    return (
        loadings.filter(f"pc < {n_components}")
        .selectExpr("pc", "feature", "modality", "abs(loading) * ratio AS weight")
        .selectExpr("*", f"{min_weight} AS lowest", f"{max_weight} AS highest")
        .selectExpr(
            "* EXCEPT (lowest, highest)",
            f"{ratio('weight - lowest', 'highest - lowest')} AS importance",
        )
        .selectExpr(
            "*", "avg(importance) OVER (PARTITION BY pc, modality) AS modality_mean"
        )
    )


def top_features(
    importance: DataFrame, ranked_by: Sequence[int] = (4,), count: int = CIRCLE_FEATURES
) -> DataFrame:
    """Return the top features for a correlation circle, using importance in components 0 and 1 as coordinates.

    Features are ranked by the L2 norm of their importances in the ``ranked_by`` components, which must all exist.
    """
    is_ranking_pc = f"pc IN ({', '.join(map(str, ranked_by))})"
    feature_aggs = {
        "strength": f"sqrt(sum(importance * importance) FILTER (WHERE {is_ranking_pc}))",
        "x": "max(importance) FILTER (WHERE pc = 0)",
        "y": "max(importance) FILTER (WHERE pc = 1)",
        "n_ranking": f"count_if({is_ranking_pc})",
    }
    return (
        importance.groupBy("feature", "modality")
        .agg(*aliased_columns(feature_aggs))
        .filter(f"n_ranking = {len(set(ranked_by))}")
        .selectExpr(
            "row_number() OVER (ORDER BY round(strength, 6) DESC, feature) AS position",
            "* EXCEPT (n_ranking)",
        )
        .filter(f"position <= {count}")
    )
