"""Tests for the stratified split and for PCA, which is checked against a NumPy SVD reference."""

import math
from collections import Counter

import numpy as np
import pytest

from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.model.components import feature_importance, top_features
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.evaluation import roc_area
from cohortfuse.operators.model.outcome import Projection
from cohortfuse.operators.model.split import stratified_split
from cohortfuse.plans import model, model_sql
from cohortfuse.schemas import PANEL_GENES
from cohortfuse.sources.tables import read_stores
from tests.compare import assert_same_rows, to_rows, run_sql

THREE_FEATURES = FeatureSet(
    {"genomic": ["b", "a"], "clinical": ["constant"], "imaging": []}
)


def _build_feature_matrix(rows: list[dict]) -> np.ndarray:
    return np.array(
        [
            [
                *map(row.get, PANEL_GENES),
                *row["clinical_features"],
                *row["imaging_features"],
            ]
            for row in rows
        ]
    )


def _compute_pca(
    scaled: np.ndarray, names: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the variances, ratios and loadings of the components needed to exceed 95% explained variance."""
    _, singular_values, loadings = np.linalg.svd(scaled, full_matrices=False)
    ratios = singular_values**2 / (singular_values**2).sum()
    n_components = np.argmax(ratios.cumsum() > 0.95) + 1
    for row in loadings:
        row *= np.sign(
            min(
                (name, value)
                for name, value in zip(names, row)
                if abs(value) >= abs(row).max() - 1e-6
            )[1]
        )
    return (
        singular_values[:n_components] ** 2 / len(scaled),
        ratios[:n_components],
        loadings[:n_components],
    )


class ExpectedPCA:
    def __init__(self, spark, tables: str):
        self.tables = tables
        self.features = FeatureSet.of(read_stores(spark, tables))
        self.cases = to_rows(run_sql(model_sql.SCALED_FEATURES, tables))
        fit_matrix = _build_feature_matrix(
            [case for case in self.cases if case["fitted"]]
        )
        self.variances, self.ratios, self.loadings = _compute_pca(
            fit_matrix, self.features.names
        )
        self.weights = np.abs(self.loadings) * self.ratios[:, None]
        self.importance = (self.weights - self.weights.min(axis=1)[:, None]) / np.ptp(
            self.weights, axis=1
        )[:, None]

    def by_feature(self, **columns: np.ndarray) -> list[dict]:
        return [
            {
                "pc": pc,
                "feature": self.features.names[feature_idx],
                "modality": self.features.modalities[feature_idx],
            }
            | {name: values[pc, feature_idx] for name, values in columns.items()}
            for pc, feature_idx in np.ndindex(next(iter(columns.values())).shape)
        ]


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables"])
def expected(request, spark) -> ExpectedPCA:
    return ExpectedPCA(spark, request.getfixturevalue(request.param))


def test_variance_curve(spark, expected):
    component_stats = zip(expected.variances, expected.ratios, expected.ratios.cumsum())
    rows = [
        {
            "pc": pc,
            "variance": variance,
            "ratio": ratio,
            "cumulative_ratio": cumulative_ratio,
        }
        | {"n_components": len(expected.ratios)}
        for pc, (variance, ratio, cumulative_ratio) in enumerate(component_stats)
    ]
    assert_same_rows(model.pca_variance_curve(spark, expected.tables), rows)


def test_loadings(spark, expected):
    assert_same_rows(
        model.pca_loadings(spark, expected.tables),
        expected.by_feature(loading=expected.loadings),
    )


def test_scores_include_unlabelled_cases(spark, expected):
    rows = [
        {"case_id": case["case_id"], "pc": pc, "fitted": case["fitted"], "score": score}
        for case, scores in zip(
            expected.cases, _build_feature_matrix(expected.cases) @ expected.loadings.T
        )
        for pc, score in enumerate(scores)
    ]
    assert_same_rows(model.pca_scores(spark, expected.tables), rows, absolute=1e-7)


def test_feature_importance(spark, expected):
    modalities = np.array(expected.features.modalities)
    means = np.stack(
        [
            expected.importance[:, modalities == modality].mean(axis=1)
            for modality in modalities
        ],
        axis=1,
    )
    rows = expected.by_feature(
        weight=expected.weights[:20],
        importance=expected.importance,
        modality_mean=means,
    )
    assert_same_rows(model.pca_feature_importance(spark, expected.tables), rows)


def test_top_features(spark, expected):
    x, y, _, _, strength = expected.importance[:5, None]
    rows = expected.by_feature(strength=strength, x=x, y=y)
    rows.sort(key=lambda row: (-round(row["strength"], 6), row["feature"]))
    for position, row in enumerate(rows, start=1):
        row["position"] = position + row.pop("pc")
    assert_same_rows(model.pca_top_features(spark, expected.tables), rows[:30])


def test_export_fits_projection_on_training_set_only(spark, expected):
    exported = {
        row.case_id: row
        for row in model.training_files_export(spark, expected.tables).collect()
    }
    cases = to_rows(run_sql(model_sql.TRAINING_MATRIX, expected.tables))
    subsets = {
        row.case_id: row.subset
        for row in model.stratified_split(spark, expected.tables).collect()
    }
    assert subsets == {
        case["case_id"]: exported[case["case_id"]].subset for case in cases
    }
    values = _build_feature_matrix(cases)
    is_train = np.array([subsets[case["case_id"]] == "train" for case in cases])
    train = values[is_train]
    scaled = (values - train.mean(axis=0)) / np.where(
        train.std(axis=0) > 1e-12, train.std(axis=0), 1
    )
    for case, scores in zip(
        cases, scaled @ _compute_pca(scaled[is_train], expected.features.names)[2].T
    ):
        label, *exported_scores = exported[case["case_id"]].csv_line.split(",")
        assert label == str(case["label"])
        assert list(map(float, exported_scores)) == pytest.approx(scores, abs=1e-7)


def test_complementary_and_constant_features(spark):
    cases = create_local_dataframe(
        spark,
        {"features": [[1, 0, 0.1], [0, 1, 0.1], [1, 0, 0.1]]},
        "features array<double>",
    )
    projection = Projection.fit(cases, THREE_FEATURES)
    assert projection.scaler.stds == pytest.approx(
        [math.sqrt(2) / 3] * 2 + [0], rel=1e-12, abs=0
    )
    assert projection.components.loadings == [
        pytest.approx([-math.sqrt(0.5), math.sqrt(0.5), 0], rel=1e-12, abs=0)
    ]
    unseen_cases = create_local_dataframe(
        spark, {"features": [[0, 0, 5.1]]}, "features array<double>"
    )
    assert projection.scaler.transform(unseen_cases).first().features[
        2
    ] == pytest.approx(5)
    importance = feature_importance(
        projection.components.loading_table(spark, THREE_FEATURES)
    )
    assert top_features(importance).isEmpty()
    assert [
        row.feature
        for row in top_features(importance, ranked_by=[0], count=2).collect()
    ] == ["a", "b"]


@pytest.mark.parametrize("n_cases", [0, 1, 3])
def test_zero_variance_input_yields_no_components(spark, n_cases):
    cases = create_local_dataframe(
        spark, {"features": [[1.0, 2.0, 0.1]] * n_cases}, "features array<double>"
    )
    projection = Projection.fit(cases, THREE_FEATURES)
    assert projection.scaler.statistics(spark, THREE_FEATURES).count() == (
        3 if n_cases else 0
    )
    assert projection.components.variance_curve(spark).isEmpty()
    assert [row.scores for row in projection.transform(cases).collect()] == [
        []
    ] * n_cases


def test_leakage_filter_is_configurable(spark, odd_tables):
    stores = read_stores(spark, odd_tables)
    variants = [{}, {"keep_leakage": True}, {"leakage_prefixes": ["pathological"]}]
    assert [len(FeatureSet.of(stores, **variant).names) for variant in variants] == [
        188,
        213,
        187,
    ]


@pytest.mark.parametrize(
    ("n_cases", "n_ones"), [(0, 0), (1, 1), (2, 1), (7, 0), (11, 1), (1001, 333)]
)
def test_split_sizes_and_class_proportions_are_exact(spark, n_cases, n_ones):
    cases = spark.range(n_cases).selectExpr(
        "concat('it\\'s ', id) AS case_id", f"int(id < {n_ones}) AS label"
    )
    counts = Counter(
        (row.subset, row.label) for row in stratified_split(cases).collect()
    )
    for subset, divisor in (("test", 5), ("validation", 10)):
        size = math.ceil(n_cases / divisor)
        assert counts[subset, 0] + counts[subset, 1] == size
        assert abs(counts[subset, 1] * n_cases - size * n_ones) <= n_cases / 2
        n_cases = n_cases - size
        n_ones = n_ones - counts[subset, 1]
    assert (counts["train", 0], counts["train", 1]) == (n_cases - n_ones, n_ones)


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    cases = spark.range(1000, 2000).selectExpr(
        "string(id) AS case_id", "int(id % 3 = 0) AS label"
    )
    baseline_ids, repartitioned_ids, reseeded_ids = (
        {
            int(row.case_id)
            for row in stratified_split(df, seed).filter("subset = 'test'").collect()
        }
        for df, seed in ((cases, 0), (cases.repartition(5), 0), (cases, 1))
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids
    assert np.mean(list(baseline_ids)) == pytest.approx(1500, abs=60)


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.1), (0, 0.5), (0, 0.5000001), (0, 0.0)]
    predictions = create_local_dataframe(spark, rows, "label int, probability double")
    assert roc_area(predictions) == pytest.approx((3 + 1.5 + 1) / 9)
    assert roc_area(predictions.filter("label = 1")) is None
