import math
import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from cohortfuse.llm.cumulative_link import fit_cumulative_link
from cohortfuse.llm.ordinal import OrdinalModel, sample_rated_examples
from cohortfuse.llm.quality import fit_quality, score_quality, select_quality
from cohortfuse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table, words


def make_ratings_df(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), grade=pa.float64())


def generate_text_with_quality(grade: int, seed: int) -> str:
    """Generate text for a quality grade from 0 to 3; lower grades have more uppercase words ending in "!!"."""
    rng = random.Random(-seed)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < (3 - grade) / 3 else word
        for word in words(120, seed)
    )


def generate_text_with_severity(severity: int, seed: int) -> str:
    """Generate text with synthetic toxic words, using one stem per severity from 1 to 3 and random suffixes."""
    stem = ["", "grumbl", "Zorch", "ВРАКС"][severity]
    return generate_text(60, seed) + "".join(
        f" ({stem}{suffix})" for suffix in words(3, -seed - 1)
    )


@pytest.fixture(scope="module")
def grades(spark):
    return make_ratings_df(spark, ((doc_id, doc_id % 4) for doc_id in range(600)))


@pytest.fixture(scope="module")
def quality_model(spark, grades) -> OrdinalModel:
    return fit_quality(
        documents(
            spark, ((i, generate_text_with_quality(i % 4, i)) for i in range(600))
        ),
        grades,
        "grade",
    )


@pytest.fixture(scope="module")
def toxicity_model(spark, grades) -> OrdinalModel:
    return fit_toxicity(
        documents(
            spark, ((i, generate_text_with_severity(i % 4, i)) for i in range(600))
        ),
        grades,
        "grade",
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-2.0, -0.2, 0.3, 2.5]
    labels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_cumulative_link(
        features.astype(np.float32), labels, lasso=0.0, ridge=0.01
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.06
    )
    sparse_weights, _ = fit_cumulative_link(
        features, labels, lasso=300.0, ridge=0.01, only_positive=True
    )
    assert sparse_weights[0] > 1 and sparse_weights[1:].tolist() == [0, 0]


def test_predicts_held_out_quality_grades(spark, quality_model):
    assert (
        quality_model.grades == [0, 1, 2, 3]
        and (np.diff(quality_model.thresholds) > 0).all()
    )
    holdout_df = documents(
        spark, ((i, generate_text_with_quality(i % 4, i)) for i in range(1000, 1200))
    )
    scored_rows = score_quality(holdout_df, quality_model, min_grade=2).collect()
    assert fmean(abs(row.expected_grade - row.doc_id % 4) for row in scored_rows) < 0.1
    assert (
        fmean(
            row.kept == (row.doc_id % 4 >= 2) == (row.tail_probability >= 0.5)
            for row in scored_rows
        )
        >= 0.98
    )
    selected_df = select_quality(holdout_df, quality_model, min_grade=2)
    assert selected_df.collect() == [
        row
        for row, prediction in zip(holdout_df.collect(), scored_rows)
        if prediction.kept
    ]


def test_predicts_held_out_severities(spark, toxicity_model):
    holdout_df = documents(
        spark, ((i, generate_text_with_severity(i % 4, i)) for i in range(1000, 1200))
    )
    scored_rows = score_toxicity(holdout_df, toxicity_model).collect()
    assert (
        fmean(abs(row.expected_severity - row.doc_id % 4) for row in scored_rows) < 0.1
    )
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in scored_rows)
    assert (
        drop_toxic(holdout_df, toxicity_model).collect()
        == holdout_df.filter("doc_id % 4 = 0").collect()
    )


def test_detects_toxicity_at_end_of_long_text(spark, toxicity_model):
    padding = generate_text(300_000, 1)
    documents_df = documents(
        spark, [(1, padding), (2, f"{padding} {generate_text_with_severity(1, 7)}")]
    )
    scored_df = score_toxicity(documents_df, toxicity_model)
    assert [row.toxic for row in scored_df.select("toxic").collect()] == [False, True]


def test_scores_edge_case_rows(spark, quality_model, toxicity_model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, generate_text(300_000, 1))
    ] * 2
    scored_rows = score_toxicity(
        score_quality(documents(spark, rows), quality_model), toxicity_model
    ).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == rows
    assert all(
        0 <= row.expected_grade <= 3
        and 0 <= row.expected_severity < 0.5
        and not row.toxic
        for row in scored_rows
    )
    assert [row.kept for row in scored_rows[:4] + scored_rows[-2:]] == [False] * 4 + [
        True
    ] * 2


def test_sample_respects_max_examples_and_excludes_invalid_ratings(spark):
    documents_df = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    ratings_df = make_ratings_df(
        spark,
        [(1, 0), (1, 0), (1, 2), (2, 1), (3, None), (4, math.nan), (5, 1), (None, 1)],
    )
    examples_df = sample_rated_examples(
        documents_df, ratings_df, "grade", "doc_id", "text", max_examples=10
    )
    assert sorted(map(tuple, examples_df.collect())) == [
        (1, 0, "a"),
        (1, 2, "a"),
        (2, 1, None),
    ]
    assert (
        sample_rated_examples(
            documents_df, ratings_df, "grade", "doc_id", "text", max_examples=2
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    ("rated", "expected"),
    [([], None), ([(1, 0), (2, 0)], 0), ([(2, 0), (3, 0), (4, 3)], 1)],
)
def test_too_few_ratings_produce_constant_model(spark, rated, expected):
    documents_df = documents(spark, [(1, "some words"), (2, None), (3, ""), (4, " ")])
    scored_rows = score_toxicity(
        documents_df, fit_toxicity(documents_df, make_ratings_df(spark, rated), "grade")
    ).collect()
    assert [(row.expected_severity, row.toxic) for row in scored_rows] == [
        (pytest.approx(expected), False)
    ] * 4


def test_model_fit_on_empty_input_keeps_all_non_empty_texts(spark, grades):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, grades, "grade")
    assert (
        score_quality(empty_df, model).collect()
        == drop_toxic(empty_df, model).collect()
        == []
    )
    assert select_quality(documents(spark, [(1, "ANY!!"), (2, "")]), model).count() == 1


def test_model_save_load_round_trip(spark, toxicity_model, tmp_path):
    toxicity_model.save(spark, str(tmp_path / "model.json"))
    assert OrdinalModel.load(spark, str(tmp_path / "model.json")) == toxicity_model
