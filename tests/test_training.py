"""Tests for model training and scoring: holdout metrics, saved artifacts, data leakage and reproducibility."""

import json
import math
import os
import re
from dataclasses import replace
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, expr, lit

from cohortfuse.jobs import training
from cohortfuse.operators.basics import MissingColumnsError, create_local_dataframe
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.evaluation import roc_area
from cohortfuse.operators.model.outcome import (
    TrainingSettings,
    fit_model,
    fit_gbt_classifier,
)
from cohortfuse.operators.model.split import stratified_split
from cohortfuse.plans import clinical_sql, common_sql, genomic_sql, store_sql, streams
from cohortfuse.plans import model as queries
from cohortfuse.runtime import run_concurrently
from cohortfuse.schemas import PANEL_GENES, STREAM_COLUMNS
from cohortfuse.sources.tables import read_stores
from cohortfuse.streaming.puts import Scoring
from cohortfuse.streaming.runner import replay_table
from tests.compare import assert_same_rows, run_sql

SMALL_MODEL_SETTINGS = TrainingSettings(n_trees=3)


@pytest.fixture(scope="module")
def large_stores(spark):
    """Load the sf0.1 feature stores, whose thousand or more cases are enough for meaningful holdout metrics."""
    return read_stores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def run(large_stores, tmp_path_factory) -> training.TrainingRun:
    return training.train_model(large_stores, str(tmp_path_factory.mktemp("training")))


def _read_csv_rows(directory: Path) -> list[list[str]]:
    return [
        line.split(",")
        for path in directory.glob("*.csv")
        for line in path.read_text().splitlines()
    ]


def test_model_meets_holdout_metric_thresholds(run):
    assert run.model.trees.getNumTrees == 50
    assert roc_area(run.predictions.filter("subset = 'test'")) > 0.75
    log_loss_expr = "avg(-ln(IF(label = 1, probability, 1 - probability)))"
    assert (
        run.predictions.filter("subset = 'validation'")
        .selectExpr(log_loss_expr)
        .first()[0]
        < 0.65
    )
    assert run.predictions.filter("prediction != int(probability > 0.5)").isEmpty()


def test_training_writes_expected_artifacts(spark, run):
    output_dir = Path(run.model_folder).parent
    projection = run.model.projection
    feature_names = projection.features.names
    assert (output_dir / "model/features.csv").read_text().split() == [
        "feature_name",
        *feature_names,
    ]
    assert (
        list(json.loads((output_dir / "model/feature_schema.json").read_text()))
        == feature_names
    )
    cases = run.predictions.collect()
    for subset in ("train", "validation"):
        csv_rows = _read_csv_rows(output_dir / "data" / subset)
        assert sorted(row[0] for row in csv_rows) == sorted(
            str(case.label) for case in cases if case.subset == subset
        )
        assert {len(row) for row in csv_rows} == {1 + projection.n_components}
    metrics = json.loads((output_dir / "test_metrics.json").read_text())
    test_pairs = [
        (case.label, case.prediction) for case in cases if case.subset == "test"
    ]
    assert metrics["confusion_matrix"] == [
        [test_pairs.count((label, pred)) for pred in (0, 1)] for label in (0, 1)
    ]
    assert metrics["accuracy"] == pytest.approx(metrics["recall_weighted"])
    exclusion_reasons = {
        row.reason for row in spark.read.parquet(f"{output_dir}/set_aside").collect()
    }
    assert exclusion_reasons == {"no_clinical_record", "unusable_label"}


def test_saved_model_reproduces_predictions_regardless_of_column_order(
    run, large_stores, tmp_path
):
    reordered_stores = {
        name: store.select(
            store.columns[0], lit(1.0).alias("extra"), *store.columns[:0:-1]
        )
        for name, store in large_stores.items()
    }
    scored_df = training.score_cases(
        reordered_stores, run.model_folder, f"{tmp_path}/scores"
    )
    assert_same_rows(
        scored_df.dropna(subset="label"),
        run.predictions.select(scored_df.columns),
        absolute=0,
    )
    assert not scored_df.filter("label IS NULL").isEmpty()


def test_scoring_error_lists_missing_feature_columns(run, large_stores, tmp_path):
    stores = large_stores | {"genomic": large_stores["genomic"].drop("vim", "bgn")}
    with pytest.raises(MissingColumnsError, match="'vim', 'bgn'"):
        training.score_cases(stores, run.model_folder, f"{tmp_path}/scores")


def test_restarted_stream_scores_exactly_once_and_matches_batch(
    spark, run, odd_tables, tmp_path, stop_after_write
):
    job = Scoring(spark, f"{tmp_path}/out")
    stores = read_stores(spark, odd_tables)
    puts_df = replay_table(
        spark,
        f"{odd_tables}/put_records.parquet",
        f"{tmp_path}/in",
        STREAM_COLUMNS["put_records"],
    )
    stop_after_write("predictions", 1)
    with pytest.raises(Exception, match="stopped"):
        job.start(puts_df, stores, run.model_folder).awaitTermination()
    job.start(puts_df, stores, run.model_folder).awaitTermination()

    gene_exprs = common_sql.expand_template(
        f"max({common_sql.number('content')}) FILTER (name = '@') AS @", PANEL_GENES
    )
    feature_exprs = common_sql.expand_template(
        f"coalesce({common_sql.number('@::VARCHAR')}, 0)",
        run.model.projection.features.names,
    )
    features_sql = f"""{store_sql.PUTS}
        SELECT put_id, record_id AS case_id, c.case_id IS NOT NULL AS has_clinical,
            subject IS NOT NULL AS has_imaging, [{feature_exprs}] AS features
        FROM (SELECT put_id, record_id, {gene_exprs} FROM accepted JOIN entries USING (put_id)
            WHERE feature_group = 'genomic' GROUP BY 1, 2)
        LEFT JOIN {common_sql.current("clinical")} c ON c.case_id = record_id
        LEFT JOIN {common_sql.current("imaging")} ON subject = c.case_id"""
    assert_same_rows(
        job.read(),
        run.model.score(spark.createDataFrame(run_sql(features_sql, odd_tables))),
        absolute=0,
    )


def test_model_is_independent_of_holdout_data_and_partitioning(spark, odd_tables):
    stores = read_stores(spark, odd_tables)
    features = FeatureSet.of(stores)
    df = stratified_split(training.prepare_labelled_cases(stores, features))
    perturbed_df = df.withColumn(
        "features",
        expr("IF(subset = 'train', features, transform(features, v -> v + 99))"),
    )
    (model, _), (perturbed_model, _) = (
        fit_model(input_df, features, SMALL_MODEL_SETTINGS)
        for input_df in (df, perturbed_df.repartition(3))
    )
    assert_same_rows(perturbed_model.score(df), model.score(df))


def test_tree_splits_are_independent_of_default_parallelism(spark, monkeypatch):
    scores_expr = "transform(sequence(1, 4), n -> double(xxhash64(id, n))) AS scores"
    df = spark.range(40_000).selectExpr(
        "string(id) AS case_id", scores_expr, "int(scores[0] > scores[1]) AS label"
    )

    def fit_tree_splits(parallelism: int) -> list[str]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        return re.findall(
            "If .*", fit_gbt_classifier(df, SMALL_MODEL_SETTINGS).toDebugString
        )

    assert fit_tree_splits(parallelism=2) == fit_tree_splits(parallelism=4)


def test_model_predicts_majority_class_when_features_are_constant(spark):
    features = FeatureSet({"genomic": ["a"], "clinical": [], "imaging": []})
    rows = [(str(i), int(i < 8), "train", [1.0]) for i in range(10)]
    df = create_local_dataframe(
        spark, rows, "case_id string, label int, subset string, features array<double>"
    )
    assert {
        row.prediction
        for row in fit_model(df, features, SMALL_MODEL_SETTINGS)[0].score(df).collect()
    } == {1}
    with pytest.raises(ValueError, match="no labelled cases"):
        fit_model(df.limit(0), features, SMALL_MODEL_SETTINGS)


def test_loss_curve_ends_at_final_model_loss(spark, odd_tables, tmp_path):
    stores = read_stores(spark, odd_tables)
    first, _, last = sorted(training.loss_curve(stores, SMALL_MODEL_SETTINGS).collect())
    cases = training.train_model(
        stores, str(tmp_path), SMALL_MODEL_SETTINGS
    ).predictions.collect()
    assert (first.round_no, last.round_no) == (1, 3)
    assert last.train_logloss < first.train_logloss
    for subset in ("train", "validation"):
        losses = [
            -math.log(abs(1 - case.label - case.probability))
            for case in cases
            if case.subset == subset
        ]
        assert (last[f"n_{subset}"], last[f"{subset}_logloss"]) == pytest.approx(
            (len(losses), np.mean(losses))
        )


def test_target_leakage_inflates_roc_auc(large_stores):
    baseline_features = FeatureSet.of(large_stores)
    feature_sets = [
        baseline_features.only(["genomic"]),
        baseline_features,
        FeatureSet.of(large_stores, keep_leakage=True),
    ]
    results = sorted(
        training.compare_feature_sets(
            large_stores, feature_sets, replace(SMALL_MODEL_SETTINGS, n_trees=10)
        ).collect()
    )
    assert [row.n_features for row in results] == [21, 188, 213]
    assert len({(row.n_test, row.tp + row.fn) for row in results}) == 1
    assert min(row.roc_area for row in results) > 0.7
    assert results[2].roc_area > results[1].roc_area + 0.05


def test_study_writes_data_summary_and_pca_reports(spark, large_stores, tmp_path):
    result = training.run_study(large_stores, str(tmp_path)).first()
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert result.n_features == 213
    assert result.accuracy > 0.75
    assert (
        result.tn + result.fp + result.fn + result.tp
        == result.n_test
        == len(_read_csv_rows(tmp_path / "data/test"))
    )
    assert summary["imaging"]["complete"]
    assert (
        sum(summary["classes"].values())
        == result.n_train + result.n_validation + result.n_test
    )
    tables = ("variance_curve", "feature_importance", "top_features")
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in tables] == [
        result.n_components,
        20 * 213,
        30,
    ]


@pytest.fixture(scope="module")
def results(spark, sample_tables) -> dict:
    """Run the named training queries with their full settings, concurrently since they spend most time waiting."""
    named_queries = [
        queries.boosting_validation_curve,
        queries.data_type_training_job,
        queries.leakage_model_comparison,
        queries.modality_model_comparison,
        queries.new_intake_scoring_job,
        queries.survival_study_job,
        streams.stream_scoring,
    ]
    result_dfs = run_concurrently(
        spark,
        *(lambda query=query: query(spark, sample_tables) for query in named_queries),
    )
    return {query.__name__: df for query, df in zip(named_queries, result_dfs)}


def test_curve_comparison_study_and_stream_queries_return_expected_results(
    results, sample_tables
):
    curve = sorted(results["boosting_validation_curve"].collect())
    assert [row.round_no for row in curve] == list(range(1, 51)) and curve[
        -1
    ].train_logloss < curve[0].train_logloss
    modality_rows, leakage_rows = (
        sorted(results[f"{name}_model_comparison"].collect())
        for name in ("modality", "leakage")
    )
    assert [row.n_features for row in modality_rows + leakage_rows] == [
        21,
        81,
        188,
        188,
        213,
    ]
    assert modality_rows[-1][1:] == pytest.approx(leakage_rows[0][1:])
    study = results["survival_study_job"].first()
    assert {study.tn + study.fp + study.fn + study.tp} == {
        row.n_test for row in modality_rows + leakage_rows
    }
    accepted_puts_sql = (
        f"{store_sql.PUTS} SELECT put_id FROM accepted WHERE feature_group = 'genomic'"
    )
    assert_same_rows(
        results["stream_scoring"].select("put_id"),
        run_sql(accepted_puts_sql, sample_tables),
    )


@pytest.mark.parametrize(
    ("data_type", "first", "width"),
    [("genomic", "g", 21), ("genomic-clinical", "c", 81)],
)
def test_job_trains_saves_and_scores_without_imaging_data(
    results, sample_tables, data_type, first, width
):
    scored_df = results["data_type_training_job"].filter(col("data_type") == data_type)
    expected_sql = f"""SELECT case_id, {width} AS n_features,
            CASE survivalstatus WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label
        FROM {common_sql.current("genomic")} g FULL JOIN {common_sql.current("clinical")} c USING (case_id)
        WHERE {first}.case_id IS NOT NULL"""
    assert_same_rows(
        scored_df.select("case_id", "n_features", "label"),
        run_sql(expected_sql, sample_tables),
    )
    assert scored_df.filter(
        "(label IS NULL) != (subset IS NULL) OR probability IS NULL"
    ).isEmpty()
    assert roc_area(scored_df.filter("subset = 'train'")) > 0.9


def test_genomic_model_requires_clinical_labels_for_training_but_not_scoring(
    large_stores, tmp_path
):
    genomic_stores = {"genomic": large_stores["genomic"]}
    settings = replace(SMALL_MODEL_SETTINGS, data_type="genomic")
    with pytest.raises(ValueError, match="clinical feature group"):
        training.train_model(genomic_stores, f"{tmp_path}/refused", settings)
    with pytest.raises(KeyError, match="Unknown data type"):
        training.train_model(
            large_stores, f"{tmp_path}/refused", replace(settings, data_type="imaging")
        )
    run = training.train_model(
        genomic_stores | {"clinical": large_stores["clinical"]}, str(tmp_path), settings
    )
    scored_df = training.score_cases(
        genomic_stores, run.model_folder, f"{tmp_path}/scores"
    ).select("case_id", "probability")
    assert set(run.predictions.select(scored_df.columns).collect()) < set(
        scored_df.collect()
    )


def test_new_intake_is_scored_with_saved_model(results, sample_tables):
    expected_sql = f"""WITH encoded AS (
            SELECT case_id, arg_max(n_unseen, row_id) AS n_unseen FROM ({clinical_sql.CLINICAL_ENCODE_STORED_SCHEMA})
            GROUP BY 1)
        SELECT DISTINCT case_id, n_unseen IS NOT NULL AS has_clinical, n_unseen
        FROM ({genomic_sql.GENOMIC_RECORDS}) LEFT JOIN encoded USING (case_id)"""
    scored_df = results["new_intake_scoring_job"]
    assert_same_rows(
        scored_df.select("case_id", "has_clinical", "n_unseen"),
        run_sql(expected_sql, sample_tables),
    )
    assert (
        not scored_df.filter("has_imaging").isEmpty()
        and not scored_df.filter("n_unseen > 0").isEmpty()
    )
    assert roc_area(scored_df.filter("label IS NOT NULL")) > 0.6


def test_intake_ingestion_and_model_training_run_concurrently(
    spark, odd_tables, monkeypatch
):
    barrier = Barrier(2, timeout=10)

    def wait_at_barrier(*_) -> SimpleNamespace:
        barrier.wait()
        return SimpleNamespace(model_folder="saved model")

    monkeypatch.setattr("cohortfuse.jobs.end_to_end.train_model", wait_at_barrier)
    monkeypatch.setattr("cohortfuse.jobs.end_to_end.ingest_all", wait_at_barrier)
    monkeypatch.setattr(
        "cohortfuse.jobs.end_to_end.score_intake",
        lambda raw, model_folder, *_: model_folder,
    )
    assert queries.new_intake_scoring_job(spark, odd_tables) == "saved model"
