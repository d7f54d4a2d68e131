"""Jobs to train, analyze, compare and apply outcome models. Each run writes to its own output directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cohortfuse.functions.metrics import CONFUSION_CELLS
from cohortfuse.operators.basics import require_columns, create_local_dataframe
from cohortfuse.operators.model import design, evaluation
from cohortfuse.operators.model.components import feature_importance, top_features
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.outcome import (
    OutcomeModel,
    Projection,
    TrainingSettings,
    fit_model,
)
from cohortfuse.operators.model.split import SUBSETS, stratified_split, subset_sizes
from cohortfuse.operators.records import Stores, completeness
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import LABEL_COLUMN
from cohortfuse.sources import files, model_files
from cohortfuse.sources.tables import save_table

logger = logging.getLogger(__name__)

PRODUCTION_SETTINGS = TrainingSettings()

# For quick exploratory analysis: few trees, all clinical columns (even leaky ones), PCA fit on train and validation.
STUDY_SETTINGS = TrainingSettings(
    n_trees=10, fit_on=("train", "validation"), keep_leakage=True
)


@dataclass(frozen=True)
class TrainingRun:
    """A trained model, the directory it was saved to, and its predictions for all labelled cases."""

    model: OutcomeModel
    model_folder: str
    predictions: DataFrame


def prepare_labelled_cases(
    stores: Stores, features: FeatureSet, output: str | None = None
) -> DataFrame:
    """Return the checkpointed design matrix. If ``output`` is set, write unlabelled cases to ``output/set_aside``."""
    require_columns(
        design.require_store(stores, "clinical"),
        [LABEL_COLUMN],
        "The clinical feature group",
    )
    cases = checkpoint(design.get_current_cases(stores, features))
    if output:
        design.filter_unlabelled(cases).write.parquet(f"{output}/set_aside")
    return design.filter_labelled(cases)


def _test_confusion_counts(predictions: DataFrame) -> DataFrame:
    return evaluation.compute_confusion_counts(predictions.filter("subset = 'test'"))


def train_model(
    stores: Stores, output: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> TrainingRun:
    """Join and split the data, fit the scaler, PCA and boosted trees, and evaluate on the test set.

    Requires only the clinical feature group and the groups for the configured data type.
    Writes ``set_aside``, ``model``, ``data`` (trainer CSV files), ``predictions`` and ``test_metrics.json``.
    """
    spark = stores["genomic"].sparkSession
    model_folder = f"{output}/model"
    features = settings.features_of(stores)
    cases = stratified_split(
        prepare_labelled_cases(stores, features, output), settings.seed
    )
    model, projected = fit_model(cases, features, settings)

    def save_and_verify_model() -> None:
        model_files.save_model(spark, model, model_folder)
        loaded = model_files.load_model(spark, model_folder)
        if (
            loaded.projection != model.projection
            or loaded.trees.toDebugString != model.trees.toDebugString
        ):
            raise RuntimeError(
                f"The model in {model_folder} does not load as it was saved"
            )

    def predict_and_evaluate() -> DataFrame:
        predictions = save_table(
            model.score_projected(projected), f"{output}/predictions"
        )
        metrics = (
            evaluation.with_metrics(_test_confusion_counts(predictions))
            .first()
            .asDict()
        )
        metrics["confusion_matrix"] = [
            [metrics["tn"], metrics["fp"]],
            [metrics["fn"], metrics["tp"]],
        ]
        files.write_json(spark, f"{output}/test_metrics.json", metrics)
        logger.info("Test metrics: %s", metrics)
        return predictions

    write_csv = partial(
        model_files.write_trainer_csv,
        projected,
        f"{output}/data",
        ("train", "validation"),
    )
    predictions, *_ = run_concurrently(
        spark, predict_and_evaluate, save_and_verify_model, write_csv
    )
    return TrainingRun(model, model_folder, predictions)


def score_cases(stores: Stores, model_folder: str, output: str) -> DataFrame:
    """Score all cases matching a saved model's data type and write the predictions to ``output``."""
    model = model_files.load_model(stores["genomic"].sparkSession, model_folder)
    scored = model.score(design.get_current_cases(stores, model.projection.features))
    return save_table(
        scored.select("case_id", "label", "probability", "prediction"), output
    )


def export_training_files(
    stores: Stores, output: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Export inputs for an external trainer: CSV files to ``data``, and the scaler and PCA components to ``model``.

    Returns the cases with ``subset`` and ``scores`` columns.
    """
    features = settings.features_of(stores)
    cases = stratified_split(
        prepare_labelled_cases(stores, features, output), settings.seed
    )
    projection = Projection.fit(
        settings.fitted_cases(cases), features, settings.kept_variance
    )
    model_files.save_projection(cases.sparkSession, projection, f"{output}/model")
    projected = checkpoint(projection.transform(cases))
    model_files.write_trainer_csv(projected, f"{output}/data")
    return projected


def run_study(
    stores: Stores, output: str, settings: TrainingSettings = STUDY_SETTINGS
) -> DataFrame:
    """Summarize the data and its principal components, train a small model, and return one row of test metrics.

    Writes ``summary.json``, ``variance_curve``, ``feature_importance``, ``top_features`` and CSV files in ``data``.
    An incomplete imaging feature group logs a warning but does not fail the job.
    """
    spark = stores["genomic"].sparkSession
    features = settings.features_of(stores)
    imaging = None
    if features.by_modality["imaging"]:
        imaging = completeness(stores["imaging"]).first().asDict()
        logger.log(
            logging.INFO if imaging["complete"] else logging.WARNING,
            "Imaging feature group: %s",
            imaging,
        )
    cases = stratified_split(
        prepare_labelled_cases(stores, features, output), settings.seed
    )
    model, projected = fit_model(cases, features, settings)

    components = model.projection.components
    importance = feature_importance(components.loading_table(spark, features))
    sizes, class_counts, *_ = run_concurrently(
        spark,
        partial(subset_sizes, projected),
        projected.groupBy("label").count().collect,
        partial(model_files.write_trainer_csv, projected, f"{output}/data"),
        partial(
            save_table, components.variance_curve(spark), f"{output}/variance_curve"
        ),
        partial(save_table, importance, f"{output}/feature_importance"),
        partial(save_table, top_features(importance), f"{output}/top_features"),
    )
    dims = {
        "n_features": len(features.names),
        "n_components": model.projection.n_components,
    }
    summary = {
        "imaging": imaging,
        "n_cases": sum(sizes.values()),
        "subsets": sizes,
        "classes": dict(class_counts),
        **dims,
    }
    files.write_json(spark, f"{output}/summary.json", summary)
    counts = _test_confusion_counts(model.score_projected(projected)).selectExpr(
        *(f"{sizes[subset]}L AS n_{subset}" for subset in SUBSETS),
        *(f"{dim} AS {name}" for name, dim in dims.items()),
        *CONFUSION_CELLS,
    )
    return evaluation.with_metrics(
        counts, ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
    )


def loss_curve(
    stores: Stores, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Return train and validation log loss after each boosting round. Validation loss does not affect training."""
    spark = stores["genomic"].sparkSession
    eval_subsets = ("train", "validation")
    features = settings.features_of(stores)
    model, projected = fit_model(
        stratified_split(prepare_labelled_cases(stores, features), settings.seed),
        features,
        settings,
    )
    loss_tasks = (
        partial(model.loss_by_tree, projected.filter(f"subset = '{subset}'"))
        for subset in eval_subsets
    )
    sizes, *losses = run_concurrently(
        spark, partial(subset_sizes, projected), *loss_tasks
    )
    return create_local_dataframe(
        spark,
        [
            (round_no, *(sizes[subset] for subset in eval_subsets), *loss)
            for round_no, loss in enumerate(zip(*losses), start=1)
        ],
        "round_no int, n_train bigint, n_validation bigint, train_logloss double, validation_logloss double",
    )


def compare_feature_sets(
    stores: Stores,
    variants: Sequence[FeatureSet],
    settings: TrainingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train one model per feature set concurrently on the same split. ``variant`` is the index into ``variants``."""
    spark = stores["genomic"].sparkSession
    all_features = FeatureSet.of(stores, keep_leakage=True)
    cases = stratified_split(
        prepare_labelled_cases(stores, all_features), settings.seed
    )

    def evaluate_variant(variant: int, features: FeatureSet) -> tuple:
        model, projected = fit_model(
            all_features.narrow(cases, features), features, settings
        )
        predictions = checkpoint(
            model.score_projected(projected.filter("subset = 'test'"))
        )
        counts = evaluation.compute_confusion_counts(predictions).first()
        roc_auc = evaluation.roc_area(predictions)
        return (
            variant,
            len(features.names),
            model.projection.n_components,
            sum(counts),
            *counts,
            roc_auc,
        )

    results = create_local_dataframe(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_variant, *args) for args in enumerate(variants))
        ),
        "variant int, n_features int, n_components int, n_test long, tn long, fp long, fn long, tp long, area double",
    )
    return evaluation.with_metrics(results, ("accuracy", "f1_binary")).selectExpr(
        "* EXCEPT (area)", "area AS roc_area"
    )
