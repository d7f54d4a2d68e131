"""Queries on the design matrix, its principal components, and the models that are trained on them."""

import time
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.sql import literal, literals, quoted
from cohortfuse.jobs import training
from cohortfuse.jobs.end_to_end import RawInputs, run_end_to_end, train_and_score_intake
from cohortfuse.operators.basics import union_all
from cohortfuse.operators.datasets import DATA_TYPES
from cohortfuse.operators.model import components, design, split
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.outcome import Projection
from cohortfuse.operators.model.scaler import Scaler
from cohortfuse.runtime import checkpoint, run_concurrently, new_folder
from cohortfuse.sources import model_files
from cohortfuse.sources.tables import read_stores, read_table

_FITTED_FLAG = "label IS NOT NULL AS fitted"


def _feature_exprs_by_modality(features: FeatureSet) -> list[str]:
    """Build expressions that split ``features`` into one column per gene and one array for each other modality."""
    genes, clinical, imaging = features.by_modality.values()
    return [
        *(f"features[{index}] AS {quoted(gene)}" for index, gene in enumerate(genes)),
        f"slice(features, {len(genes) + 1}, {len(clinical)}) AS clinical_features",
        f"slice(features, {len(genes) + len(clinical) + 1}, {len(imaging)}) AS imaging_features",
    ]


def _load_known_cases(spark: SparkSession, tables: str) -> tuple[DataFrame, FeatureSet]:
    stores = read_stores(spark, tables)
    features = FeatureSet.of(stores)
    return design.get_current_cases(stores, features), features


def _load_cases_and_fit_projection(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, Projection]:
    """Load all known cases and fit the scaler and PCA on the labelled ones."""
    cases, features = _load_known_cases(spark, tables)
    cases = checkpoint(cases)
    return cases, Projection.fit(design.filter_labelled(cases), features)


def training_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each labelled case's current label and features, dropping leakage columns and imputing nulls with 0."""
    stores = read_stores(spark, tables)
    features = FeatureSet.of(stores)
    cases = training.prepare_labelled_cases(
        stores, features, new_folder(spark, "training-matrix")
    )
    return cases.selectExpr("case_id", "label", *_feature_exprs_by_modality(features))


def training_feature_list(spark: SparkSession, tables: str) -> DataFrame:
    """List every joined column with its role, and save the feature list, schema and order for scoring."""
    stores = read_stores(spark, tables)
    features = FeatureSet.of(stores)
    model_files.save_features(spark, features, new_folder(spark, "feature-list"))
    return design.build_column_inventory(
        stores,
        features,
        design.filter_labelled(design.get_current_cases(stores, features)),
    )


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the labelled cases into train, validation and test sets of exact sizes, stratified by label."""
    return split.stratified_split(
        checkpoint(
            design.get_case_labels(read_stores(spark, tables, ("genomic", "clinical")))
        )
    )


def training_files_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the training CSV with the label as the first column, and return each case with its CSV line."""
    projected = training.export_training_files(
        read_stores(spark, tables), new_folder(spark, "training-files")
    )
    return projected.selectExpr(
        "case_id",
        "subset",
        "label",
        "size(scores) AS n_components",
        f"{model_files.CSV_LINE} AS csv_line",
    )


def scaler_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the scaler, and return the mean and population standard deviation of every feature."""
    cases, features = _load_known_cases(spark, tables)
    scaler = Scaler.fit(design.filter_labelled(cases))
    output_dir = new_folder(spark, "scaler")
    model_files.save_features(spark, features, output_dir)
    model_files.save_scaler(spark, scaler, output_dir)
    return scaler.statistics(spark, features)


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise all known cases with a scaler fitted on the labelled ones."""
    cases, features = _load_known_cases(spark, tables)
    cases = checkpoint(cases)
    return (
        Scaler.fit(design.filter_labelled(cases))
        .transform(cases)
        .selectExpr("case_id", _FITTED_FLAG, *_feature_exprs_by_modality(features))
    )


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise feature correlations within and across modalities."""
    cases, features = _load_known_cases(spark, tables)
    return components.correlations(checkpoint(design.filter_labelled(cases)), features)


def pca_variance_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the explained variance of each principal component needed to reach 95% of the total."""
    _, projection = _load_cases_and_fit_projection(spark, tables)
    return projection.components.variance_curve(spark)


def pca_loadings(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the PCA projection, and return every feature's loading on each component."""
    _, projection = _load_cases_and_fit_projection(spark, tables)
    model_files.save_projection(spark, projection, new_folder(spark, "components"))
    return projection.components.loading_table(spark, projection.features).drop("ratio")


def pca_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Project all known cases onto the principal components fitted on the labelled ones."""
    cases, projection = _load_cases_and_fit_projection(spark, tables)
    scores = projection.transform(cases).selectExpr(
        "case_id", _FITTED_FLAG, "posexplode(scores) AS (pc, score)"
    )
    return scores.select("case_id", "pc", "fitted", "score")


def pca_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Return heatmap data for feature and modality importance in the first 20 components."""
    _, projection = _load_cases_and_fit_projection(spark, tables)
    return components.feature_importance(
        projection.components.loading_table(spark, projection.features)
    )


def pca_top_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 30 features of the fifth component with their correlation circle coordinates."""
    return components.top_features(pca_feature_importance(spark, tables))


def boosting_validation_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training and validation loss after each boosting round to detect overfitting."""
    return training.loss_curve(read_stores(spark, tables))


def modality_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each added modality's contribution by training the same model on each data type's features."""
    stores = read_stores(spark, tables)
    features = FeatureSet.of(stores)
    results = training.compare_feature_sets(
        stores, [features.only(modalities) for modalities in DATA_TYPES.values()]
    )
    return results.selectExpr(
        f"array({literals(DATA_TYPES)})[variant] AS data_type", "* EXCEPT (variant)"
    )


def leakage_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much the leakage columns inflate the metrics by training the same model with and without them."""
    stores = read_stores(spark, tables)
    results = training.compare_feature_sets(
        stores, [FeatureSet.of(stores), FeatureSet.of(stores, keep_leakage=True)]
    )
    return results.selectExpr("variant = 1 AS leakage_kept", "* EXCEPT (variant)")


def survival_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and evaluate the outcome model, and return its prediction for every labelled case."""
    run = training.train_model(
        read_stores(spark, tables), new_folder(spark, "training")
    )
    return run.predictions.select(
        "case_id", "subset", "label", "probability", "prediction"
    )


def survival_study_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the exploratory study with all clinical features, PCA reports and a ten-tree model."""
    return training.run_study(read_stores(spark, tables), new_folder(spark, "study"))


def batch_scoring_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model, then score all known cases using only the saved model artifacts."""
    stores = read_stores(spark, tables)
    run = training.train_model(stores, new_folder(spark, "training"))
    return training.score_cases(stores, run.model_folder, new_folder(spark, "scores"))


def data_type_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save genomic and genomic-clinical models for a site without imaging, and score the cases with each."""
    stores = read_stores(spark, tables, ("genomic", "clinical"))

    def train_and_score(data_type: str) -> DataFrame:
        output_dir = new_folder(spark, data_type)
        run = training.train_model(
            stores,
            output_dir,
            replace(training.PRODUCTION_SETTINGS, data_type=data_type),
        )
        scored = training.score_cases(stores, run.model_folder, f"{output_dir}/scores")
        return scored.join(
            run.predictions.select("case_id", "subset"), "case_id", "left"
        ).selectExpr(
            f"{literal(data_type)} AS data_type",
            "case_id",
            f"{len(run.model.projection.features.names)} AS n_features",
            *("label", "subset", "probability", "prediction"),
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(train_and_score, name)
                for name in ("genomic", "genomic-clinical")
            ),
        )
    )


def _read_raw_inputs(spark: SparkSession, tables: str) -> RawInputs:
    return RawInputs(
        *(read_table(spark, tables, field.name) for field in fields(RawInputs))
    )


def raw_to_prediction_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest raw genomic, clinical and imaging inputs into feature groups, train a model and return its predictions."""
    predictions = run_end_to_end(
        _read_raw_inputs(spark, tables), new_folder(spark, "end-to-end"), time.time()
    )
    return predictions.select(
        "case_id", "label", "has_imaging", "subset", "probability", "prediction"
    )


def new_intake_scoring_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model on the stored cohort, then score a batch of new cases directly from their raw inputs."""
    stores = read_stores(spark, tables)
    raw_inputs = _read_raw_inputs(spark, tables)
    return train_and_score_intake(
        stores,
        raw_inputs,
        new_folder(spark, "training"),
        new_folder(spark, "intake"),
        time.time(),
    )
