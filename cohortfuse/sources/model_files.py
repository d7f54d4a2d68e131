"""Model persistence: human-readable JSON and CSV for features, scaler and components; MLlib format for the trees."""

import csv
import io
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cohortfuse.operators.datasets import ALL_MODALITIES
from cohortfuse.operators.model.components import Components
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.outcome import OutcomeModel, Projection
from cohortfuse.operators.model.scaler import Scaler
from cohortfuse.operators.model.split import SUBSETS
from cohortfuse.runtime import run_concurrently
from cohortfuse.sources import files

CSV_LINE = "concat_ws(',', string(label), scores::array<string>)"


def save_features(spark: SparkSession, features: FeatureSet, folder: str) -> None:
    """Write the feature list, its schema, the feature order required for scoring, and the data type."""
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer, lineterminator="\n").writerows(
        [name] for name in ["feature_name", *features.names]
    )
    files.write_text(spark, f"{folder}/features.csv", csv_buffer.getvalue())
    files.write_json(
        spark, f"{folder}/feature_schema.json", dict.fromkeys(features.names, "double")
    )
    files.write_json(spark, f"{folder}/feature_order.json", features.by_modality)
    files.write_json(spark, f"{folder}/data_type.json", features.data_type)


def load_features(spark: SparkSession, folder: str) -> FeatureSet:
    """Load a model's feature set, defaulting to all three modalities if no data type was saved."""
    data_type_path = f"{folder}/data_type.json"
    data_type = (
        files.read_json(spark, data_type_path)
        if files.exists(spark, data_type_path)
        else ALL_MODALITIES
    )
    return FeatureSet(files.read_json(spark, f"{folder}/feature_order.json"), data_type)


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    files.write_json(spark, f"{folder}/scaler.json", asdict(scaler))


def save_projection(spark: SparkSession, projection: Projection, folder: str) -> None:
    save_features(spark, projection.features, folder)
    save_scaler(spark, projection.scaler, folder)
    files.write_json(spark, f"{folder}/components.json", asdict(projection.components))


def load_projection(spark: SparkSession, folder: str) -> Projection:
    return Projection(
        load_features(spark, folder),
        Scaler(**files.read_json(spark, f"{folder}/scaler.json")),
        Components(**files.read_json(spark, f"{folder}/components.json")),
    )


def save_model(spark: SparkSession, model: OutcomeModel, folder: str) -> None:
    """Save a model to a folder, which must not already contain one."""
    save_projection(spark, model.projection, folder)
    model.trees.save(f"{folder}/trees")


def load_model(spark: SparkSession, folder: str) -> OutcomeModel:
    return OutcomeModel(
        load_projection(spark, folder), GBTClassificationModel.load(f"{folder}/trees")
    )


def write_trainer_csv(
    projected: DataFrame, folder: str, subsets: Sequence[str] = SUBSETS
) -> None:
    """Write one folder of headerless CSV per subset for external trainers, with the label followed by the scores."""

    def write_subset(subset: str) -> None:
        lines = projected.filter(f"subset = '{subset}'").selectExpr(CSV_LINE)
        # Each row is already a formatted CSV line. A tab separator stops the writer from quoting it for its commas.
        lines.write.csv(f"{folder}/{subset}", sep="\t")

    run_concurrently(
        projected.sparkSession, *(partial(write_subset, subset) for subset in subsets)
    )
