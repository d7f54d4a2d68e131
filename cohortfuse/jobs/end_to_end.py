"""End-to-end pipeline: ingest raw inputs into three feature groups, then predict with a new or saved model."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cohortfuse.functions.sql import array_of, quoted
from cohortfuse.jobs.clinical import ingest_clinical
from cohortfuse.jobs.genomic import ingest_genomic
from cohortfuse.jobs.imaging import ingest_imaging
from cohortfuse.jobs.training import PRODUCTION_SETTINGS, train_model
from cohortfuse.operators.clinical import filter_indicator_names
from cohortfuse.operators.model.design import (
    get_current_cases,
    add_missing_feature_columns,
)
from cohortfuse.operators.model.outcome import TrainingSettings
from cohortfuse.operators.records import Stores, current_records
from cohortfuse.runtime import run_concurrently
from cohortfuse.schemas import LEAKAGE_COLUMNS, MODALITIES
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.files import publish_atomically, read_json, write_json
from cohortfuse.sources.model_files import load_model
from cohortfuse.sources.volumes import VolumeStore


@dataclass(frozen=True)
class RawInputs:
    """Input DataFrames for a new batch of cases, as returned by the readers in ``sources``."""

    expression_lines: DataFrame
    clinical_cases: DataFrame
    imaging_roster: DataFrame
    scan_files: DataFrame
    seg_frames: DataFrame


def ingest_all(raw: RawInputs, output: str, run_time: float) -> dict[str, DataFrame]:
    """Ingest the inputs into ``output/groups/<modality>`` and ``output/volumes``, and return the three groups.

    A restart with the same output skips the stages marked complete in ``output/finished``. It reuses the original
    run time so that an interrupted stage can identify the records it has already appended.
    """
    spark = raw.clinical_cases.sparkSession
    publish_atomically(
        spark,
        f"{output}/run",
        lambda folder: write_json(spark, f"{folder}/time.json", run_time),
    )
    run_time = read_json(spark, f"{output}/run/time.json")
    groups = {
        modality: FeatureGroup(spark, f"{output}/groups/{modality}")
        for modality in MODALITIES
    }
    volume_store = VolumeStore(spark, f"{output}/volumes")
    stages = {
        "genomic": partial(ingest_genomic, raw.expression_lines),
        "clinical": partial(ingest_clinical, raw.clinical_cases),
        "imaging": partial(
            ingest_imaging,
            raw.imaging_roster,
            raw.scan_files,
            raw.seg_frames,
            volume_store,
        ),
    }

    def ingest(modality: str) -> None:
        publish_atomically(
            spark,
            f"{output}/finished/{modality}",
            lambda _: stages[modality](groups[modality], run_time),
        )

    run_concurrently(spark, *(partial(ingest, modality) for modality in MODALITIES))
    return {modality: group.read() for modality, group in groups.items()}


def run_end_to_end(
    raw: RawInputs,
    output: str,
    run_time: float,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Run ``ingest_all``, train on the groups, save the run to ``output/training``, and return the predictions."""
    spark = raw.clinical_cases.sparkSession
    stores = ingest_all(raw, output, run_time)
    publish_atomically(
        spark,
        f"{output}/training",
        lambda folder: train_model(stores, folder, settings),
    )
    return spark.read.parquet(f"{output}/training/predictions")


def score_intake(
    raw: RawInputs, model_folder: str, output: str, run_time: float
) -> DataFrame:
    """Run ``ingest_all``, score the cases with a saved model, then write and return ``output/predictions``.

    The new batch may have different categories, so features are matched by name and missing ones default to 0.
    ``n_unseen`` counts each case's categories that were absent from the training cohort.
    """
    spark = raw.clinical_cases.sparkSession
    model = load_model(spark, model_folder)
    features = model.projection.features
    stores = ingest_all(raw, output, run_time)
    unseen_cols = sorted(
        set(filter_indicator_names(stores["clinical"].columns))
        - {*features.names, *LEAKAGE_COLUMNS}
    )
    n_unseen_expr = f"size(filter({array_of(map(quoted, unseen_cols))}, value -> value = 1)) AS n_unseen"
    predictions = (
        model.score(
            get_current_cases(add_missing_feature_columns(stores, features), features)
        )
        .join(current_records(stores["clinical"], [n_unseen_expr]), "case_id", "left")
        .select(
            "case_id",
            "has_clinical",
            "has_imaging",
            "n_unseen",
            "label",
            "probability",
            "prediction",
        )
    )
    publish_atomically(
        spark, f"{output}/predictions", predictions.write.mode("append").parquet
    )
    return spark.read.parquet(f"{output}/predictions")


def train_and_score_intake(
    stores: Stores, raw: RawInputs, training_output: str, output: str, run_time: float
) -> DataFrame:
    """Run ``train_model`` on the stores, then ``score_intake`` with the saved model.

    Boosting runs hundreds of short jobs that leave most cores idle, so the new batch is ingested concurrently.
    """
    train = partial(train_model, stores, training_output)
    ingest = partial(ingest_all, raw, output, run_time)
    training_run, _ = run_concurrently(raw.clinical_cases.sparkSession, train, ingest)
    return score_intake(raw, training_run.model_folder, output, run_time)
