"""Command-line interface for the batch jobs: ``python -m cohortfuse <command> --help``."""

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.jobs import (
    clinical,
    datasets,
    end_to_end,
    endpoints,
    genomic,
    imaging,
    training,
)
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.datasets import ALL_MODALITIES, DATA_TYPES
from cohortfuse.operators.imaging.catalogue import numbered_subjects
from cohortfuse.operators.imaging.stacking import ALIGNMENTS
from cohortfuse.runtime import build_session
from cohortfuse.schemas import MODALITIES
from cohortfuse.sources.clinical_csv import read_clinical_csv
from cohortfuse.sources.dicom import split_decoded
from cohortfuse.sources.feature_group import FeatureGroup, read_group
from cohortfuse.sources.files import exists
from cohortfuse.sources.matrix_files import read_panel_lines
from cohortfuse.sources.tables import read_scans
from cohortfuse.sources.volumes import VolumeStore

_OPTIONS = {
    "matrices": {
        "required": True,
        "help": "tab-separated gene-by-case matrix file, or a folder of them",
    },
    "extract": {"required": True, "help": "clinical CSV file, or a folder of them"},
    "dicom": {
        "required": True,
        "help": "folder with one folder of DICOM files per subject",
    },
    "scans": {
        "required": True,
        "help": "output of decode-dicom, or a folder with scan_files and seg_frames",
    },
    "replies": {
        "required": True,
        "help": "Parquet table of the replies of deployed models",
    },
    "group": {
        "required": True,
        "help": "folder of the feature group, created if absent",
    },
    "store": {
        "required": True,
        "help": "folder for the saved volumes and the imaging feature group",
    },
    "group-name": {
        "default": "imaging",
        "help": "name of the feature group within the store",
    },
    "viewer-folder": {
        "help": "also write NIfTI files and overlays here, and name the files in the records"
    },
    "single-line": {
        "action": "store_true",
        "help": "no CSV value holds a line break, so files can be read in splits",
    },
    **{
        name: {"required": name == "genomic", "help": f"the {name} feature group"}
        for name in MODALITIES
    },
    "model": {"required": True, "help": "the folder 'model' of a training run"},
    "output": {"required": True, "help": "folder to write to"},
    "run-time": {
        "type": float,
        "help": "event time of the records in epoch seconds (default: now)",
    },
    "waves": {
        "type": int,
        "default": 1,
        "help": "save the subjects in this many parts, to lose less to a stop",
    },
    "alignment": {
        "choices": list(ALIGNMENTS),
        "default": "order",
        "help": "how mask frames find their slices",
    },
    "retry": {
        "action": "store_true",
        "help": "also convert subjects that failed or had no files before",
    },
    "data-type": {"choices": list(DATA_TYPES), "default": ALL_MODALITIES},
    "current-only": {
        "action": "store_true",
        "help": "join only each id's current record",
    },
    "trees": {
        "type": int,
        "default": training.PRODUCTION_SETTINGS.n_trees,
        "help": "number of boosted trees",
    },
    "keep-leakage": {
        "action": "store_true",
        "help": "also use the columns known only after diagnosis",
    },
}


def _read_stores(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return {
        modality: read_group(spark, path)
        for modality in MODALITIES
        if (path := getattr(args, modality))
    }


def _read_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_clinical_csv(spark, args.extract, line_breaks=not args.single_line)


def _read_scans(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    if exists(spark, f"{args.scans}/scan_files.parquet"):
        return read_scans(spark, args.scans)
    return split_decoded(spark.read.parquet(args.scans))


def _load_roster(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.subjects:
        return create_local_dataframe(
            spark, {"subject": args.subjects}, "subject string"
        )
    return (
        spark.read.parquet(args.roster)
        if args.roster
        else numbered_subjects(spark, *args.id_range or ())
    )


def _read_raw_inputs(spark: SparkSession, args: Namespace) -> end_to_end.RawInputs:
    lines = read_panel_lines(spark, args.matrices)
    return end_to_end.RawInputs(
        lines,
        _read_extract(spark, args),
        _load_roster(spark, args),
        *_read_scans(spark, args),
    )


def ingest_genomic(spark: SparkSession, args: Namespace) -> None:
    """Append matrix files to the genomic feature group."""
    genomic.ingest_matrix_files(
        args.matrices, FeatureGroup(spark, args.group), args.run_time
    )


def ingest_clinical(spark: SparkSession, args: Namespace) -> None:
    """Append a CSV extract to the clinical feature group."""
    clinical.ingest_clinical(
        _read_extract(spark, args), FeatureGroup(spark, args.group), args.run_time
    )


def decode_dicom(spark: SparkSession, args: Namespace) -> None:
    """Decode DICOM files into the table that the imaging commands read."""
    imaging.decode_dicom(spark, args.dicom, args.output)


def convert_images(spark: SparkSession, args: Namespace) -> None:
    """Stack and save the volumes of the subjects that are not done yet."""
    store = VolumeStore(spark, f"{args.store}/volumes")
    settings = imaging.ConversionSettings(args.alignment, args.waves, args.retry)
    subjects = imaging.convert_roster(
        _load_roster(spark, args), *_read_scans(spark, args), store, settings
    )
    subjects.groupBy("status", "reason").count().show()


def ingest_imaging(spark: SparkSession, args: Namespace) -> None:
    """Convert subjects, and append their 107 tumour features to the imaging feature group."""
    store = VolumeStore(spark, f"{args.store}/volumes")
    group = FeatureGroup(spark, f"{args.store}/{args.group_name}")
    roster, (files, frames) = _load_roster(spark, args), _read_scans(spark, args)
    settings = imaging.ConversionSettings(args.alignment, args.waves, args.retry)
    imaging.ingest_imaging(
        roster, files, frames, store, group, args.run_time, settings, args.viewer_folder
    )


def export_volumes(spark: SparkSession, args: Namespace) -> None:
    """Write the saved volumes as NIfTI files and overlay pictures."""
    imaging.export_volumes(VolumeStore(spark, f"{args.store}/volumes"), args.output)


def export_dataset(spark: SparkSession, args: Namespace) -> None:
    """Join the feature groups and write the result as Parquet and CSV."""
    datasets.export_dataset(
        _read_stores(spark, args), args.data_type, args.output, args.current_only
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, save and test the outcome model."""
    overrides = {
        "n_trees": args.trees,
        "keep_leakage": args.keep_leakage,
        "data_type": args.data_type,
    }
    training.train_model(
        _read_stores(spark, args),
        args.output,
        replace(training.PRODUCTION_SETTINGS, **overrides),
    )


def study(spark: SparkSession, args: Namespace) -> None:
    """Analyse the principal components and test a small model."""
    settings = replace(training.STUDY_SETTINGS, data_type=args.data_type)
    training.run_study(_read_stores(spark, args), args.output, settings).show(
        vertical=True
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score every known case with a saved model."""
    training.score_cases(_read_stores(spark, args), args.model, args.output)


def evaluate_replies(spark: SparkSession, args: Namespace) -> None:
    """Evaluate deployed models from their text replies."""
    endpoints.evaluate_endpoints(spark.read.parquet(args.replies), args.output).show()


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest all three modalities and train. Run it again to resume after a stop."""
    settings = replace(training.PRODUCTION_SETTINGS, n_trees=args.trees)
    end_to_end.run_end_to_end(
        _read_raw_inputs(spark, args), args.output, args.run_time, settings
    )


def score_intake(spark: SparkSession, args: Namespace) -> None:
    """Ingest all three modalities of a new intake and score it with a saved model."""
    end_to_end.score_intake(
        _read_raw_inputs(spark, args), args.model, args.output, args.run_time
    )


_COMMANDS = {
    ingest_genomic: ("matrices", "group", "run-time"),
    ingest_clinical: ("extract", "single-line", "group", "run-time"),
    decode_dicom: ("dicom", "output"),
    convert_images: ("scans", "store", "alignment", "waves", "retry"),
    ingest_imaging: (
        "scans",
        "store",
        "group-name",
        "viewer-folder",
        "alignment",
        "waves",
        "retry",
        "run-time",
    ),
    export_volumes: ("store", "output"),
    export_dataset: (*MODALITIES, "output", "data-type", "current-only"),
    train: (*MODALITIES, "output", "data-type", "trees", "keep-leakage"),
    study: (*MODALITIES, "output", "data-type"),
    score: (*MODALITIES, "model", "output"),
    evaluate_replies: ("replies", "output"),
    run_all: (
        "matrices",
        "extract",
        "single-line",
        "scans",
        "output",
        "trees",
        "run-time",
    ),
    score_intake: (
        "matrices",
        "extract",
        "single-line",
        "scans",
        "model",
        "output",
        "run-time",
    ),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cohortfuse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if "scans" in options:
            subject_args = subparser.add_mutually_exclusive_group()
            subject_args.add_argument("--subjects", nargs="+", help="subject ids")
            subject_args.add_argument(
                "--roster", help="Parquet table with a column 'subject'"
            )
            subject_args.add_argument(
                "--id-range",
                nargs=2,
                type=int,
                metavar=("FIRST", "LAST"),
                help="default: 1 163",
            )
        subparser.set_defaults(run=func, run_time=time.time())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("cohortfuse").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
