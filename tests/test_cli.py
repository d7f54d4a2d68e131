"""End-to-end CLI test, from raw files to scores. All cases are synthetic."""

import csv
import json

import numpy as np
import pytest

from cohortfuse.cli import main
from cohortfuse.jobs import end_to_end
from cohortfuse.schemas import CLINICAL_HEADERS, MODALITIES, PANEL_GENES
from tests.dicom_files import make_ct_slice, encode_dicom_file, make_segmentation

CASES = {f"R01-{number}": number % 2 for number in range(200, 260)}


@pytest.fixture
def raw(tmp_path):
    """Write raw input files in which gene expression predicts the outcome and two subjects have images."""
    rng = np.random.default_rng(0)
    gene_rows = [
        [gene.upper(), *(str(rng.normal(5 * label)) for label in CASES.values())]
        for gene in PANEL_GENES
    ]
    (tmp_path / "matrix.txt").write_text(
        "\n".join("\t".join(fields) for fields in [["", *CASES], *gene_rows])
    )
    rows = [
        {
            "case_id": case_id,
            "gender": rng.choice(["Male", "a.b`c"]),
            "survival_status": ("Alive", "Dead")[label],
        }
        for case_id, label in CASES.items()
    ]
    with (tmp_path / "extract.csv").open("w", newline="") as file:
        superseded = {"case_id": "R01-200", "survival_status": "Dead"}
        csv.DictWriter(file, list(CLINICAL_HEADERS)).writerows(
            [CLINICAL_HEADERS, superseded, *rows]
        )
    for subject in ("R01-200", "R01-201"):
        subject_dir = tmp_path / "dicom" / subject
        subject_dir.mkdir(parents=True)
        (subject_dir / "seg.dcm").write_bytes(
            encode_dicom_file(make_segmentation(rng.random((10, 4, 5)) < 0.5))
        )
        for i in range(10):
            (subject_dir / f"{i}.dcm").write_bytes(
                encode_dicom_file(make_ct_slice(i, rng.integers(0, 99, (4, 5))))
            )
    return tmp_path


def test_cli_runs_end_to_end_and_resumes_after_interruption(
    spark, raw, monkeypatch, stop_after_write
):
    def run_cli(command: str) -> None:
        main(command.replace("@", str(raw)).split(), spark)

    run_cli("decode-dicom --dicom @/dicom --output @/scans")
    run_all = "run-all --matrices @/matrix.txt --extract @/extract.csv --scans @/scans --id-range 199 201 --trees 3"
    stop_after_write("clinical/records", 0)
    with pytest.raises(RuntimeError, match="stopped"):
        run_cli(f"{run_all} --output @/out")
    for completed_stage in ("ingest_genomic", "ingest_imaging"):
        monkeypatch.setattr(
            end_to_end,
            completed_stage,
            lambda *_: pytest.fail("a finished stage ran again"),
        )
    run_cli(f"{run_all} --output @/out")

    assert (
        spark.read.parquet(f"{raw}/out/groups/clinical/records").count()
        == len(CASES) + 1
    )
    predictions = spark.read.parquet(f"{raw}/out/training/predictions").collect()
    assert {row.case_id: row.label for row in predictions} == CASES
    assert {row.case_id for row in predictions if row.has_imaging} == {
        "R01-200",
        "R01-201",
    }
    # The two imaging cases are outliers in 107 features, and too few to form their own tree leaf.
    assert all(
        row.prediction == row.label for row in predictions if not row.has_imaging
    )

    group_args = " ".join(
        f"--{modality} @/out/groups/{modality}" for modality in MODALITIES
    )
    run_cli(f"score {group_args} --model @/out/training/model --output @/scores")
    scores = {
        row.case_id: row.probability
        for row in spark.read.parquet(f"{raw}/scores").collect()
    }
    assert scores == {row.case_id: row.probability for row in predictions}
    run_cli(f"export-dataset {group_args} --current-only --output @/dataset")
    assert spark.read.csv(f"{raw}/dataset/csv").count() == len(CASES)
    run_cli("export-volumes --store @/out --output @/viewer")
    assert {path.parent.name for path in raw.glob("viewer/*/R01-201.*")} == {
        "CT-Nifti",
        "CT-SEG",
        "PNG",
    }

    monkeypatch.undo()
    intake_args = "--matrices @/matrix.txt --extract @/extract.csv --single-line --scans @/scans --id-range 199 201"
    run_cli(
        f"score-intake {intake_args} --model @/out/training/model --output @/intake"
    )
    assert (
        dict(
            spark.read.parquet(f"{raw}/intake/predictions")
            .select("case_id", "probability")
            .collect()
        )
        == scores
    )
    study_args = "--genomic @/out/groups/genomic --clinical @/out/groups/clinical"
    run_cli(f"study {study_args} --data-type genomic-clinical --output @/study")
    assert json.loads((raw / "study/summary.json").read_text())["imaging"] is None
