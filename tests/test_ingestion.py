"""Tests for reading raw clinical and genomic files and for their ingestion reports. All cases are synthetic."""

import csv

import pytest

from cohortfuse.jobs.clinical import encode_extract, ingest_clinical
from cohortfuse.jobs.genomic import ingest_matrix_files, refresh_genomic
from cohortfuse.operators import clinical
from cohortfuse.operators.basics import MissingColumnsError
from cohortfuse.operators.records import current_records
from cohortfuse.plans.genomic_sql import GENOMIC_REFRESH_MERGE
from cohortfuse.schemas import CLINICAL_HEADERS, PANEL_GENES
from cohortfuse.sources.clinical_csv import read_clinical_csv
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.matrix_files import read_matrix_lines, read_panel_lines
from cohortfuse.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.metrics import measured
from tests.odd_tables import CATEGORIES


@pytest.fixture
def extract(spark, tmp_path_factory):
    def write_and_read(*rows: dict, headers: dict[str, str] = CLINICAL_HEADERS):
        path = tmp_path_factory.mktemp("extract") / "extract.csv"
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.DictWriter(file, list(headers), lineterminator="\n").writerows(
                [headers, *rows]
            )
        return read_clinical_csv(spark, str(path))

    return write_and_read


def test_csv_round_trip_preserves_text_and_row_order(extract):
    texts = [*CATEGORIES, " padded ", '"', "ends in \\", "#1", "carriage\rreturn\r\n"]
    cases = extract(*({"gender": text} for text in texts))
    assert [
        (row.row_id, row.gender) for row in cases.orderBy("row_id").collect()
    ] == list(enumerate(texts, start=1))


def test_csv_columns_are_resolved_by_header_and_cast(extract):
    headers = {
        "note": "Note",
        **dict(reversed(CLINICAL_HEADERS.items())),
        "row_id": "row_id",
    }
    row = {
        "row_id": 7,
        "age_years": " 61 ",
        "days_to_death": "soon",
        "weight_lbs": "Not Collected",
        "gender": "N/A",
    }
    case = clinical.cast_extract(extract(row, headers=headers)).first()
    assert [case[name] for name in row] == [7, 61.0, None, "Not Collected", None]


def test_header_missing_trailing_space_is_rejected(extract):
    with pytest.raises(MissingColumnsError, match="'Histology '"):
        extract({}, headers=CLINICAL_HEADERS | {"histology": "Histology"})


def test_clinical_ingestion_reports_missing_ids_name_collisions_and_unseen_categories(
    spark, extract, tmp_path
):
    group = FeatureGroup(spark, str(tmp_path))
    first_batch = extract(
        {"case_id": "R01-1", "gender": "Male", "survival_status": "Alive"},
        {"case_id": "R01-1", "gender": "male", "survival_status": "Dead"},
        {"case_id": "R01-2", "gender": "Female", "pack_years": "Not Collected"},
        {"case_id": "AMC-3", "gender": "Other"},
        {"case_id": "NA"},
    )
    ingest_clinical(first_batch, group, run_time=100)
    ingest_clinical(first_batch, group, run_time=100)
    assert group.read().count() == 2
    assert group.report("rows_without_id").read().select(
        "row_id", "run_time"
    ).collect() == [(5, 100.0)]
    assert sorted(
        row.category for row in group.report("name_clashes").read().collect()
    ) == ["Male", "male"]

    second_batch = extract(
        {"case_id": "R01-4", "gender": "Unknown"}, {"case_id": "r01-5"}
    )
    ingest_clinical(
        second_batch, group, run_time=200, require_prefix=True, missing_outcome=None
    )
    current = current_records(
        group.read(), ["gender_female", "gender_male", "survivalstatus", "eventtime"]
    )
    assert sorted(current.collect()) == [
        ("R01-1", 0, 1, "1", 100.0),
        ("R01-4", 0, 0, None, 200.0),
    ]
    assert [
        row.category for row in group.report("unseen_categories").read().collect()
    ] == ["Unknown"]


def test_clinical_ingestion_requires_all_columns(spark, odd_tables, tmp_path):
    cases = read_table(spark, odd_tables, "clinical_cases").drop("ct_date")
    with pytest.raises(MissingColumnsError, match="ct_date"):
        ingest_clinical(cases, FeatureGroup(spark, str(tmp_path)), run_time=0)


def test_high_cardinality_column_is_fully_one_hot_encoded(spark, extract, tmp_path):
    group = FeatureGroup(spark, str(tmp_path))
    # Rows with an uncollected weight contribute categories but produce no records.
    dropped_rows = (
        {"case_id": "R01-1", "gender": f"g{n}", "weight_lbs": "Not Collected"}
        for n in range(10_000)
    )
    ingest_clinical(
        extract(*dropped_rows, {"case_id": "R01-2", "gender": "last"}),
        group,
        run_time=0,
    )
    assert len(clinical.filter_indicator_names(group.schema().values)) == 10_001
    assert group.read().select("case_id", "gender_g9999", "gender_last").collect() == [
        ("R01-2", 0, 1)
    ]


def test_encoding_with_fixed_indicators_reports_unseen_values(spark, extract, tmp_path):
    cases = extract({"case_id": "R01-1", "gender": "MALE", "ethnicity": "Martian"})
    encoded = encode_extract(cases, str(tmp_path)).first()
    assert (encoded.gender_male, encoded.gender_female, encoded.n_unseen) == (1, 0, 1)
    assert (
        spark.read.parquet(f"{tmp_path}/unseen_categories").first().category
        == "Martian"
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    contents = {
        "a.txt": ["\tR01-1", "", *(f"G{i}\t{i}" for i in range(500))],
        "b.txt": ["\tR01-2", "G\t1"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = read_matrix_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *numbered_line)
        for name, lines in contents.items()
        for numbered_line in enumerate(lines)
    ]
    assert (
        sorted((row.matrix_file[-5:], row.line_no, row.line_text) for row in rows)
        == expected
    )


def test_genomic_ingestion_accepts_custom_panel_and_reports_rejected_files(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.txt").write_text(
        "\tone\tleft out\ttwo\nB\t1\t2\tNA\nOTHER\t7\t7\t7\nA\t3\t4\n"
    )
    (tmp_path / "in/bad.txt").write_text("\tthree\nB\t1\nB\t2\n")
    (tmp_path / "in/late header.txt").write_text("A\t1\r\tfour\r\nB\t2\n")
    (tmp_path / "in/notes.txt").write_text("no matrix at all\n")
    group = FeatureGroup(spark, f"{tmp_path}/group")
    for _ in range(2):
        ingest_matrix_files(
            f"{tmp_path}/in", group, run_time=5, genes=["a", "b"], excluded=["left out"]
        )
    records = group.read().select("case_id", "a", "b", "eventtime", "is_deleted")
    assert sorted(records.collect()) == [
        ("one", 3.0, 1.0, 5.0, False),
        ("two", 0.0, 0.0, 5.0, False),
    ]
    rejected = [
        row[1:] for row in sorted(group.report("rejected_files").read().collect())
    ]
    assert rejected == [
        (True, "A", "B", 5.0),
        (False, "", "", 5.0),
        (False, "A,B", "", 5.0),
    ]


def test_whole_genome_is_scanned_once_and_only_panel_genes_are_shuffled(
    spark, tmp_path
):
    genes = [f"G{i}" for i in range(20_000)]
    genes[500::950] = [gene.upper() for gene in PANEL_GENES]
    lines = [
        "\tone\ttwo",
        *(f"{gene}\t{i / 7}\t{i / 13}" for i, gene in enumerate(genes)),
    ]
    (tmp_path / "matrix.txt").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        with measured(spark) as metrics:
            rows = read_panel_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.line_text for row in sorted(rows)] == [
        lines[0],
        *lines[501::950],
    ] and sorted(rows)[0].line_no == 0
    assert metrics.rows_read == len(lines)
    assert metrics.shuffled_bytes < (tmp_path / "matrix.txt").stat().st_size / 50


@pytest.mark.parametrize("stopped_load", [0, 1])
def test_restarted_merge_produces_same_result(
    spark, odd_tables, tmp_path, stop_after_write, stopped_load
):
    inputs = [
        read_table(spark, odd_tables, name)
        for name in ("expression_lines", "genomic_store")
    ]
    stop_after_write("current", stopped_load)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_genomic(*inputs, f"{tmp_path}/current")
    assert_same_rows(
        refresh_genomic(*inputs, f"{tmp_path}/current"),
        run_sql(GENOMIC_REFRESH_MERGE, odd_tables),
    )
