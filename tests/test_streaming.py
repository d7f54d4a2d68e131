"""Check that a stream restarted after failing between a batch write and its commit matches an uninterrupted run."""

import pytest

from cohortfuse.jobs.clinical import ingest_clinical
from cohortfuse.operators import skew
from cohortfuse.plans import streams, streams_sql
from cohortfuse.schemas import CLINICAL_HEADERS, STREAM_COLUMNS
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import read_scans
from cohortfuse.streaming.imaging import StudyArrivals, VolumeRefresh
from cohortfuse.streaming.puts import PutIngest
from cohortfuse.streaming.runner import replay_table, start, watch_folder
from tests.compare import assert_same_rows, run_sql
from tests.metrics import measured

SCAN_FILE_COLUMNS = STREAM_COLUMNS["scan_files"]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("stream_put_ingest", "clinical/records"),
        ("stream_put_existing_group", "clinical/records"),
        ("stream_latest_records", "imaging"),
        ("stream_completeness", "table"),
        ("stream_case_readiness", "table"),
        ("stream_endpoint_metrics", "table"),
        ("stream_study_arrivals", "slices"),
        ("stream_volume_refresh", "volumes/slices"),
        ("stream_volume_refresh", "volumes/subjects"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_tables, tmp_path, monkeypatch, stop_after_write, query, table
):
    monkeypatch.setattr(streams, "new_folder", lambda _, label: f"{tmp_path}/{label}")
    stop_after_write(table, 1)
    with pytest.raises(Exception, match="stopped"):
        getattr(streams, query)(spark, odd_tables)
    expected = run_sql(getattr(streams_sql, query.upper()), odd_tables)
    assert_same_rows(getattr(streams, query)(spark, odd_tables), expected)


def test_multi_file_table_is_replayed_without_staging(spark, tmp_path):
    spark.range(60, numPartitions=6).write.parquet(f"{tmp_path}/table")
    stream = replay_table(
        spark, f"{tmp_path}/table", f"{tmp_path}/staging", {"id": "bigint"}
    )
    batch_sizes = []
    start(
        stream,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/out",
    ).awaitTermination()
    assert batch_sizes == [20, 20, 20]
    assert not (tmp_path / "staging").exists()


def test_late_file_invalidates_only_its_own_subject(spark, odd_tables, tmp_path):
    files_df, frames_df = read_scans(spark, odd_tables)
    job = VolumeRefresh(spark, f"{tmp_path}/out")
    input_dir = f"{tmp_path}/inbox"

    def process_batch(batch_df) -> dict:
        batch_df.write.mode("append").parquet(input_dir)
        job.start(
            watch_folder(spark, input_dir, SCAN_FILE_COLUMNS), frames_df
        ).awaitTermination()
        return {
            row.subject: (row.outcome, row.slice_load)
            for row in job.volumes.subjects().collect()
        }

    assert process_batch(files_df.filter("subject IN ('none', 'resent')")) == {
        "none": ("ok", 0),
        "resent": ("ok", 0),
    }
    late_file_df = files_df.filter("file_path = 'none/1.2/ct/3.dcm'").replace(
        "none/1.2/ct/3.dcm", "none/1.2/z.dcm"
    )
    assert process_batch(late_file_df.replace(4, 5, "n_cols")) == {
        "none": ("no_valid_pair", 1),
        "resent": ("ok", 0),
    }
    assert {row.subject for row in job.volumes.slices().collect()} == {"resent"}
    assert job.volumes.slices_of("none").isEmpty()


def test_rows_read_for_single_subject_batch_do_not_grow_with_history(
    spark, odd_tables, tmp_path
):
    files_df, frames_df = read_scans(spark, odd_tables)

    def measure_rows_read(copies: int) -> int:
        job = VolumeRefresh(spark, f"{tmp_path}/out{copies}")
        input_dir = f"{tmp_path}/inbox{copies}"
        prefix_exprs = (
            "* EXCEPT (subject, file_path)",
            "copy || subject AS subject",
            "copy || file_path AS file_path",
        )
        history_df = files_df.selectExpr(
            "*", f"explode(sequence(1, {copies})) AS copy"
        ).selectExpr(*prefix_exprs)
        for batch_df in (history_df, files_df.filter("subject = 'none'")):
            batch_df.write.mode("append").parquet(input_dir)
            with measured(spark) as metrics:
                job.start(
                    watch_folder(spark, input_dir, SCAN_FILE_COLUMNS), frames_df
                ).awaitTermination()
        assert job.volumes.subjects().filter("subject = 'none'").first().outcome == "ok"
        return metrics.rows_read

    assert 0 < measure_rows_read(copies=10) <= measure_rows_read(copies=1)


def test_batch_too_large_to_broadcast_rewrites_only_affected_studies(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    files_df = read_scans(spark, odd_tables)[0]
    job = StudyArrivals(spark, f"{tmp_path}/out")
    input_dir = f"{tmp_path}/inbox"
    for batch_filter in ("subject != 'none'", "subject = 'none'"):
        files_df.filter(batch_filter).write.mode("append").parquet(input_dir)
        job.start(watch_folder(spark, input_dir, SCAN_FILE_COLUMNS)).awaitTermination()
    assert {row.subject for row in job.studies.history.read([1]).collect()} == {"none"}


@pytest.mark.parametrize("puts_first", [False, True])
def test_extract_and_puts_populate_same_feature_group_in_either_order(
    spark, tmp_path, puts_first
):
    """Start the stream on an empty directory and ingest the extract between two micro-batches. Cases are synthetic."""
    group = FeatureGroup(spark, f"{tmp_path}/out/clinical")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def stream_put(put_id: int | None, feature: str = "") -> None:
        if put_id:
            entries = [("Case_ID", f"put {put_id}"), ("EventTime", "9"), (feature, "1")]
            schema = f"put_id long, feature_group string, entries {STREAM_COLUMNS['put_records']['entries']}"
            spark.createDataFrame([(put_id, "clinical", entries)], schema).write.mode(
                "append"
            ).parquet(str(input_dir))
        job = PutIngest(spark, f"{tmp_path}/out")
        job.start(
            watch_folder(spark, str(input_dir), STREAM_COLUMNS["put_records"])
        ).awaitTermination()

    def ingest_extract(run_time: int) -> None:
        literals = {
            "case_id": "'R01-1'",
            "gender": "'Male'",
            "ethnicity": "'Martian'",
            "age_years": "'61'",
        }
        column_exprs = (
            f"string({literals.get(name, 'NULL')}) AS {name}"
            for name in CLINICAL_HEADERS
        )
        ingest_clinical(
            spark.range(1).selectExpr("id AS row_id", *column_exprs), group, run_time
        )

    stream_put(None)
    if not puts_first:
        ingest_extract(run_time=1)
    stream_put(1, "Gender_Male")
    ingest_extract(run_time=1)
    stream_put(2, "Ethnicity_Martian")
    records_df = group.read().select(
        "case_id", "gender_male", "ageathistologicaldiagnosis"
    )
    assert (
        sorted(records_df.collect())
        == [("R01-1", 1, 61), ("put 1", 1, None), ("put 2", None, None)][
            : 3 - puts_first
        ]
    )
    assert group.report("unseen_categories").read().count() == puts_first
