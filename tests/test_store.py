"""Tests for feature group puts, dataset exports and the accuracy of approximate statistics."""

import csv
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cohortfuse.jobs.datasets import export_dataset
from cohortfuse.jobs.endpoints import evaluate_endpoints
from cohortfuse.jobs.store import upsert_puts
from cohortfuse.operators.basics import MissingColumnsError
from cohortfuse.operators.datasets import ALL_MODALITIES, select_dataset
from cohortfuse.operators.records import current_records
from cohortfuse.plans import common_sql, endpoints_sql, store, store_sql
from cohortfuse.sources.tables import read_stores, read_table
from tests.compare import assert_same_rows, to_rows, run_sql


@pytest.fixture
def same_output(monkeypatch, tmp_path):
    """Reuse one output folder across query runs to simulate a job restart."""
    monkeypatch.setattr(store, "new_folder", lambda *_: str(tmp_path))
    return tmp_path


@pytest.mark.parametrize("job", ["store_append_puts", "store_upsert_puts"])
def test_restart_applies_puts_exactly_once(
    spark, odd_tables, same_output, stop_after_write, job
):
    stop_after_write(("clinical", "clinical/records"), 1)
    with pytest.raises(RuntimeError, match="stopped"):
        getattr(store, job)(spark, odd_tables)
    assert_same_rows(
        getattr(store, job)(spark, odd_tables),
        run_sql(getattr(store_sql, job.upper()), odd_tables),
    )
    rejected_sql = f"{store_sql.PUTS} SELECT puts.*, verdict FROM puts JOIN judged USING (put_id) WHERE verdict != 'ok'"
    quarantined_df = spark.read.parquet(f"{same_output}/rejected_puts").drop("load")
    assert_same_rows(quarantined_df, run_sql(rejected_sql, odd_tables))


def test_incremental_upserts_match_single_upsert(spark, odd_tables, tmp_path):
    puts_df = read_table(spark, odd_tables, "put_records")
    stores = read_stores(spark, odd_tables, ["genomic"])
    for batch_filter in ("put_id >= 75", "put_id < 75"):
        latest_df = upsert_puts(puts_df.filter(batch_filter), stores, str(tmp_path))[
            "genomic"
        ].filter("NOT is_deleted")
    expected_sql = f"SELECT record_id, put_id FROM ({store_sql.STORE_UPSERT_PUTS}) WHERE feature_group = 'genomic'"
    actual_df = latest_df.selectExpr(
        "case_id AS record_id", "IF(origin = 'put', origin_no, NULL) AS put_id"
    )
    assert_same_rows(actual_df, run_sql(expected_sql, odd_tables))


def test_encoded_records_round_trip_exactly(spark, odd_tables):
    expected = {
        (record["subject"], name, position): value
        for record in to_rows(
            run_sql(f"FROM {common_sql.current('imaging')}", odd_tables)
        )
        for position, (name, value) in enumerate(record.items())
        if isinstance(value, str) or isinstance(value, float) and value - value == 0
    }
    rows = store.store_record_encode(spark, odd_tables).collect()
    assert {
        row[:3]: row.value_as_string if row.read_back is None else row.read_back
        for row in rows
    } == expected
    assert all(
        float(row.value_as_string) == row.read_back
        for row in rows
        if row.read_back is not None
    )


def test_approx_record_counts_are_within_tolerance(spark, sample_tables):
    exact_sql = f"""SELECT feature_group, coalesce(month, 'all') AS period, count(*), count(DISTINCT record_id)
        FROM (SELECT *, strftime(make_timestamp(epoch_us(write_time)), '%Y-%m') AS month
            FROM ({common_sql.STORED_ROWS}))
        GROUP BY feature_group, ROLLUP (month)"""
    exact_counts = sorted(
        tuple(row.values()) for row in to_rows(run_sql(exact_sql, sample_tables))
    )
    estimates = sorted(store.approx_store_record_counts(spark, sample_tables).collect())
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.n_ids == pytest.approx(expected[3], rel=0.03, abs=1)


def test_approx_delay_percentiles_are_within_rank_tolerance(spark, sample_tables):
    delay_expr = "(epoch_us(write_time) - epoch_us(api_invocation_time)) / 1e6"
    exact_sql = f"""SELECT feature_group, list_sort(list({delay_expr})) AS delays
        FROM ({common_sql.STORED_ROWS}) GROUP BY 1 ORDER BY 1"""
    estimates = sorted(store.approx_store_delay(spark, sample_tables).collect())
    for row, delays in zip(
        estimates, run_sql(exact_sql, sample_tables)["delays"].to_pylist(), strict=True
    ):
        assert (row.n, row.n_over_limit, row.max_delay) == (
            len(delays),
            sum(d > 900 for d in delays),
            delays[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            tolerance = 0.002 * row.n + 1
            assert value in delays
            assert (
                bisect_left(delays, value) + 1 - tolerance
                <= quantile * row.n
                <= bisect_right(delays, value) + tolerance
            )


def test_select_dataset_rejects_unknown_name_and_missing_columns(spark, odd_tables):
    stores = read_stores(spark, odd_tables)
    with pytest.raises(KeyError, match="clinical-imaging"):
        select_dataset(stores, "imaging")
    with pytest.raises(MissingColumnsError, match="write_time"):
        select_dataset({"genomic": stores["genomic"].drop("write_time")}, "genomic")


def test_joining_current_records_does_not_fan_out(spark, odd_tables):
    stores = read_stores(spark, odd_tables)
    joined_df = select_dataset(stores, ALL_MODALITIES, current_only=True)
    assert_same_rows(
        joined_df.select("case_id"), current_records(stores["genomic"], [])
    )


def test_export_is_headerless_and_ordered_by_clinical_id(spark, odd_tables, tmp_path):
    stores = read_stores(spark, odd_tables)
    # The export omits IDs, so store a hash of the case ID in the first gene column.
    id_hash_expr = "double(crc32(case_id)) AS lrig1"
    stores["genomic"] = stores["genomic"].selectExpr(
        "case_id", id_hash_expr, "* EXCEPT (case_id, lrig1)"
    )
    dataset_df = export_dataset(stores, ALL_MODALITIES, str(tmp_path))
    lines = [
        line
        for path in sorted(tmp_path.glob("csv/*.csv"))
        for line in csv.reader(path.read_text().splitlines())
    ]
    sorted_rows = sorted(
        dataset_df.collect(),
        key=lambda row: (row.clinical_case_id is None, row.case_id),
    )
    assert [float(line[0]) for line in lines] == [row.lrig1 for row in sorted_rows]
    assert Counter(line[21 + 85] for line in lines) == Counter(
        row.survivalstatus or "" for row in sorted_rows
    )
    assert {len(line) for line in lines} == {21 + 86 + 107}


def test_invalid_replies_are_quarantined_unchanged(spark, odd_tables, tmp_path):
    evaluate_endpoints(read_table(spark, odd_tables, "endpoint_replies"), str(tmp_path))
    invalid_replies_sql = f"{endpoints_sql.REPLIES} SELECT * EXCLUDE (pieces, sound) FROM parsed WHERE NOT sound"
    expected = run_sql(invalid_replies_sql, odd_tables)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/unsound_replies"), expected)
