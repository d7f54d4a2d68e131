"""Check that each query with DuckDB reference SQL matches it on both realistic and edge-case tables."""

import time
from importlib import import_module

import pyarrow as pa
import pytest

from cohortfuse.plans import clinical, clinical_sql, genomic, genomic_sql
from cohortfuse.runtime import run_concurrently
from tests.compare import assert_same_rows, run_sql

AREAS = (
    "clinical",
    "genomic",
    "store",
    "datasets",
    "model",
    "endpoints",
    "imaging",
    "radiomics",
    "streams",
)


def _iter_queries_with_reference_sql():
    for area in AREAS:
        query_module, sql_module = (
            import_module(f"cohortfuse.plans.{name}") for name in (area, f"{area}_sql")
        )
        for name, sql in vars(sql_module).items():
            if name.isupper() and callable(
                query := getattr(query_module, name.lower(), None)
            ):
                yield pytest.param(query, sql, id=name.lower())


@pytest.fixture
def run_on_both(spark, sample_tables, odd_tables):
    """Run a query on both datasets and key the results by folder. Small runs mostly wait, so they run concurrently."""

    def run_query(query) -> dict[str, pa.Table]:
        folders = (sample_tables, odd_tables)
        runs = (
            lambda tables=tables: query(spark, tables).toArrow() for tables in folders
        )
        return dict(zip(folders, run_concurrently(spark, *runs)))

    return run_query


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_reference_sql()))
def test_query_matches_reference_sql(run_on_both, query, sql):
    for tables, result in run_on_both(query).items():
        expected = run_sql(sql, tables)
        assert result.column_names == expected.column_names
        assert expected.num_rows > 0
        assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            genomic.genomic_ingest_job, genomic_sql.GENOMIC_RECORDS, id="genomic"
        ),
        pytest.param(
            clinical.clinical_ingest_job, clinical_sql.CLINICAL_RECORDS, id="clinical"
        ),
    ],
)
def test_ingested_records_match_reference_sql_and_share_run_timestamp(
    run_on_both, job, sql
):
    start_time = time.time()
    for tables, records in run_on_both(job).items():
        (eventtime,) = records["eventtime"].unique().to_pylist()
        assert start_time <= eventtime <= time.time()
        assert_same_rows(records.drop_columns("eventtime"), run_sql(sql, tables))
