"""Ingest gene-by-case expression matrices as genomic records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortfuse.functions.values import finite_or_null
from cohortfuse.operators.expression import (
    gather_panels,
    get_latest_per_case,
    panel_records,
)
from cohortfuse.operators.records import current_records
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import EXCLUDED_CASES, PANEL_GENES
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.matrix_files import read_panel_lines
from cohortfuse.sources.tables import KeyedTable


def ingest_genomic(
    lines: DataFrame,
    group: FeatureGroup,
    run_time: float,
    genes: Sequence[str] = PANEL_GENES,
    excluded: Sequence[str] = EXCLUDED_CASES,
) -> None:
    """Append one record per sequenced case, with ``run_time`` as its event time. Reruns are idempotent.

    Files with a missing or duplicate header or panel gene are listed in the group's ``rejected_files`` report.
    """
    panels = checkpoint(gather_panels(lines, genes))
    rejected_files = panels.filter("NOT accepted").select(
        "matrix_file", "has_header", "absent_genes", "doubled_genes"
    )
    records = panel_records(panels, genes, excluded).selectExpr(
        "* EXCEPT (matrix_file, column_no)",
        "matrix_file AS origin",
        "bigint(column_no) AS origin_no",
    )
    run_concurrently(
        lines.sparkSession,
        lambda: group.add_to_report("rejected_files", rejected_files, run_time),
        lambda: group.append_run(records, run_time),
    )


def ingest_matrix_files(
    path: str,
    group: FeatureGroup,
    run_time: float,
    genes: Sequence[str] = PANEL_GENES,
    excluded: Sequence[str] = EXCLUDED_CASES,
) -> None:
    """Run ``ingest_genomic`` on a TSV file or a folder of TSV files with any number of genes and cases."""
    ingest_genomic(
        read_panel_lines(group.spark, path, genes), group, run_time, genes, excluded
    )


def refresh_genomic(lines: DataFrame, store: DataFrame, path: str) -> DataFrame:
    """Upsert newly sequenced cases into a table of current records, and return that table.

    The table is initialised from the current records of ``store``, which is not modified. ``action`` is
    relative to that initial snapshot, so merging the same batches again is idempotent.
    """
    table = KeyedTable(lines.sparkSession, path, ["case_id"])
    snapshot = current_records(
        store, [f"{finite_or_null(gene)} AS {gene}" for gene in PANEL_GENES]
    )
    table.upsert(
        snapshot.selectExpr("case_id", "'kept' AS action", *PANEL_GENES), load=0
    )
    initial_ids = (
        table.history.read_with_load()
        .filter("load = 0")
        .selectExpr("case_id", "true AS known")
    )
    updates = get_latest_per_case(panel_records(gather_panels(lines))).join(
        initial_ids, "case_id", "left"
    )
    table.upsert(
        updates.selectExpr(
            "case_id", "IF(known, 'updated', 'inserted') AS action", *PANEL_GENES
        )
    )
    return table.read()
