"""Gene-by-case expression matrices, represented as numbered lines (``matrix_file``, ``line_no``, ``line_text``).

Line 0 is the header of case IDs, and each remaining non-empty line holds one gene. Processing lines rather than
columns lets files of arbitrary and differing widths share one query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import (
    array_of,
    literal,
    literals,
    aliased_columns,
    quoted,
)
from cohortfuse.functions.values import is_missing, number
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.schemas import EXCLUDED_CASES, PANEL_GENES

_FIELDS = r"split(line_text, '\t')"
_SYMBOL = r"substring_index(line_text, '\t', 1)"
_IS_GENE_LINE = "line_no != 0 AND line_text != ''"
_IS_CASE = "column_no > 0 AND case_id != ''"


def _symbols(genes: Sequence[str]) -> list[str]:
    return [gene.upper() for gene in genes]


def _is_listed(case_ids: Sequence[str]) -> str:
    return f"case_id IN ({literals(case_ids)})" if case_ids else "false"


def _validate_panel(matrices: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Replace ``gene_counts`` (lines per panel gene) with the missing and duplicate genes and an ``accepted`` flag."""

    def build_gene_list_expr(condition: str) -> str:
        matches_expr = f"zip_with(array({literals(_symbols(genes))}), gene_counts, (gene, n) -> IF({condition}, gene, NULL))"
        return f"array_join(sort_array({matches_expr}), ',')"

    return matrices.selectExpr(
        "* EXCEPT (gene_counts)",
        f"{build_gene_list_expr('n = 0')} AS absent_genes",
        f"{build_gene_list_expr('n > 1')} AS doubled_genes",
    ).selectExpr(
        "*", "has_header AND absent_genes = '' AND doubled_genes = '' AS accepted"
    )


def validate_matrices(
    lines: DataFrame, genes: Sequence[str] = PANEL_GENES
) -> DataFrame:
    """Report each file's size, ragged lines, unparseable cells, and whether every panel gene occurs exactly once.

    Lines are first aggregated by width to avoid joining them to their header.
    """
    is_unparseable = (
        f"place > 0 AND NOT {is_missing('cell')} AND {number('cell')} IS NULL"
    )
    line_stats = lines.selectExpr("*", f"{_FIELDS} AS fields").selectExpr(
        "matrix_file",
        "line_no = 0 AS is_header",
        "size(fields) - 1 AS width",
        f"IF({_IS_GENE_LINE}, fields[0], NULL) AS symbol",
        f"IF({_IS_GENE_LINE}, size(filter(fields, (cell, place) -> {is_unparseable})), 0) AS n_bad",
    )
    width_aggs = {
        "is_header": "bool_or(is_header)",
        "n_lines": "count(symbol)",
        "n_bad": "sum(n_bad)",
        "gene_counts": array_of(
            f"count_if(symbol = {literal(symbol)})" for symbol in _symbols(genes)
        ),
    }
    file_aggs = {
        "has_header": "bool_or(is_header)",
        "n_cases": "max(IF(is_header, width, 0))",
        "n_gene_lines": "sum(n_lines)",
        "n_ragged": "IF(bool_or(is_header), sum(IF(is_header, 0, n_lines)), sum(IF(width = 0, 0, n_lines)))",
        "n_bad_cells": "sum(n_bad)",
        "gene_counts": array_of(
            f"sum(gene_counts[{index}])" for index in range(len(genes))
        ),
    }
    width_stats = line_stats.groupBy("matrix_file", "width").agg(
        *aliased_columns(width_aggs)
    )
    return _validate_panel(
        width_stats.groupBy("matrix_file").agg(*aliased_columns(file_aggs)), genes
    )


def transpose(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per gene line and case. Missing, unparseable or absent cells become null."""
    headers = lines.filter("line_no = 0").selectExpr(
        "matrix_file", f"{_FIELDS} AS header"
    )
    return (
        broadcast_or_salted_join(
            lines.filter(_IS_GENE_LINE),
            headers,
            "matrix_file",
            spread_by="line_no DIV 256",
        )
        .selectExpr("matrix_file", "line_no", "header", f"{_FIELDS} AS fields")
        .selectExpr(
            "matrix_file",
            "line_no",
            "fields",
            "posexplode(header) AS (column_no, case_id)",
        )
        .filter(_IS_CASE)
        .selectExpr(
            "matrix_file",
            "line_no",
            "column_no",
            "case_id",
            "fields[0] AS gene",
            f"{number('get(fields, column_no)')} AS expression",
        )
    )


def gather_panels(lines: DataFrame, genes: Sequence[str] = PANEL_GENES) -> DataFrame:
    """Return one row per file with its header, one line per panel gene, and an ``accepted`` flag.

    The text of non-panel genes is dropped before the first shuffle, and repeated genes are deduplicated to one line.
    """
    slot_expr = f"CASE WHEN line_no = 0 THEN -1 ELSE array_position(array({literals(_symbols(genes))}), {_SYMBOL}) END"
    slots_by_file = (
        lines.selectExpr("matrix_file", "line_text", f"{slot_expr} AS slot")
        .selectExpr("matrix_file", "slot", "IF(slot = 0, NULL, line_text) AS line_text")
        .groupBy("matrix_file", "slot")
        .agg(expr("struct(count(*) AS n, min(line_text) AS line_text) AS found"))
        .groupBy("matrix_file")
        .agg(expr("map_from_entries(collect_list(struct(slot, found))) AS slots"))
    )
    gene_slots_expr = f"sequence(1L, {len(genes)})"
    panels = slots_by_file.selectExpr(
        "matrix_file",
        "slots[-1].line_text AS header",
        f"transform({gene_slots_expr}, slot -> slots[slot].line_text) AS gene_lines",
        "slots[-1] IS NOT NULL AS has_header",
        f"transform({gene_slots_expr}, slot -> coalesce(slots[slot].n, 0)) AS gene_counts",
    )
    return _validate_panel(panels, genes)


def panel_records(
    panels: DataFrame,
    genes: Sequence[str] = PANEL_GENES,
    excluded: Sequence[str] = EXCLUDED_CASES,
) -> DataFrame:
    """Return a row per case column of each accepted file, with a column per gene. Nulls become 0 (not expressed)."""
    return (
        panels.filter("accepted")
        .selectExpr(
            "matrix_file",
            "header",
            f"transform(gene_lines, line_text -> {_FIELDS}) AS cells",
        )
        .selectExpr(
            "matrix_file",
            "cells",
            r"posexplode(split(header, '\t')) AS (column_no, case_id)",
        )
        .filter(f"{_IS_CASE} AND NOT {_is_listed(excluded)}")
        .selectExpr(
            "matrix_file",
            "column_no",
            "case_id",
            *(
                f"coalesce({number(f'get(cells[{index}], column_no)')}, 0D) AS {quoted(gene)}"
                for index, gene in enumerate(genes)
            ),
        )
    )


def get_latest_per_case(
    records: DataFrame, genes: Sequence[str] = PANEL_GENES
) -> DataFrame:
    """Deduplicate cases sequenced more than once, keeping each case's last column in its last file."""
    latest_expr = f"max_by(struct({', '.join(map(quoted, genes))}), struct(matrix_file, column_no)) AS newest"
    return (
        records.groupBy("case_id").agg(expr(latest_expr)).select("case_id", "newest.*")
    )


def audit_exclusions(
    lines: DataFrame, usable_flags: DataFrame, excluded: Sequence[str] = EXCLUDED_CASES
) -> DataFrame:
    """Return sequenced cases that are or should be excluded, based on each clinical ID's ``usable`` flag."""
    sequenced_cases = (
        lines.filter("line_no = 0")
        .selectExpr(f"posexplode({_FIELDS}) AS (column_no, case_id)")
        .filter(_IS_CASE)
        .groupBy("case_id")
        .count()
    )
    return (
        sequenced_cases.join(usable_flags, "case_id", "left")
        .selectExpr(
            "case_id",
            "CASE WHEN usable THEN 'usable' WHEN NOT usable THEN 'rejected' ELSE 'no_record' END AS state",
            f"{_is_listed(excluded)} AS listed",
            "count AS n_columns",
        )
        .filter("listed OR state != 'usable'")
    )
