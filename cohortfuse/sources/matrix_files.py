"""Readers for tab-separated gene-by-case matrix files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import literals
from cohortfuse.operators.skew import with_running_total
from cohortfuse.schemas import PANEL_GENES


def _read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with the sort keys (``split_start``, ``place``) that give their order within each file."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS matrix_file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )


def read_matrix_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``matrix_file``, ``line_no`` (zero-based) and ``line_text``.

    Large files are read in multiple splits, each offset by the line count of the preceding splits.
    """
    numbered = with_running_total(
        _read_lines_with_position(spark, path),
        ["matrix_file"],
        ["place"],
        "split_start",
        "1",
        "lines_so_far",
    )
    return numbered.selectExpr(
        "matrix_file", "lines_so_far - 1 AS line_no", "line_text"
    )


def read_panel_lines(
    spark: SparkSession, path: str, genes: Sequence[str] = PANEL_GENES
) -> DataFrame:
    """Like ``read_matrix_lines``, but return only the lines needed to ingest a gene panel, in a single scan.

    Line 0 is the header: the file's first line, provided it starts with a tab. Panel gene lines follow, at most two
    per duplicated gene, and all non-panel lines collapse into one row. Text for non-panel genes is dropped during
    the scan.
    """
    symbol_sql = r"substring_index(line_text, '\t', 1)"
    is_header = r"startswith(line_text, '\t')"
    gene_sql = f"IF({symbol_sql} IN ({literals(gene.upper() for gene in genes)}), {symbol_sql}, NULL) AS gene"
    return (
        _read_lines_with_position(spark, path)
        .selectExpr("*", gene_sql)
        .withColumn(
            "line_text", expr(f"IF(gene IS NOT NULL OR {is_header}, line_text, '')")
        )
        .groupBy("matrix_file", "gene")
        .agg(
            expr("min(struct(split_start, place, line_text)) AS earliest"),
            expr("count(gene) > 1 AS repeated"),
        )
        .selectExpr(
            "matrix_file",
            "earliest.*",
            "explode(IF(repeated, array(1, 2), array(1))) AS copy",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY matrix_file ORDER BY split_start, place, copy) AS rank",
        )
        .selectExpr(
            "matrix_file",
            f"IF(rank = 1 AND {is_header}, 0L, rank) AS line_no",
            "line_text",
        )
    )
