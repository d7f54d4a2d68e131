"""Queries on the gene-by-case expression matrices."""

import time

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.jobs.genomic import ingest_genomic, refresh_genomic
from cohortfuse.operators import expression
from cohortfuse.operators.clinical import flag_usable_ids
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import PANEL_GENES
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import read_table


def genomic_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the matrices into a new genomic feature group and return its records with their source file and column."""
    group = FeatureGroup(spark, new_folder(spark, "genomic-group"))
    ingest_genomic(read_table(spark, tables, "expression_lines"), group, time.time())
    return group.read().selectExpr(
        "origin AS matrix_file",
        "int(origin_no) AS column_no",
        "case_id",
        *PANEL_GENES,
        "eventtime"
    )


def expression_matrix_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report data quality issues in each matrix file before ingestion."""
    return expression.validate_matrices(read_table(spark, tables, "expression_lines"))


def expression_transpose(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot all matrices into (case, gene, expression) rows, from which any gene panel can be selected."""
    return expression.transpose(read_table(spark, tables, "expression_lines"))


def genomic_drop_list(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile sequenced cases that lack a usable clinical record against the study's fixed exclusion list."""
    clinical_ids = flag_usable_ids(read_table(spark, tables, "clinical_cases"))
    return expression.audit_exclusions(
        read_table(spark, tables, "expression_lines"), clinical_ids
    )


def genomic_refresh_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the newly sequenced cases and return the current genomic records."""
    lines, store = (
        read_table(spark, tables, name)
        for name in ("expression_lines", "genomic_store")
    )
    return refresh_genomic(lines, store, new_folder(spark, "genomic-current"))
