"""Queries on the replies from deployed model endpoints."""

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.jobs.endpoints import evaluate_endpoints, confusion_counts_by_model
from cohortfuse.operators.model.evaluation import unpivot_confusion_counts
from cohortfuse.operators.replies import (
    explode_case_scores,
    parse_replies,
    deduplicate_replies,
)
from cohortfuse.runtime import new_folder
from cohortfuse.sources.tables import read_table


def endpoint_reply_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the probability and prediction for each case in every valid reply."""
    return explode_case_scores(
        parse_replies(
            deduplicate_replies(read_table(spark, tables, "endpoint_replies"))
        )
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's 2x2 confusion matrix, including zero-count cells."""
    return unpivot_confusion_counts(
        confusion_counts_by_model(read_table(spark, tables, "endpoint_replies")),
        ["model_name"],
    )


def endpoint_evaluation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, F1, precision and recall. Invalid replies are quarantined."""
    return evaluate_endpoints(
        read_table(spark, tables, "endpoint_replies"), new_folder(spark, "evaluation")
    )
