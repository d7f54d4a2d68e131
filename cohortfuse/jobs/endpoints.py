"""Evaluate deployed models from their endpoint replies."""

from pyspark.sql import DataFrame

from cohortfuse.functions.metrics import CONFUSION_CELLS, TOTAL
from cohortfuse.operators.model.evaluation import sum_confusion_counts, with_metrics
from cohortfuse.operators.replies import (
    parse_replies,
    compute_reply_confusion_counts,
    filter_invalid_replies,
    deduplicate_replies,
)
from cohortfuse.runtime import run_concurrently
from cohortfuse.sources.tables import save_table


def confusion_counts_by_model(replies: DataFrame) -> DataFrame:
    """Compute confusion counts per model from valid replies, deduplicated by request."""
    return sum_confusion_counts(
        deduplicate_replies(compute_reply_confusion_counts(parse_replies(replies))),
        ["model_name"],
    )


def evaluate_endpoints(replies: DataFrame, output: str) -> DataFrame:
    """Write and return per-model counts and scores as ``metrics``. Invalid replies go to ``unsound_replies``."""
    scores = with_metrics(
        confusion_counts_by_model(replies).selectExpr(
            "model_name", f"{TOTAL} AS n", *CONFUSION_CELLS
        )
    )
    metrics, _ = run_concurrently(
        replies.sparkSession,
        lambda: save_table(scores, f"{output}/metrics"),
        lambda: save_table(
            deduplicate_replies(filter_invalid_replies(parse_replies(replies))),
            f"{output}/unsound_replies",
        ),
    )
    return metrics
