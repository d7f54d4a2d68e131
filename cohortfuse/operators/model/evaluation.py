"""Confusion matrix counts, classification metrics and the area under the ROC curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortfuse.functions.metrics import CONFUSION_CELLS, SCORES, TOTAL
from cohortfuse.functions.sql import array_of, aliased_columns
from cohortfuse.functions.values import ratio
from cohortfuse.operators.skew import with_running_total

PROBABILITY_BUCKETS = 65_536


def compute_confusion_counts(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``label`` and ``prediction`` into tn, fp, fn and tp counts."""
    count_aggs = {
        name: f"count_if(label = {actual} AND prediction = {predicted})"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return predictions.groupBy(*keys).agg(*aliased_columns(count_aggs))


def sum_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum confusion counts by key, dropping groups whose total is zero."""
    return (
        counts.groupBy(*keys)
        .agg(*aliased_columns({name: f"sum({name})" for name in CONFUSION_CELLS}))
        .filter(f"{TOTAL} > 0")
    )


def with_metrics(
    counts: DataFrame, metric_names: Sequence[str] = tuple(SCORES)
) -> DataFrame:
    """Add the requested metrics from ``SCORES`` to rows of confusion counts."""
    return counts.selectExpr(
        "*", *(f"{SCORES[name]} AS {name}" for name in metric_names)
    )


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to one row per matrix cell, with row- and column-normalised proportions."""
    name_by_cell = {cell: name for name, cell in CONFUSION_CELLS.items()}
    cells = array_of(
        f"""struct({actual} AS truth, {predicted} AS prediction, {name} AS n,
            {ratio(name, f"{name} + {name_by_cell[actual, 1 - predicted]}")} AS share_of_truth,
            {ratio(name, f"{name} + {name_by_cell[1 - actual, predicted]}")} AS share_of_prediction)"""
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(*keys, f"inline({cells})")


def roc_area(predictions: DataFrame) -> float | None:
    """Compute the exact ROC AUC, or return None if either class is missing.

    This is the chance that a case with ``label`` 1 has a higher ``probability`` than one with 0; ties count as half.
    """
    class_counts = predictions.groupBy("probability").agg(
        *aliased_columns(
            {
                "positives": "double(count_if(label = 1))",
                "negatives": "double(count_if(label = 0))",
            }
        )
    )
    bucket_expr = f"floor(probability * {PROBABILITY_BUCKETS})"
    cumulative_counts = with_running_total(
        class_counts, [], ["probability"], bucket_expr, "negatives", "negatives_so_far"
    )
    auc_expr = "try_divide(sum(positives * (negatives_so_far - negatives / 2)), sum(positives) * sum(negatives))"
    return cumulative_counts.selectExpr(auc_expr).first()[0]
