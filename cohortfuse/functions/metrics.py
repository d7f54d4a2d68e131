"""SQL expressions for predictions and classification metrics based on the confusion counts tn, fp, fn and tp."""

from cohortfuse.functions.values import ratio

THRESHOLD = 0.5

# Maps each confusion matrix cell to its (label, prediction) pair; 1 is the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

TOTAL = "(tn + fp + fn + tp)"


def prediction(probability: str, threshold: float = THRESHOLD) -> str:
    """Predict 1 if the probability is strictly above the threshold, otherwise 0."""
    return f"int({probability} > {threshold!r}D)"


def _weighted_average(negative_score: str, positive_score: str) -> str:
    """Average a metric over both classes, weighted by support."""
    return ratio(f"(tn + fp) * {negative_score} + (tp + fn) * {positive_score}", TOTAL)


SCORES = {
    "accuracy": ratio("tp + tn", TOTAL),
    "f1_binary": ratio("2 * tp", "2 * tp + fp + fn"),
    "f1_weighted": _weighted_average(
        ratio("2 * tn", "2 * tn + fp + fn"), ratio("2 * tp", "2 * tp + fp + fn")
    ),
    "precision_weighted": _weighted_average(
        ratio("tn", "tn + fn"), ratio("tp", "tp + fp")
    ),
    "recall_weighted": _weighted_average(
        ratio("tn", "tn + fp"), ratio("tp", "tp + fn")
    ),
}
