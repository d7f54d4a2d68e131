"""Parse text replies from deployed models: one probability per submitted case, delimited by commas or newlines."""

from pyspark.sql import DataFrame

from cohortfuse.functions.metrics import CONFUSION_CELLS, prediction
from cohortfuse.functions.sql import evaluate_once
from cohortfuse.functions.values import number


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies by request id. On a stream, all previously seen ids are kept as state."""
    return replies.dropDuplicates(["request_id"])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``probabilities`` and the validity flag ``sound``, true if each case has exactly one value in [0, 1]."""
    tokens = r"filter(split(reply_text, '[,\r\n]'), piece -> trim(piece) != '')"
    probabilities = f"transform({tokens}, piece -> {number('piece')})"
    return replies.selectExpr(
        "*", f"{evaluate_once(probabilities)} AS probabilities"
    ).selectExpr(
        "*",
        """coalesce(size(cases) > 0 AND size(probabilities) = size(cases)
            AND forall(probabilities, p -> p >= 0 AND p <= 1), false) AS sound""",
    )


def filter_invalid_replies(parsed_replies: DataFrame) -> DataFrame:
    """Return the replies that failed validation, with their original columns."""
    return parsed_replies.filter("NOT sound").drop("probabilities", "sound")


def explode_case_scores(parsed_replies: DataFrame) -> DataFrame:
    """Explode valid replies into one row per case, with its probability and prediction."""
    return (
        parsed_replies.filter("sound")
        .selectExpr(
            "request_id",
            "model_name",
            "posexplode(arrays_zip(cases, probabilities)) AS (position, pair)",
        )
        .selectExpr(
            "request_id",
            "position",
            "model_name",
            "pair.cases.case_id",
            "pair.cases.truth",
            "pair.probabilities AS probability",
            f"{prediction('pair.probabilities')} AS prediction",
        )
    )


def compute_reply_confusion_counts(parsed_replies: DataFrame) -> DataFrame:
    """Compute the four confusion matrix counts for each reply. All are 0 for an invalid reply.

    Apply this before any shuffle to avoid shuffling the large case arrays.
    """
    cell_indices = f"""zip_with(cases.truth, probabilities,
        (truth, p) -> IF(truth IN (0, 1), 2 * truth + {prediction("p")}, NULL))"""
    return parsed_replies.selectExpr(
        "*", f"IF(sound, {cell_indices}, array()) AS cells"
    ).selectExpr(
        "request_id",
        "model_name",
        "replied_at",
        "sound",
        *(
            f"size(filter(cells, cell -> cell = {index})) AS {name}"
            for index, name in enumerate(CONFUSION_CELLS)
        ),
    )
