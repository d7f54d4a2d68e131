"""Toxicity scoring using ordinal regression on severity grades.

The features are words and their prefixes, which approximate stems in any language that inflects with suffixes. Each
feature's value measures how far its count exceeds that expected in non-toxic text of the same length, so length alone
does not make a text toxic. Weights are non-negative, so harmless words cannot offset abusive ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cohortfuse.llm.arrays import (
    as_bytes,
    from_bytes,
    list_offsets,
    load_uint64,
    hash_uint64,
    split_words,
    hash_words,
)
from cohortfuse.llm.ordinal import (
    MAX_EXAMPLES,
    MAX_FEATURES,
    HashedFeatures,
    OrdinalModel,
    fit_ordinal,
    sample_rated_examples,
)
from cohortfuse.llm.tasks import text_column

_STEM_BYTES = (4, 5, 6, 7, 8)


def fit_toxicity(
    documents: DataFrame,
    ratings: DataFrame,
    severity: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> OrdinalModel:
    """Fit a toxicity model on at most ``max_examples`` rated documents. Severity is any number; higher is worse.

    Ratings with no severity or no matching document are ignored, and duplicate ratings count once.
    """
    examples = sample_rated_examples(
        documents, ratings, severity, doc_id, text, max_examples
    )
    return fit_ordinal(
        examples, STEM_FEATURES, max_features, lasso=0.2, ridge=0.02, only_positive=True
    )


def score_toxicity(
    documents: DataFrame,
    model: OrdinalModel,
    min_severity: float = 1,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_severity``, ``toxic_probability`` (of ``min_severity`` or worse) and ``toxic`` columns.

    A row is toxic if that probability is at least ``min_probability``. A text that is null or has no words gets the
    model's lowest possible scores. A model fitted on no ratings returns null scores and flags nothing as toxic.
    Rows are scored independently, so duplicates are preserved and other columns pass through unchanged.
    """
    return documents.withColumns(
        _prediction_columns(model, text_column(text), min_severity, min_probability)
    )


def drop_toxic(
    documents: DataFrame,
    model: OrdinalModel,
    min_severity: float = 1,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return documents.filter(
        ~_prediction_columns(model, text_column(text), min_severity, min_probability)[
            "toxic"
        ]
    )


def _prediction_columns(
    model: OrdinalModel, text: Column, min_severity: float, min_probability: float
) -> dict[str, Column]:
    score = model.score(STEM_FEATURES, text)
    probability = model.tail_probability(score, min_severity)
    is_toxic = (probability >= min_probability).eqNullSafe(True)
    return {
        "expected_severity": model.expected_grade(score),
        "toxic_probability": probability,
        "toxic": is_toxic,
    }


def _stem_hashes(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Split on non-alphanumeric ASCII, and return word counts and hashes of the lowercased words and prefixes."""
    translation_table = np.array(
        [
            byte if byte > 127 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    data, offsets = as_bytes(texts)
    word_lists = split_words(from_bytes(translation_table.take(data), offsets))
    dict_encoded = word_lists.flatten().dictionary_encode()
    words = pc.utf8_lower(dict_encoded.dictionary)
    data, offsets = as_bytes(words)
    prefixes = load_uint64(data, offsets[:-1], np.diff(offsets))
    feature_hashes = [
        hash_words(words),
        *(hash_uint64(prefixes << 64 - 8 * size, size << 8) for size in _STEM_BYTES),
    ]
    word_indices = dict_encoded.indices.to_numpy().astype(np.intp)
    return np.diff(list_offsets(word_lists)), [
        hashes.astype(np.uint32).take(word_indices) for hashes in feature_hashes
    ]


def _excess_log_counts(
    counts: np.ndarray, words: np.ndarray, base_rates: np.ndarray | float
) -> np.ndarray:
    return np.maximum(np.log1p(counts) - np.log1p(words * base_rates), 0)


STEM_FEATURES = HashedFeatures(_stem_hashes, _excess_log_counts)
