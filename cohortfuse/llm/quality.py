"""Document quality scoring using ordinal regression on graded ratings.

Features are the relative frequencies of words, word shapes and word shape bigrams. Relative frequencies do not grow
with text length, so long and short documents are scored on the same scale.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from cohortfuse.llm.arrays import (
    as_bytes,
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


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grade: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> OrdinalModel:
    """Fit a quality model on at most ``max_examples`` rated documents. Grades can be any numbers; higher is better.

    Ratings without a grade or a matching document are ignored, and duplicate ratings count once.
    """
    examples = sample_rated_examples(
        documents, ratings, grade, doc_id, text, max_examples
    )
    return fit_ordinal(examples, STYLE_FEATURES, max_features, lasso=0.02, ridge=0.05)


def score_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    A row is kept if that probability is at least ``min_probability``. A text that is null or has no words is scored
    as having no features, and is never kept. A model fitted without ratings returns null scores and keeps all other
    texts. Rows are scored independently, so duplicates are preserved and other columns may hold anything.
    """
    return documents.withColumns(
        _prediction_columns(model, text_column(text), min_grade, min_probability)
    )


def select_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged."""
    return documents.filter(
        _prediction_columns(model, text_column(text), min_grade, min_probability)[
            "kept"
        ]
    )


def _prediction_columns(
    model: OrdinalModel, text: Column, min_grade: float, min_probability: float
) -> dict[str, Column]:
    score = model.score(STYLE_FEATURES, text)
    probability = model.tail_probability(score, min_grade)
    is_kept = coalesce(text.rlike(r"\S"), lit(False)) & ~(
        probability < min_probability
    ).eqNullSafe(True)
    return {
        "expected_grade": model.expected_grade(score),
        "tail_probability": probability,
        "kept": is_kept,
    }


def _style_hashes(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    word_lists = split_words(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = list_offsets(word_lists)
    indices = encoded.indices.to_numpy()
    word_hashes = hash_words(pc.ascii_lower(encoded.dictionary)).take(indices)
    shape_hashes = _word_shape_hashes(encoded.dictionary).take(indices)
    length_hashes = hash_uint64(
        np.log2(pc.binary_length(encoded.dictionary).to_numpy()).astype(np.uint64), 1
    ).take(indices)
    # A word's left context is the previous word's shape, 1 for a repeated word, or 0 at the start of the text.
    left_context = np.where(
        np.roll(word_hashes, 1) == word_hashes, 1, np.roll(shape_hashes, 1)
    )
    left_context[offsets[:-1][np.diff(offsets) > 0]] = 0
    feature_groups = (
        word_hashes,
        shape_hashes,
        length_hashes,
        hash_uint64(shape_hashes, left_context),
    )
    return np.diff(offsets), [hashes.astype(np.uint32) for hashes in feature_groups]


def _word_shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's first byte and last two bytes, mapping uppercase, lowercase and digits to one class each."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, char_class in (b"AZA", b"aza", b"090", b"\x80\xffa"):
        char_classes[first : last + 1] = char_class
    data, offsets = as_bytes(words)
    data = char_classes.take(data)
    suffix_lengths = np.minimum(np.diff(offsets), 2)
    return hash_uint64(
        load_uint64(data, offsets[1:] - suffix_lengths, suffix_lengths) << 8
        | data[offsets[:-1]]
    )


STYLE_FEATURES = HashedFeatures(
    _style_hashes, lambda counts, num_words, _: np.sqrt(counts / num_words)
)
