"""Exact token counts without a shuffle.

A text's token count is the sum of its pre-tokens' token counts. Tasks look these up in a broadcast table of frequent
pre-tokens, then in a per-worker cache, and fall back to the tokenizer only when both lookups miss.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from cohortfuse.llm.arrays import lengths_to_offsets, list_offsets
from cohortfuse.llm.pre_tokens import make_tokenizer_factory
from cohortfuse.llm.tasks import (
    WorkerSingleton,
    column,
    apply_in_slices,
    slices,
    text_column,
)
from cohortfuse.llm.word_table import CACHED_WORDS, MAX_WORD_BYTES, MISSING, WordTable

# At 48 bytes per word, the broadcast stays under 7 MB for any corpus.
FREQUENT_WORDS = 130_000
# Limits on the sample used to find frequent pre-tokens (text count, bytes per text). These only affect performance.
_MAX_SAMPLED_TEXTS = 4096
_MAX_SAMPLED_TEXT_LENGTH = 16 * 1024


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    frequent_words: int = FREQUENT_WORDS,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (token count) for each row's text.

    BOS and EOS tokens are not counted. Both values are 0 for null or empty text. Rows are processed independently, so
    duplicates are preserved and other columns pass through unchanged. The two cache sizes do not affect the counts.
    """
    recipe = make_tokenizer_factory(tokenizer_file)
    word_table = build_frequent_word_table(
        documents.select(text_column(text).alias("text")), recipe(), frequent_words
    )
    counter = WorkerSingleton(
        documents.sparkSession, TwoTierCounter, recipe, word_table, cached_words
    )
    n_bytes = coalesce(octet_length(column(text)), lit(0)).cast("long")
    n_tokens = apply_in_slices(
        lambda texts: counter.get().count(texts), "long", text_column(text)
    )
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def build_frequent_word_table(
    texts_df: DataFrame, tokenizer, capacity: int
) -> WordTable:
    """Build the first cache tier: token counts for the most frequent pre-tokens in a sample of at most 64 MB.

    Texts are heavily oversampled so that the sample fills after scanning only a small fraction of the files.
    """
    fraction = min(1.0, 32 * _MAX_SAMPLED_TEXTS / max(texts_df.count(), 1))
    sample_df = texts_df.sample(fraction, seed=0).filter(
        octet_length("text") <= _MAX_SAMPLED_TEXT_LENGTH
    )
    sample = pa.array(
        [row.text for row in sample_df.take(_MAX_SAMPLED_TEXTS)], pa.string()
    )
    pre_tokens = [
        tokenizer.cut(sample[rows]).flatten().cast(pa.string())
        for rows in slices(sample)
    ]
    words, counts = pc.value_counts(pa.chunked_array(pre_tokens, pa.string())).flatten()
    counts = counts.to_numpy() * (pc.binary_length(words).to_numpy() <= MAX_WORD_BYTES)
    top_indices = np.argsort(-counts, kind="stable")[:capacity]
    words = words.take(top_indices[counts[top_indices] > 1])
    table = WordTable(len(words))
    table.put(words, np.diff(list_offsets(tokenizer.encode(words))))
    return table


class TwoTierCounter:
    def __init__(
        self, recipe: Callable, frequent_word_table: WordTable, cached_words: int
    ):
        self._tokenizer = recipe()
        self._frequent = frequent_word_table
        self._cache = WordTable(cached_words)

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._tokenizer.cut(texts)
        encoded = pre_tokens.flatten().dictionary_encode()
        lengths = _lookup_with_fallback(
            self._frequent, encoded.dictionary, otherwise=self._rare_lengths
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(lengths.take(encoded.indices.to_numpy()))[
                    list_offsets(pre_tokens)
                ]
            )
        )

    def _rare_lengths(self, words: pa.Array) -> np.ndarray:
        if self._cache.size == self._cache.capacity:
            self._cache.clear()
        return _lookup_with_fallback(self._cache, words, otherwise=self._new_lengths)

    def _new_lengths(self, words: pa.Array) -> np.ndarray:
        lengths = np.diff(list_offsets(self._tokenizer.encode(words)))
        self._cache.put(words, lengths)
        return lengths


def _lookup_with_fallback(
    table: WordTable, words: pa.Array, otherwise: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    values = table.get(words)
    miss_indices = np.flatnonzero(values == MISSING)
    values[miss_indices] = otherwise(words.take(miss_indices))
    return values
