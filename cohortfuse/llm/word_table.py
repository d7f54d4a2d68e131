"""A hash table from short strings to integers, and a token id cache built on it.

Both are backed by a few flat arrays, which makes them cheap to broadcast and allows vectorized batch lookups.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortfuse.llm.arrays import (
    as_bytes,
    as_lists,
    lengths_to_offsets,
    list_offsets,
    load_uint64,
    concat_ranges,
    hash_uint64,
)

MISSING = -1
# A key packs the word into four 64-bit integers, with its length in the last byte, so there are no false positives.
MAX_WORD_BYTES = 31
# A full cache uses 76 MB, plus 48 MB if it stores token ids.
CACHED_WORDS = 1_500_000
_IDS_PER_WORD = 8


class WordTable:
    """Open-addressing hash table with linear probing. Words are skipped if they are too long or the table is full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._slots = np.full(1 << (2 * capacity).bit_length(), MISSING, np.int32)
        # The extra last entry is a sentinel that empty slots point to.
        self._keys = np.zeros((capacity + 1, 4), np.uint64)
        self._values = np.zeros(capacity + 1, np.int64)
        self._values[MISSING] = MISSING

    def clear(self) -> None:
        self._slots.fill(MISSING)
        self.size = 0

    def get(self, words: pa.Array) -> np.ndarray:
        """Return each word's value, or ``MISSING`` if it is not in the table."""
        values = np.full(len(words), MISSING, np.int64)
        rows, keys, slots = self._locate(words)
        while len(rows):
            entries = self._slots[slots]
            mismatches = self._keys.take(entries, axis=0) != keys
            is_resolved = (mismatches.view(np.uint32)[:, 0] == 0) | (entries == MISSING)
            values[rows[is_resolved]] = self._values[entries[is_resolved]]
            pending = np.flatnonzero(~is_resolved)
            rows = rows[pending]
            keys = keys.take(pending, axis=0)
            slots = (slots[pending] + 1) % len(self._slots)
        return values

    def put(self, words: pa.Array, values: np.ndarray) -> None:
        """Insert words with their values. The words must be distinct and not already in the table."""
        rows, keys, slots = (
            array[: self.capacity - self.size] for array in self._locate(words)
        )
        entries = np.arange(self.size, self.size + len(rows))
        self._keys[entries], self._values[entries] = keys, values[rows]
        self.size += len(rows)
        while len(entries):
            is_free = self._slots[slots] == MISSING
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, keys and initial probe slots of the words that fit in ``MAX_WORD_BYTES``."""
        data, offsets = as_bytes(words)
        rows = np.flatnonzero(np.diff(offsets) <= MAX_WORD_BYTES)
        starts = offsets[rows]
        lengths = np.diff(offsets)[rows]
        part_offsets = np.arange(0, 32, 8)[:, None]
        key_parts = load_uint64(data, starts + part_offsets, lengths - part_offsets)
        key_parts[-1] |= lengths.astype(np.uint64) << 56
        hashes = np.zeros(len(rows), np.uint64)
        for part in key_parts:
            hashes = hash_uint64(hashes ^ part)
        return (
            rows,
            np.ascontiguousarray(key_parts.T),
            (hashes & len(self._slots) - 1).astype(np.int64),
        )


class IdCache:
    """Encodes texts and caches the token ids of each pre-token. The cache is cleared when full."""

    def __init__(
        self,
        pre_tokenize: Callable[[pa.Array], pa.ListArray],
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = CACHED_WORDS,
    ):
        self._cut, self._encode = pre_tokenize, encode
        # Each value packs the pool offset of a word's token ids (high 32 bits) and their count (low 32 bits).
        self._spans = WordTable(capacity)
        self._pool = np.zeros(capacity * _IDS_PER_WORD, np.int32)
        self._used = 0

    def ids(self, texts: pa.Array) -> pa.ListArray:
        if (
            self._spans.size == self._spans.capacity
            or self._used >= self._spans.capacity * _IDS_PER_WORD
        ):
            self._spans.clear()
            self._used = 0
        pre_tokens = self._cut(texts)
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        spans = self._spans.get(dict_encoded.dictionary)
        cache_misses = np.flatnonzero(spans == MISSING)
        spans[cache_misses] = self._learn(dict_encoded.dictionary.take(cache_misses))
        spans = spans.take(dict_encoded.indices.to_numpy())
        lengths = spans & 0xFFFFFFFF
        return as_lists(
            self._pool.take(concat_ranges(spans >> 32, lengths)),
            lengths_to_offsets(lengths)[list_offsets(pre_tokens)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        token_lists = self._encode(words)
        offsets = self._used + list_offsets(token_lists)
        self._used = offsets[-1]
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool, (0, self._used - len(self._pool)))
        self._pool[offsets[0] : offsets[-1]] = token_lists.flatten().to_numpy()
        spans = offsets[:-1] << 32 | np.diff(offsets)
        self._spans.put(words, spans)
        return spans
