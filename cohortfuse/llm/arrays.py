"""Vectorized helpers for processing batches of texts, words and vectors as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# SplitMix64 constants.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges of about ``chunk_size`` values each, without splitting rows."""
    start_rows = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``as_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return as_lists(
        words if non_empty.all() else words.filter(non_empty),
        lengths_to_offsets(non_empty)[list_offsets(parts)],
    )


def split_between_bytes(texts: pa.Array, split_table: np.ndarray) -> pa.ListArray:
    """Split each text between adjacent bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is true."""
    data, offsets = as_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_lists(from_bytes(data, boundaries), np.searchsorted(boundaries, offsets))


def load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ``min(length, 8)`` bytes at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[np.minimum(starts, len(data))] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def hash_uint64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values with SplitMix64. Each salt selects a different hash function."""
    mixed = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN
    for shift, factor in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ mixed >> 31


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    data, offsets = as_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = hash_uint64(load_uint64(data, starts, lengths), lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    remaining_bytes = lengths[word_idx] - chunk_offsets
    tail_hashes = hash_uint64(
        load_uint64(data, starts[word_idx] + chunk_offsets, remaining_bytes),
        remaining_bytes,
    )
    hashes[long_word_idx] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
