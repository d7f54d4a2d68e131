"""Word shingling, MinHash sketches and exact intersection sizes of shingle sets.

Texts are split on ASCII whitespace, and only A to Z are lowercased. Each shingle is represented by a 64-bit hash.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortfuse.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    list_offsets,
    concat_ranges,
    hash_uint64,
    split_words,
    hash_words,
)

# Number of two-byte MinHash values per signature.
SIGNATURE_LENGTH = 128
SKETCH_TYPE = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
_CELLS_PER_BATCH = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array with offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(list_offsets(words))
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    starts = lengths_to_offsets(lengths + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = hash_words(words.flatten())
    factors = hash_uint64(np.arange(width, dtype=np.uint64)) | 1
    window_hashes = sum(
        padded_hashes[i : i + starts[-1]] * factor for i, factor in enumerate(factors)
    )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = hash_uint64(window_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def sketch(texts: pa.Array, width: int, seed: int) -> pa.StructArray:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    shingles, offsets = shingle_sets(texts, width)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    fingerprints = np.zeros((len(texts), 2), "<u8")
    signatures = np.zeros((len(texts), SIGNATURE_LENGTH), "<u2")
    rehashed = hash_uint64(shingles, seed)
    fingerprints[non_empty] = np.stack(
        [np.add.reduceat(values, starts) for values in (shingles, rehashed)], axis=1
    )
    # Multiplying by an odd number permutes the 32-bit values. The low 16 bits of the minimum serve to identify it.
    permuted = rehashed.astype(np.uint32)
    for i, factor in enumerate(
        hash_uint64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64), seed).astype(
            np.uint32
        )
        | 1
    ):
        permuted *= factor
        signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
    rows = np.arange(len(texts) + 1)
    packed = [
        from_bytes(matrix, rows * matrix.strides[0], pa.binary())
        for matrix in (fingerprints, signatures)
    ]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *packed], ["n_shingles", "fingerprint", "signature"]
    )


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between the first ``n_rows`` shingle sets and all sets.

    Multiplies the sets' incidence matrix by its transpose. Shingles unique to one set are skipped, and shingles
    common to all sets (the majority among near-duplicates) are counted directly.
    """
    n_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    hashes = shingles[order]
    doc_freqs = np.diff(
        np.flatnonzero(hashes[1:] != hashes[:-1]), prepend=-1, append=len(hashes) - 1
    )
    intersections = np.full(
        (n_rows, n_sets), np.count_nonzero(doc_freqs == n_sets), np.int32
    )
    is_partly_shared = (doc_freqs > 1) & (doc_freqs < n_sets)
    set_ids = set_ids[np.repeat(is_partly_shared, doc_freqs)]
    doc_freqs = doc_freqs[is_partly_shared]
    indptr = lengths_to_offsets(doc_freqs)
    batch_size = _CELLS_PER_BATCH // n_sets
    for start in range(0, len(doc_freqs), batch_size):
        counts = doc_freqs[start : start + batch_size]
        incidence = np.zeros((n_sets, len(counts)), np.float32)
        incidence[
            set_ids[indptr[start] : indptr[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersections += (incidence[:n_rows] @ incidence.T).astype(np.int32)
    return intersections
