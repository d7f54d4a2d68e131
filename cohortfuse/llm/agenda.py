"""Score-ordered byte-pair encoding (BPE) merges.

Each pair of adjacent symbols that forms a vocabulary piece is a merge candidate. The highest-scoring candidate is
merged first, with ties going to the leftmost. Candidates invalidated by the merge are replaced by the pairs that the
new symbol forms with its neighbours. This repeats until no candidates remain.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from cohortfuse.llm.arrays import concat_ranges

NO_SYMBOL = -1
# Repeatedly scanning for the best pair is quadratic in segment length, so longer segments use a heap.
_SHORT_SEGMENT_LENGTH = 31
_SEGMENTS_PER_BATCH = 4096


class BpeMerger:
    def __init__(self, piece_ids: Mapping[str, int], scores: Sequence[float]):
        self._merges = {
            (piece_ids[piece[:split]] << 32) + piece_ids[piece[split:]]: merged_id
            for piece, merged_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        sorted_merges = [
            *sorted(self._merges.items()),
            (np.iinfo(np.int64).max, NO_SYMBOL),
        ]
        self._pairs, self._wholes = np.array(sorted_merges).T.copy()
        # Merge priority: lower values merge first. The last entry is the sentinel for NO_SYMBOL.
        self._urgency = np.append(-np.array(scores), np.inf).astype(np.float32)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges per segment. A merged span holds the new symbol first and ``NO_SYMBOL`` in other positions."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        short_segments = np.flatnonzero(lengths <= _SHORT_SEGMENT_LENGTH)
        short_segments = short_segments[np.argsort(lengths[short_segments])]
        for start in range(0, len(short_segments), _SEGMENTS_PER_BATCH):
            segments = short_segments[start : start + _SEGMENTS_PER_BATCH]
            positions = concat_ranges(offsets[segments], lengths[segments])
            symbols[positions] = self._merge_in_step(
                symbols[positions], lengths[segments]
            )
        for segment in np.flatnonzero(lengths > _SHORT_SEGMENT_LENGTH):
            positions = slice(offsets[segment], offsets[segment + 1])
            symbols[positions] = self._merge_by_heap(symbols[positions].tolist())
        return symbols

    def _merge_in_step(
        self, flat_symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge segments as a vectorized batch, one per matrix row. Each iteration merges every row's best pair."""
        rows = np.arange(len(lengths))
        width = lengths.max() + 1
        cells = np.arange(len(rows) * width)
        positions = concat_ranges(rows * width, lengths)
        prev_idx = np.roll(cells, 1)
        next_idx = np.roll(cells, -1)
        symbols, merged_ids = np.full((2, len(cells)), NO_SYMBOL)
        symbols[positions] = flat_symbols
        priorities = np.full(len(cells), np.inf, np.float32)

        def update_candidates(left: np.ndarray) -> None:
            pair_keys = (symbols[left] << 32) + symbols[next_idx[left]]
            lookup_idx = np.searchsorted(self._pairs, pair_keys)
            merged_ids[left] = np.where(
                self._pairs[lookup_idx] == pair_keys,
                self._wholes[lookup_idx],
                NO_SYMBOL,
            )
            priorities[left] = self._urgency[merged_ids[left]]

        update_candidates(positions)
        while len(rows):
            left = rows * width + priorities.reshape(-1, width)[rows].argmin(axis=1)
            can_merge = merged_ids[left] != NO_SYMBOL
            rows, left = rows[can_merge], left[can_merge]
            right = next_idx[left]
            symbols[left] = merged_ids[left]
            symbols[right], merged_ids[right], priorities[right] = (
                NO_SYMBOL,
                NO_SYMBOL,
                np.inf,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            update_candidates(np.concatenate([prev_idx[left], left]))
        return symbols[positions]

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one segment using a heap with lazy deletion: stale entries are skipped when popped."""
        symbols = [NO_SYMBOL, *symbols, NO_SYMBOL]
        prev_idx = list(range(-1, len(symbols) - 1))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def get_merged_id(left: int) -> int:
            return self._merges.get(
                (symbols[left] << 32) + symbols[next_idx[left]], NO_SYMBOL
            )

        def push_candidate(left: int) -> None:
            if (merged_id := get_merged_id(left)) != NO_SYMBOL:
                heapq.heappush(heap, (self._urgency.item(merged_id), left, merged_id))

        for left in range(1, len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, merged_id = heapq.heappop(heap)
            if get_merged_id(left) == merged_id:
                right = next_idx[left]
                symbols[left], symbols[right] = merged_id, NO_SYMBOL
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[1:-1]
