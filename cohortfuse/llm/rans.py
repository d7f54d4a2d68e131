"""Static range asymmetric numeral system (rANS) coding of token ids.

Ids are assigned round-robin to multiple coder states (lanes) that share one stream of 32-bit words (Giesen,
"Interleaved entropy coders", 2014), so a single vectorised operation advances every lane by one symbol.
"""

from functools import cached_property

import numpy as np
import zstandard

# Frequencies sum to 2 ** PRECISION, which is also the maximum number of distinct ids in a table.
PRECISION = 20
# Between symbols, each state stays in the range [_STATE_LOWER_BOUND, 2 ** 64).
_STATE_LOWER_BOUND = 1 << 32
# Large enough to amortise the 8 bytes needed to store each lane's state.
_IDS_PER_LANE = 512


class FrequencyTable:
    """Quantised token id frequencies, shared by all blocks encoded with this table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with one slot per observed id, allocating the remaining slots in proportion to ``counts``."""
        counts = counts if counts.any() else np.ones(1, np.int64)
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"A table holds at most {1 << PRECISION} distinct ids.")
        frequencies = (counts > 0) + counts * free_slots // counts.sum()
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, content: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(zstandard.decompress(content), "<u4"))

    def to_bytes(self) -> bytes:
        return zstandard.compress(self._frequencies.astype("<u4").tobytes())

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode token ids and return the initial decoder states and the stream of 32-bit words."""
        n_lanes = len(ids) // _IDS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        words = [np.zeros(0, "<u4")]
        for start in reversed(range(0, len(ids), n_lanes)):
            symbols = ids[start : start + n_lanes]
            frequency = self._frequencies.take(symbols)
            state = states[: len(symbols)]
            renorm_lanes = np.flatnonzero(state >> 64 - PRECISION >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION) + remainder + self._first_slots.take(symbols)
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, n_ids: int) -> np.ndarray:
        states = states.copy()
        ids = np.empty(n_ids, "<i4")
        offset = 0
        for start in range(0, n_ids, len(states)):
            state = states[: n_ids - start]
            slot = state & (1 << PRECISION) - 1
            ids[start : start + len(state)] = symbols = self._slot_ids.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequencies.take(symbols) * (state >> PRECISION)
                + slot
                - self._first_slots.take(symbols)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if offset != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The block was not coded with this frequency table.")
        return ids

    @cached_property
    def _slot_ids(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._frequencies), dtype=np.int32),
            self._frequencies.astype(np.int64),
        )
