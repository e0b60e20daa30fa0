"""A static range asymmetric numeral system (rANS) coder for token ids.

Ids are split into independent blocks that share one frequency table. Within a block they are
assigned round-robin to ``LANES`` coder states, which write to a single interleaved stream of 32-bit
words. Each step is vectorized with NumPy across all lanes and blocks. See Duda (2013), "Asymmetric
numeral systems", and Giesen (2014), "Interleaved entropy coders".
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

LANES = 32
BLOCK_TOKENS = 1 << 15
SCALE_BITS = 20

_SCALE = 1 << SCALE_BITS
_STATE_LOWER_BOUND = 1 << 31


class FrequencyTable:
    """Token frequencies normalized to ``2 ** SCALE_BITS`` slots. Unseen ids have zero slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed id and the rest in proportion to the counts."""
        observed = counts > 0
        free_slots = _SCALE - int(observed.sum())
        if free_slots < 0:
            raise ValueError(f"A table holds at most {_SCALE} different ids")
        return cls(
            observed
            + np.diff(np.cumsum(counts) * free_slots // counts.sum(), prepend=0)
        )

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.frequencies), dtype=np.uint32)
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_blocks(
    ids: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode ids, returning per-block lane states and word counts, and the concatenated words."""
    n_blocks, n_steps = _block_shape(len(ids))
    # Pad the last block with a sentinel id that spans all slots, so it leaves the state unchanged.
    frequencies = np.append(table.frequencies, np.uint64(_SCALE))
    starts = np.append(table.starts, np.uint64(0))
    padded_ids = np.full((n_blocks, n_steps, LANES), len(table.frequencies), np.uint32)
    padded_ids.reshape(-1)[: len(ids)] = ids

    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(padded_ids.shape, "<u4")
    emitted = np.empty(padded_ids.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = padded_ids[:, step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = states >= frequency << (63 - SCALE_BITS)
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> (needs_renorm * np.uint64(32)), frequency
        )
        states = (quotient << SCALE_BITS) + remainder + starts[symbols]
    return states, np.count_nonzero(emitted, axis=(1, 2)), words[emitted]


def decode_blocks(
    states: np.ndarray,
    n_words: np.ndarray,
    words: np.ndarray,
    n_ids: int,
    table: FrequencyTable,
) -> np.ndarray:
    """Decode ``n_ids`` ids from consecutive blocks. Only the last block may be partial."""
    n_blocks, n_steps = _block_shape(n_ids)
    padded_ids = np.empty((n_blocks, n_steps, LANES), "<u4")
    words = np.append(words, np.uint32(0))
    last_read = (np.cumsum(n_words, dtype=np.int64) - n_words - 1)[:, None]
    for step in range(n_steps):
        slots = states & (_SCALE - 1)
        padded_ids[:, step] = symbols = table.id_of_slot[slots.view(np.int64)].astype(
            np.intp
        )
        states = (
            table.frequencies[symbols] * (states >> SCALE_BITS)
            + slots
            - table.starts[symbols]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        offsets = last_read + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, (states << 32) | words.take(offsets, mode="clip"), states
        )
        last_read = offsets[:, -1:]
    return padded_ids.reshape(-1)[:n_ids]


def _block_shape(n_ids: int) -> tuple[int, int]:
    return -(-n_ids // BLOCK_TOKENS), -(-min(n_ids, BLOCK_TOKENS) // LANES)
