"""Minimizer-based suffix sampling for the sparse suffix array, and byte-exact match verification.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position in its first
half where the next eight bytes have the lowest hash (a minimizer; Schleimer, Wilkerson and Aiken,
2003). The anchor depends only on the window's content, so equal windows have the same anchor offset
and the same *seed*, the half window starting at the anchor. Adjacent windows usually share an
anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from demandlake.llm.support.arrays import from_binary, splitmix64
from demandlake.llm.support.tasks import Columns, concat_columns

SUFFIX_SCHEMA = "position BIGINT, seed BIGINT, shape BIGINT"
SPAN_SCHEMA = "position BIGINT, length INT"

# Every suffix is shuffled, so these three small distances are bit-packed into one ``shape`` column.
SHAPE_FIELDS = ("step", "behind", "ahead")

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for detecting repeats of at least ``window`` bytes."""

    window: int

    def __post_init__(self):
        if not 16 <= self.window <= 4096:
            raise ValueError("Repeats must be from 16 to 4096 bytes long")

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.window // 2

    @property
    def seed_bytes(self) -> int:
        return self.window - self.choices + 1

    @property
    def shape_bits(self) -> int:
        return self.window.bit_length()

    def suffixes(self, batch: pa.RecordBatch) -> Columns:
        """Sample suffixes from (base, text) rows. Each text must be at least one window long.

        Each suffix has a ``position`` (its text's base plus its offset) and a ``seed`` hash.
        ``step`` is the distance to the last anchor within the seed, and the suffix's windows extend
        ``behind`` bytes before it and ``ahead`` bytes after it.

        Repetitive text would produce many identical suffixes, so suffixes with the same context are
        deduplicated within each text, keeping the first. The spans covered by their windows are
        emitted as rows with a null seed and the span length in ``shape``.
        """
        data, offsets = from_binary(batch["text"])
        kmers = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        anchors, starts, last_starts = self._anchors(kmers)
        text_idx = np.searchsorted(offsets, anchors, "right") - 1
        starts = np.maximum(starts, offsets[text_idx])
        ends = np.minimum(last_starts + self.window, offsets[text_idx + 1])
        is_valid = ends - starts >= self.window
        anchors = anchors[is_valid]
        text_idx = text_idx[is_valid]
        starts = starts[is_valid]
        ends = ends[is_valid]
        text_bounds = offsets[text_idx], offsets[text_idx + 1]

        seeds = _hash_strings(kmers, anchors, self.seed_bytes)
        seed_ends = np.minimum(anchors + self.seed_bytes, offsets[text_idx + 1] - 1)
        steps = anchors[np.searchsorted(anchors, seed_ends, "right") - 1] - anchors
        is_repeated, is_redundant = self._self_repeats(
            kmers, anchors, seeds, *text_bounds
        )

        distances = steps, anchors - starts, ends - anchors
        shapes = sum(
            values << (i * self.shape_bits) for i, values in enumerate(distances)
        )
        base_shift = batch["base"].to_numpy()[text_idx] - offsets[text_idx]
        sampled = {
            "position": anchors + base_shift,
            "seed": seeds.view(np.int64),
            "shape": shapes,
        }
        continues_run = (
            is_repeated[1:] & is_repeated[:-1] & (text_idx[1:] == text_idx[:-1])
        )
        is_run_start = is_repeated & np.append(True, ~continues_run)
        is_run_end = is_repeated & np.append(~continues_run, True)
        spans = _select_rows(sampled, is_run_start) | {
            "position": (starts + base_shift)[is_run_start],
            "shape": ends[is_run_end] - starts[is_run_start],
        }
        result = concat_columns([spans, _select_rows(sampled, ~is_redundant)])
        is_span = np.arange(len(result["seed"])) < is_run_start.sum()
        return result | {"seed": pa.array(result["seed"], mask=is_span)}

    def repeated_windows(self, suffixes: pa.Table) -> Columns:
        """Return, per suffix, the span of the windows it shares with another suffix in the table.

        Each suffix has a ``snippet`` containing its windows. The bytes before and after the anchors
        are sorted to rank both parts of every window; windows with equal rank pairs are identical.
        """
        data, offsets = from_binary(suffixes["snippet"].combine_chunks())
        behind = suffixes["behind"].to_numpy()
        ahead = suffixes["ahead"].to_numpy()
        padded = np.pad(data, self.window)
        anchors = offsets[:-1] + self.window + behind
        before = sliding_window_view(padded, self.choices)[anchors - self.choices, ::-1]
        after = sliding_window_view(padded, self.window)[anchors]

        lookback = np.arange(self.choices)[:, None]
        n_suffixes = len(anchors)
        rank_pairs = _prefix_ranks(before, lookback) * n_suffixes + _prefix_ranks(
            after, self.window - lookback
        )
        in_snippet = (lookback <= behind) & (self.window - lookback <= ahead)
        is_repeated = np.zeros_like(in_snippet)
        is_repeated[in_snippet] = _flag_duplicates(
            (rank_pairs * self.choices + lookback)[in_snippet]
        )[0]

        min_lookback = is_repeated.argmax(axis=0)
        max_lookback = self.choices - 1 - is_repeated[::-1].argmax(axis=0)
        spans = {
            "position": suffixes["position"].to_numpy() - max_lookback,
            "length": max_lookback - min_lookback + self.window,
        }
        return _select_rows(spans, is_repeated.any(axis=0))

    def _anchors(self, kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all anchors, with the starts of the first and last window that select each one."""
        n_windows = len(kmers) - self.choices + 1
        anchors, first_starts, prev_anchor = [], [], -1
        for chunk_start in range(0, n_windows, _CHUNK_SIZE):
            chunk = kmers[chunk_start : chunk_start + _CHUNK_SIZE + self.choices - 1]
            min_keys = splitmix64(chunk + 1) & ~_POSITION_MASK | np.arange(
                len(chunk), dtype=np.uint64
            )
            width = 1
            while shift := min(width, self.choices - width):
                min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
                width = width + shift
            window_anchors = (min_keys & _POSITION_MASK).view(np.int64) + chunk_start
            change_points = np.flatnonzero(np.diff(window_anchors, prepend=prev_anchor))
            anchors.append(window_anchors[change_points])
            first_starts.append(change_points + chunk_start)
            prev_anchor = window_anchors[-1]
        first_starts = np.concatenate(first_starts)
        return (
            np.concatenate(anchors),
            first_starts,
            np.append(first_starts[1:], n_windows) - 1,
        )

    def _self_repeats(self, kmers, anchors, seeds, text_starts, text_ends):
        """Return masks of anchors whose context repeats in their text, and occurs earlier in it."""
        text_key = text_starts.astype(np.uint64)
        in_bounds = (anchors - self.choices >= text_starts) & (
            anchors + self.window <= text_ends
        )
        candidates = np.flatnonzero(in_bounds & _flag_duplicates(seeds + text_key)[0])
        context_hashes = _hash_strings(
            kmers, anchors[candidates] - self.choices, self.choices + self.window
        )
        is_repeated, is_redundant = np.zeros((2, len(anchors)), bool)
        is_repeated[candidates], is_redundant[candidates] = _flag_duplicates(
            context_hashes + text_key[candidates]
        )
        return is_repeated, is_redundant


def _hash_strings(kmers: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = splitmix64(hashes + kmers[starts + offset])
    return hashes


def _prefix_ranks(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the dense rank of each byte string's prefix, for each of the given lengths."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"V{strings.shape[1]}")[:, 0])
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
    )
    ranks = np.zeros((len(lengths), len(strings)), np.int64)
    ranks[:, order[1:]] = np.cumsum(lcp_lengths < lengths, axis=1)
    return ranks


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but the first occurrence."""
    _, first_indices, inverse, counts = np.unique_all(keys)
    return counts[inverse] > 1, first_indices[inverse] != np.arange(len(keys))


def _select_rows(columns: Columns, mask: np.ndarray) -> Columns:
    return {name: values[mask] for name, values in columns.items()}
