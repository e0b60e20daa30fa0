"""Vectorized word shingling and one-permutation MinHash signatures for batches of texts."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from demandlake.llm.support.arrays import splitmix64
from demandlake.llm.support.words import split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_COLUMN_CHUNK_SIZE = 4096


def compute_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams.

    ASCII letters are lowercased first. A text with fewer than ``ngram_size`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded_vocab = map(str.encode, words.vocabulary)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded_vocab), np.uint64)[
        words.codes
    ]
    ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
    return [
        (
            _deduplicate_sorted(ngram_hashes[start : stop - ngram_size + 1])
            if stop - start >= ngram_size
            else _hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], n_bins: int
) -> np.ndarray:
    """Return a MinHash signature of ``n_bins`` values for each shingle set.

    The fraction of bins in which two signatures match estimates the sets' Jaccard similarity.

    Uses one-permutation hashing: the shingle hash range is split into bins, and each bin keeps its
    minimum (Li, Owen and Zhang, 2012). Empty bins are densified by copying the first non-empty bin
    in a per-bin probe sequence that is the same for all sets (Shrivastava, 2017).
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    min_hashes = np.full((len(shingle_sets), n_bins), _EMPTY_BIN)
    flat_indices = np.repeat(
        np.arange(len(shingle_sets)) * n_bins, sizes
    ) + _assign_bins(hashes, n_bins)
    np.minimum.at(min_hashes.reshape(-1), flat_indices, hashes)

    signatures = min_hashes.copy()
    rows, bins = np.nonzero((min_hashes == _EMPTY_BIN) & (sizes > 0)[:, None])
    for attempt in count(1):
        if not len(rows):
            return signatures
        probe_bins = _assign_bins(
            splitmix64(np.arange(n_bins, dtype=np.uint64) + (attempt << 32)), n_bins
        )
        signatures[rows, bins] = probed = min_hashes[rows, probe_bins[bins]]
        rows = rows[probed == _EMPTY_BIN]
        bins = bins[probed == _EMPTY_BIN]


def compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the exact intersection size of every (left, right) pair by matrix multiplication."""
    common = np.intersect1d(
        _deduplicate_sorted(np.concatenate(left)),
        _deduplicate_sorted(np.concatenate(right)),
        assume_unique=True,
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMN_CHUNK_SIZE):
        columns = common[start : start + _COLUMN_CHUNK_SIZE]
        sizes += (
            _build_membership_matrix(left, columns)
            @ _build_membership_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _build_membership_matrix(
    shingle_sets: list[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(shingle_sets), len(columns)), np.float32)
    for row, shingles in zip(matrix, shingle_sets):
        start = shingles.searchsorted(columns[0])
        stop = shingles.searchsorted(columns[-1], "right")
        indices = columns.searchsorted(shingles[start:stop])
        row[indices[columns[indices] == shingles[start:stop]]] = 1
    return matrix


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for i in range(ngram_size):
        ngram_hashes = splitmix64(ngram_hashes + word_hashes[i : i + len(ngram_hashes)])
    return ngram_hashes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * n_bins >> 32).astype(np.intp)
