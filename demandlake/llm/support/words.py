"""Split text into words, delimited by the six ASCII whitespace characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandlake.llm.support.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words and dictionary-encode them, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string in the split result.
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return EncodedWords(
        vocabulary, codes, offsets - np.searchsorted(empty_indices, offsets)
    )
