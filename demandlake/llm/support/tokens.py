"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from demandlake.llm.support.arrays import from_binary, lengths_to_offsets, to_binary
from demandlake.llm.support.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Together, these limits bound the memory used by each worker's word cache.
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 32

_WORDS_PER_CALL = 250
_PROBE_TEXT = (
    " It's 12\tsmall  WORDS,\r\n\nnaïve (Really) 'tis\x0b- so\x0c! "
    + " ".join(f"End{mark} in{mark}side" for mark in string.punctuation)
)

_PUNCTUATION, _SMALL, _CAPITAL = 1, 2, 3
_BYTE_CLASSES = bytes(
    _PUNCTUATION * (char in string.punctuation)
    + _SMALL * (char in string.ascii_lowercase)
    + _CAPITAL * (char in string.ascii_uppercase)
    for char in map(chr, range(256))
)


def resolve_tokenizer_path(
    path: str | None, default_name: str = DEFAULT_TOKENIZER
) -> str:
    """Return ``path`` or the default file in ``$TOKENIZER_DIR``. It must exist on every executor."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a vocabulary file, or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


class Encoder:
    """Encode text columns to the same ids as ``tokenizers``, without adding special tokens.

    Some tokenizers ignore case and whitespace, and encode each word and its trailing punctuation
    independently. If a probe text confirms this, words are cached and only cache misses are
    tokenized, which is several times faster. Otherwise, each text is tokenized in full.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode() for token in added_tokens]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._known: dict[str, bytes] = {}
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._goes_by_word = probe_ids.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets.

        Null texts are treated as empty.
        """
        if self._goes_by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            text_ids = [
                np.array(self._ids(text or ""), "<u4") for text in texts.to_pylist()
            ]
            ids = np.concatenate(text_ids)
            offsets = lengths_to_offsets([len(row) for row in text_ids])
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(texts)
        content = data.tobytes()
        # Added tokens are matched literally, so skip normalization if the batch contains one.
        if not any(token in content for token in self._added_tokens):
            texts = _normalize_texts(content, offsets)
        words = split_words(texts)
        encoded = self._encode_words(words.vocabulary).take(words.codes)
        ids, word_offsets = from_binary(encoded, "<u4")
        return ids, word_offsets[words.offsets]

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids_per_word = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(ids_per_word) if ids is None]
        cache_misses.sort(key=lambda idx: words[idx].isalpha())
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded = self._encode_new([words[idx] for idx in batch_indices])
            for idx, ids in zip(batch_indices, encoded.to_pylist()):
                ids_per_word[idx] = ids
                if len(words[idx]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[words[idx]] = ids
        if len(self._known) > WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newest entries.
            while len(self._known) > WORD_CACHE_SIZE * 3 // 4:
                self._known.popitem()
        return pa.array(ids_per_word, pa.large_binary())

    def _encode_new(self, words: list[str]) -> pa.Array:
        """Encode uncached words, as one string for speed if all are alphabetic and ids mark word ends."""
        if all(map(str.isalpha, words)):
            encodings = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encodings[0].ids, "<u4")
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return to_binary(ids, np.append(0, word_ends))
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary(np.array(encoding.ids, "<u4"), offsets)


@lru_cache(maxsize=2)
def encoder_for(path: str) -> Encoder:
    """Return the encoder for ``path``, cached per worker process and reused across tasks."""
    return Encoder(path)


def get_token_dtype(path: str, end_id: int) -> str:
    """Return the narrowest NumPy dtype that fits all vocabulary ids and ``end_id``."""
    max_id = max(end_id, *Tokenizer.from_file(path).get_vocab().values())
    return "<u2" if max_id < 1 << 16 else "<u4"


def _normalize_texts(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Lowercase ASCII letters and insert a space between a letter and following punctuation.

    An uppercase letter before a non-ASCII character is left unchanged, because lowercasing it could
    alter their Unicode composition.
    """
    data = np.frombuffer(content, np.uint8).copy()
    classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    data[np.flatnonzero((classes[:-1] == _CAPITAL) & (data[1:] < 128))] += ord(
        "a"
    ) - ord("A")
    split_points = (
        np.flatnonzero((classes[:-1] >= _SMALL) & (classes[1:] == _PUNCTUATION)) + 1
    )
    normalized = np.insert(data, split_points, ord(" "))
    return to_binary(normalized, offsets + np.searchsorted(split_points, offsets)).view(
        pa.string()
    )
