"""Self-contained shard format for rANS-encoded token ids. All numbers are little-endian.

    header       magic bytes, then the token, document and frequency table entry counts
    table        (id, frequency) for each token id in the shard; shared by all blocks
    checkpoints  per block: word count, CRC-32 of the token ids, rANS state of each lane
    documents    per document: document id, null flag for that id, token count
    checksum     CRC-32 of all the metadata sections above
    words        the concatenated encoded streams of all blocks

Each block can be decoded independently using its checkpoint and the frequency table.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from demandlake.llm.formats.rans import (
    BLOCK_TOKENS,
    LANES,
    FrequencyTable,
    decode_blocks,
    encode_blocks,
)
from demandlake.llm.support.arrays import lengths_to_offsets

_MAGIC = b"RANSIDS1"
_HEADER = struct.Struct("<8sQQQ")
_CHECKSUM = struct.Struct("<I")
_FREQUENCY_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("n_words", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])

# Large enough to benefit from NumPy vectorization, small enough to bound memory usage.
_BLOCKS_PER_BATCH = 128


def encode_shard(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize documents to a shard, given their lengths and concatenated ``token_ids``."""
    batches = _split_chunks(token_ids, _BLOCKS_PER_BATCH * BLOCK_TOKENS)
    vocabulary_size = int(token_ids.max()) + 1
    counts = sum(np.bincount(batch, minlength=vocabulary_size) for batch in batches)
    table = FrequencyTable.from_counts(counts)
    states, n_words, words = map(
        np.concatenate, zip(*(encode_blocks(batch, table) for batch in batches))
    )
    used_ids = np.flatnonzero(counts)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    metadata = b"".join(
        [
            _HEADER.pack(_MAGIC, len(token_ids), len(lengths), len(used_ids)),
            _serialize_section(_FREQUENCY_DTYPE, used_ids, table.frequencies[used_ids]),
            _serialize_section(
                _CHECKPOINT_DTYPE, n_words, _block_checksums(token_ids), states
            ),
            _serialize_section(
                _DOCUMENT_DTYPE, doc_ids.fill_null(0).to_numpy(), null_mask, lengths
            ),
        ]
    )
    return b"".join([metadata, _CHECKSUM.pack(zlib.crc32(metadata)), words])


class ShardReader:
    """Reads arbitrary token ranges from a shard. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("Not a token shard")
        _, self.n_tokens, n_documents, n_entries = _HEADER.unpack(header)
        n_blocks = -(-self.n_tokens // BLOCK_TOKENS)
        checkpoints_offset = _HEADER.size + n_entries * _FREQUENCY_DTYPE.itemsize
        documents_offset = checkpoints_offset + n_blocks * _CHECKPOINT_DTYPE.itemsize
        checksum_offset = documents_offset + n_documents * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(min(checksum_offset + _CHECKSUM.size, file.size()), 0)
        if metadata[checksum_offset:] != _CHECKSUM.pack(
            zlib.crc32(metadata[:checksum_offset])
        ):
            raise ValueError("The shard's head is damaged")

        entries = np.frombuffer(metadata, _FREQUENCY_DTYPE, n_entries, _HEADER.size)
        documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, n_documents, documents_offset
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["no_id"].copy()
        )
        self.doc_offsets = lengths_to_offsets(documents["n_tokens"])
        self._file = file
        self._table = FrequencyTable(np.bincount(entries["id"], entries["frequency"]))
        self._checkpoints = np.frombuffer(
            metadata, _CHECKPOINT_DTYPE, n_blocks, checkpoints_offset
        )
        self._block_at = (
            len(metadata) + 4 * lengths_to_offsets(self._checkpoints["n_words"])
        ).tolist()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"{start}:{stop} is no range within {self.n_tokens} ids")
        blocks = range(start // BLOCK_TOKENS, -(-stop // BLOCK_TOKENS))
        token_ids = np.concatenate(
            [self._decode(batch) for batch in _split_chunks(blocks, _BLOCKS_PER_BATCH)]
        )
        return token_ids[start % BLOCK_TOKENS :][: stop - start]

    def _decode(self, blocks: range) -> np.ndarray:
        checkpoints = self._checkpoints[blocks.start : blocks.stop]
        start = self._block_at[blocks.start]
        end = self._block_at[blocks.stop]
        words = np.frombuffer(self._file.read_at(end - start, start), "<u4")
        n_tokens = (
            min(blocks.stop * BLOCK_TOKENS, self.n_tokens) - blocks.start * BLOCK_TOKENS
        )
        token_ids = decode_blocks(
            checkpoints["states"], checkpoints["n_words"], words, n_tokens, self._table
        )
        if _block_checksums(token_ids) != checkpoints["crc32"].tolist():
            raise ValueError(
                f"A block from {blocks.start} to {blocks.stop - 1} is damaged"
            )
        return token_ids


def _split_chunks(values, size: int) -> list:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _block_checksums(token_ids: np.ndarray) -> list[int]:
    return [zlib.crc32(block) for block in _split_chunks(token_ids, BLOCK_TOKENS)]


def _serialize_section(dtype: np.dtype, *fields) -> bytes:
    rows = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        rows[name] = values
    return rows.tobytes()
