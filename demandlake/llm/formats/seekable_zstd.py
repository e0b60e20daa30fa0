"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table also allows random access to
individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Struct layouts and magic numbers from the seekable format specification.
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, frame_bytes: int, level: int):
        self.compressed_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._open = bytearray()
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._frames), len(self._open)
        self._open += record
        if len(self._open) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        """Flush buffered records and return the complete file, including the seek table."""
        if self._open:
            self._close_frame()
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        header = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table))
        return b"".join([*self._frames, header, seek_table])

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open)
        self._frames.append(frame)
        self._entries.append(
            _SEEK_TABLE_ENTRY.pack(len(frame), len(self._open), _checksum(self._open))
        )
        self.compressed_bytes += len(frame)
        self._open = bytearray()


class BundleReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        if table_end < 0:
            raise ValueError("The bundle has no seek table")
        self.n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, table_end)
        )
        table_bytes = self.n_frames * _SEEK_TABLE_ENTRY.size
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _CHECKSUM_FLAG
            or table_bytes > table_end
        ):
            raise ValueError("The bundle has no seek table")
        self._entries = list(
            _SEEK_TABLE_ENTRY.iter_unpack(
                file.read_at(table_bytes, table_end - table_bytes)
            )
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[index])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged") from error
        if len(content) != decompressed_size or _checksum(content) != checksum:
            raise ValueError(f"Frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
