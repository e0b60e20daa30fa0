"""Files that tasks write and read themselves, on any store that Arrow supports."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext


def publish(folder: str, number: int, suffix: str, content: bytes) -> str:
    """Write a task's ``number``-th file into a folder, given as a URI, and return its name.

    A file appears whole or not at all, and its name depends on its content. So a retried or
    speculative task never damages a file that another attempt has reported.
    """
    partition = TaskContext.get().partitionId()
    name = f"{partition:06d}-{number:05d}-{xxhash.xxh3_64_hexdigest(content)}{suffix}"
    store, path = _resolve_filesystem(folder)
    store.create_dir(path)
    unfinished = f"{path}/.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as stream:
        stream.write(content)
    store.move(unfinished, f"{path}/{name}")
    return name


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    store, path = _resolve_filesystem(uri)
    return store.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's form of a Hadoop path, which is not escaped and has its own scheme for S3."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
