"""Read and write a tokenized corpus as entropy-coded binary shards.

A store is a folder containing ``shards/*.rans`` (see ``formats.shard``) and a Parquet ``manifest``.
Reading the shards in filename order yields documents in ascending id order. Each shard has its own
frequency table, computed from all its token ids, so texts are shuffled and tokenized only once.
Readers use the manifest, which Spark commits, so orphan files from failed attempts are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from demandlake.llm.formats.shard import ShardReader, encode_shard
from demandlake.llm.support import files
from demandlake.llm.support.arrays import to_binary
from demandlake.llm.support.joins import with_prefix_sum
from demandlake.llm.support.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    get_shuffle_partitions,
    slice_batches,
)
from demandlake.llm.support.tokens import encoder_for, resolve_tokenizer_path
from demandlake.sources import paths

MANIFEST_SCHEMA = (
    "shard STRING, task INT, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each text, append ``end_id``, and write a store. ``folder`` must not contain one.

    Shards roll over at a document boundary soon after ``shard_tokens`` tokens. Every row is
    written: null ids sort first, ties are broken by text hash, and a null or empty text produces
    only ``end_id``. Other columns are ignored. Empty input produces a store with no shards.
    """
    folder = paths.absolute(docs.sparkSession, folder)
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards,
        folder=f"{folder}/shards",
        tokenizer=resolve_tokenizer_path(tokenizer),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    map_partitions(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's sizes and its global token offset in the ``before`` column."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return with_prefix_sum(manifest_df, "n_tokens", [], col("task"), ["shard"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a store, verifying every block's checksum.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    return map_partitions(
        read_manifest(spark, folder).repartition(get_shuffle_partitions(spark)),
        partial(_read_shards, folder=paths.absolute(spark, folder)),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _write_shards(
    batches: Batches, folder: str, tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[Columns]:
    slices = slice_batches(batches, "text", min(SLICE_BYTES, shard_tokens))
    for shard_index in count():
        doc_ids = []
        lengths = []
        token_buffer = bytearray()
        for batch in slices:
            token_ids, offsets = encoder_for(tokenizer).encode(batch["text"], end_id)
            doc_ids += batch["doc_id"].to_pylist()
            lengths += np.diff(offsets).tolist()
            token_buffer += token_ids.data
            if len(token_buffer) >= 4 * shard_tokens:
                break
        if not doc_ids:
            return
        content = encode_shard(
            pa.array(doc_ids, pa.int64()), lengths, np.frombuffer(token_buffer, "<u4")
        )
        yield {
            "shard": [files.publish(folder, shard_index, ".rans", content)],
            "task": [TaskContext.get().partitionId()],
            "n_documents": [len(doc_ids)],
            "n_tokens": [sum(lengths)],
            "n_bytes": [len(content)],
        }


def _read_shards(batches: Batches, folder: str) -> Iterator[Columns]:
    for batch in batches:
        for entry in batch.to_pylist():
            with files.open_file(f"{folder}/shards/{entry['shard']}") as file:
                shard = ShardReader(file)
                yield {
                    "doc_id": shard.doc_ids,
                    "start": entry["before"] + shard.doc_offsets[:-1],
                    "n_tokens": np.diff(shard.doc_offsets),
                    "ids": to_binary(shard.read(0, shard.n_tokens), shard.doc_offsets),
                }
