import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from demandlake.llm import queries, token_store
from demandlake.llm.formats.rans import BLOCK_TOKENS
from demandlake.llm.formats.shard import ShardReader, encode_shard
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    pack_token_ids,
    read_sample_rows,
    table,
    token_ids,
    with_conflicting_columns,
)


def make_shard(ids):
    return encode_shard(pa.array([1]), [len(ids)], ids)


def make_skewed_ids(count):
    return (np.random.default_rng(count).zipf(1.3, count) % 3000).astype("<u4")


def test_query_matches_sequential_tokenization(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_sample_rows(sample_dir)):
        ids = token_ids(text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_edge_case_documents_round_trip_across_shards(spark, tmp_path):
    rows = make_edge_case_documents()
    store_dir = str(tmp_path / "a store 100%")
    docs = with_conflicting_columns(table(spark, rows))
    token_store.write_tokens(docs, store_dir, end_id=1, shard_tokens=100)
    assert len(list(Path(store_dir).glob("shards/*.rans"))) > 3
    Path(store_dir, "shards", "000000-00000-lost-attempt.rans").write_bytes(
        make_shard(make_skewed_ids(9))
    )

    stored = token_store.read_tokens(spark, store_dir).orderBy("start").collect()
    expected = [(row[0], pack_token_ids(token_ids(row[1], 1))) for row in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]
    assert [row.doc_id for row in stored[2:]] == sorted(
        row[0] for row in rows if row[0]
    )


def test_empty_input_writes_empty_store(spark, folder):
    token_store.write_tokens(table(spark, []), folder, end_id=1)
    assert token_store.read_tokens(spark, folder).collect() == []


@pytest.mark.parametrize(
    "blocks, rest", [(0, 1), (0, 31), (0, 33), (1, 0), (1, 1), (129, -5)]
)
def test_codec_round_trips(blocks, rest):
    count = blocks * BLOCK_TOKENS + rest
    constant_ids = np.full(count, 7, "<u4")
    uniform_ids = np.arange(count, dtype="<u4") % 99_991
    for ids in (make_skewed_ids(count), constant_ids, uniform_ids):
        assert np.array_equal(
            ShardReader(pa.BufferReader(make_shard(ids))).read(0, count), ids
        )


def test_shard_size_is_close_to_entropy_bound():
    ids = make_skewed_ids(2_000_000)
    counts = np.unique_counts(ids).counts
    assert (
        len(make_shard(ids)) < 1.04 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corruption_is_detected_and_other_blocks_stay_readable():
    ids = make_skewed_ids(3 * BLOCK_TOKENS)
    content = bytearray(make_shard(ids))
    content[-1000] ^= 1
    reader = ShardReader(pa.BufferReader(content))
    assert np.array_equal(reader.read(40_000, 50_000), ids[40_000:50_000])
    with pytest.raises(ValueError, match="block"):
        reader.read(0, len(ids))
    content[40] ^= 1
    with pytest.raises(ValueError, match="head"):
        ShardReader(pa.BufferReader(content))
