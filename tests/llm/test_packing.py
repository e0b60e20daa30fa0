import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import queries
from demandlake.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    make_doc,
    make_edge_case_documents,
    pack_token_ids,
    make_prose,
    read_sample_rows,
    table,
    token_ids,
    with_conflicting_columns,
)


def simulate_deficit_round_robin(totals, weights, length):
    """Return the queue index of each token emitted by sequential deficit round-robin."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    emitted = []
    while active_queues := [queue for queue, tokens in enumerate(remaining) if tokens]:
        for queue in active_queues:
            share = weights[queue] / sum(weights[other] for other in active_queues)
            deficits[queue] += math.ceil(share * length * CREDIT_PER_TOKEN)
            tokens = min(deficits[queue] // CREDIT_PER_TOKEN, remaining[queue])
            deficits[queue] -= tokens * CREDIT_PER_TOKEN
            remaining[queue] -= tokens
            emitted += [queue] * tokens
    return emitted


def assert_contiguous(pieces, length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(1, 500)), min_size=1, max_size=6
    ).filter(lambda queues: any(total for total, _ in queues)),
    st.integers(1, 40),
)
def test_token_positions_match_sequential_scheduler(queues, length):
    totals, weights = zip(*queues)
    emitted = simulate_deficit_round_robin(totals, weights, length)
    queue_offsets = [emitted[:i].count(queue) for i, queue in enumerate(emitted)]
    schedule = DeficitRoundRobin(np.array(totals), np.array(weights, float), length)
    positions, run_lengths = schedule.locate(np.array(emitted), np.array(queue_offsets))
    assert positions.tolist() == list(range(len(emitted)))
    assert all(
        n > 0 and emitted[i : i + n] == [emitted[i]] * n
        for i, n in enumerate(run_lengths.tolist())
    )


def test_query_packs_each_token_once_and_preserves_source_mixture(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_contiguous(pieces, 4096)
    ids_by_doc = {row[0]: token_ids(row[1], 2) for row in read_sample_rows(sample_dir)}
    doc_counts = Counter()
    source_counts = Counter()
    sequence_counts = defaultdict(Counter)
    for piece in sorted(pieces):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.start :][: piece.length])
        )
        doc_counts[piece.doc_id] += piece.length
        source_counts[piece.source] += piece.length
        sequence_counts[piece.sequence_id][piece.source] += piece.length
    assert doc_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for sequence_id in range(len(sequence_counts) - 1):
        for source, tokens in source_counts.items():
            assert abs(
                sequence_counts[sequence_id][source]
                - 4096 * tokens / source_counts.total()
            ) < len(source_counts)


def test_weights_apply_across_partitions_until_queue_is_exhausted(spark):
    rows = [make_doc(n, make_prose(n % 30, n), source="abc"[n % 3]) for n in range(90)]
    pieces = pack_documents(
        table(spark, rows), end_id=2, sequence_length=32, weights={"a": 5, "b": 3}
    ).collect()
    totals = [
        sum(len(token_ids(row[1], 2)) for row in rows[queue::3]) for queue in range(3)
    ]
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    emitted = [
        "abc".index(piece.source) for piece in pieces for _ in range(piece.length)
    ]
    assert emitted == simulate_deficit_round_robin(totals, [5, 3, 1], 32)


def test_preserves_tokens_with_edge_cases_and_more_sources_than_queues(spark):
    rows = make_edge_case_documents() + [
        make_doc(n, make_prose(9, n), source=f"s{n}") for n in range(9)
    ]
    docs = with_conflicting_columns(table(spark, rows))
    pieces = pack_documents(docs, end_id=70_000, max_queues=2).collect()
    assert_contiguous(pieces, 4096)
    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    expected_tokens = (
        (row[0], *token)
        for row in rows
        for token in enumerate(token_ids(row[1], 70_000))
    )
    assert packed_tokens == Counter(expected_tokens)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (0, 2, 1, pack_token_ids([7])),
        (0, 0, 2, pack_token_ids([5, 6])),
        (1, 0, 2, pack_token_ids([8, 9])),
    ]
    pieces = table(
        spark, rows, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    assert collect_sorted_rows(
        assemble_sequences(pieces, sequence_length=6, pad_id=1)
    ) == [
        (0, 3, [0, 2], pack_token_ids([5, 6, 7, 1, 1, 1])),
        (1, 2, [0], pack_token_ids([8, 9])),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(table(spark, []), end_id=2).collect() == []
