import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from demandlake.llm import minhash, queries, shingles
from demandlake.llm.minhash import SimilarityConfig
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    compute_component_ids,
    make_doc,
    make_edge_case_documents,
    make_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingle_set(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def is_near_duplicate(left, right):
    is_similar_size = (
        0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
    )
    return is_similar_size and 9 * len(left & right) >= 4 * (len(left) + len(right))


def brute_force_dedup(rows, width):
    ids = [row[0] for row in rows]
    shingle_sets = [make_shingle_set(row[1], width) for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    ]
    assignments = zip(ids, shingle_sets, compute_component_ids(ids, edges))
    return [
        (doc_id, len(shingle_set), group_id, doc_id == group_id)
        for doc_id, shingle_set, group_id in assignments
    ]


def make_borderline_documents():
    """Build a chain of borderline matches, exact-threshold cases and many texts sharing a passage."""
    chain_words = words(400, 1)
    threshold_words = words(104, 2)
    passage = words(80, 3)
    chain = [chain_words[start : start + 104] for start in range(0, 280, 11)]
    shared_passage_texts = [
        passage + words(12 + n % 30, 100 + n // 2) for n in range(60)
    ]
    texts = [
        *chain,
        threshold_words,
        threshold_words[:84],
        threshold_words[21:],
        *shared_passage_texts,
    ]
    return [make_doc(n * 37 % 101, " ".join(text)) for n, text in enumerate(texts)]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_sample_rows(sample_dir), 4)
    assert_same_rows(queries.near_duplicate_texts(spark, sample_dir), expected)
    assert not all(is_kept for *_, is_kept in expected)


def test_finds_all_matches_with_small_blocks_large_buckets_and_hot_keys(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(minhash, "CROWD", 8)
    rows = make_borderline_documents() + make_edge_case_documents()
    groups = minhash.find_near_duplicate_groups(
        with_conflicting_columns(table(spark, rows))
    )
    assert_same_rows(groups, brute_force_dedup(rows, 5))


def test_similar_spokes_are_linked_when_neither_matches_hub(spark):
    texts = [
        make_prose(60, 1),
        make_prose(60, 2),
        make_prose(60, 2) + " more",
        make_prose(60, 3),
    ]
    nodes = [
        (node, len(make_shingle_set(text, 5)), text) for node, text in enumerate(texts)
    ]
    edges = minhash._find_spoke_links(
        table(spark, [(1, 0), (2, 0), (3, 0)], "node BIGINT, hub BIGINT"),
        table(spark, [], "node BIGINT, root BIGINT"),
        table(spark, nodes, "node BIGINT, n_shingles BIGINT, text STRING"),
        SimilarityConfig(),
    )
    assert collect_sorted_rows(edges) == [(2, 1)]


@pytest.mark.parametrize("large", [False, True])
def test_keeps_exactly_one_row_per_group(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    text = make_prose(200, 1)
    singletons = [
        make_doc(5, None),
        make_doc(6, ""),
        make_doc(7, ""),
        make_doc(None, make_prose(9, 2)),
        make_doc(1, make_prose(9, 3)),
    ]
    duplicates = [
        make_doc(None, text),
        make_doc(2, text),
        make_doc(2, text),
        make_doc(3, text + " more"),
        make_doc(4, text),
    ]
    docs = with_conflicting_columns(table(spark, singletons + duplicates))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated,
        with_conflicting_columns(table(spark, [*singletons, make_doc(2, text)])),
    )


def test_drop_near_duplicates_matches_brute_force(spark, as_if_large):
    rows = make_borderline_documents() + [
        make_doc(200 + n, [None, make_prose(30, 1)][n % 2]) for n in range(20)
    ]
    deduplicated = minhash.drop_near_duplicates(table(spark, rows)).select("doc_id")
    assert_same_rows(
        deduplicated,
        [(doc_id,) for doc_id, *_, is_kept in brute_force_dedup(rows, 5) if is_kept],
    )


def test_empty_input_returns_no_groups(spark):
    assert minhash.find_near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    texts = []
    for pair in range(100):
        union = [f"{pair}x{n}" for n in range(size)]
        texts += [" ".join(union), " ".join(union[: size * 4 // 5])]
    signatures = shingles.compute_minhash_signatures(
        shingles.compute_shingle_sets(pa.array(texts), 1), 160
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.02)


def test_intersection_sizes_are_exact():
    tokens = words(9000, 1)
    texts = [
        " ".join(tokens[a:b]) for a, b in [(0, 9000), (10, 6000), (5990, 7000), (0, 1)]
    ]
    shingle_sets = shingles.compute_shingle_sets(pa.array(texts), 3)
    reference_sets = [make_shingle_set(t, 3) for t in texts]
    assert shingles.compute_intersection_sizes(shingle_sets, shingle_sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]
