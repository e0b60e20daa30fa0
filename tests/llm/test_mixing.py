from collections import Counter

import pytest

from demandlake.llm import queries
from demandlake.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from demandlake.llm.recipe import LANGUAGE_WEIGHTS
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_doc,
    make_edge_case_documents,
    read_sample_rows,
    table,
    token_ids,
    with_conflicting_columns,
)

TEN_TOKEN_TEXT = "a b c d e f g h i"


@pytest.mark.parametrize(
    "total, expected",
    [
        (40, [15, 5, 15, 5]),
        (200, [20, 80, 75, 25]),
        (400, [20, 100, 210, 70]),
        (9000, [20, 100, 2000, 2000]),
    ],
    ids=["enough", "a sibling makes up", "an ancestor makes up", "all exhausted"],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    sizes = {("de", "a"): 10, ("de", "b"): 50, ("en", "a"): 1000, ("en", None): 1000}
    rows = [
        (list(path), size) for path, size in {**sizes, ("fr", "banned"): 500}.items()
    ]
    leaves = table(spark, rows, "path ARRAY<STRING>, tokens BIGINT")
    levels = [MixtureLevel("lang"), MixtureLevel("source", {"a": 3, "banned": 0})]
    budgets = allocate_leaf_budgets(leaves, levels, total, max_epochs=2).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(sizes, expected)
    )


def test_allocates_budgets_for_high_cardinality_level(spark):
    leaves = spark.range(30_000).selectExpr(
        "array(string(id)) AS path", "bigint(pow(10, id % 3 + 1)) AS tokens"
    )
    budgets = allocate_leaf_budgets(
        leaves, [MixtureLevel("source")], 10_000 * (10 + 100 + 300), max_epochs=1
    )
    budget_counts = collect_sorted_rows(budgets.groupBy("tokens", "budget").count())
    assert budget_counts == [(10, 10, 10_000), (100, 100, 10_000), (1000, 300, 10_000)]


def test_samples_full_epochs_then_seeded_partial_epoch(spark):
    docs = table(
        spark, [make_doc(n, TEN_TOKEN_TEXT, source="ab"[n >= 10]) for n in range(110)]
    )

    def sample_mixture(df, total_tokens, seed=0):
        mixed = mix_sources(
            df, [MixtureLevel("source")], total_tokens=total_tokens, seed=seed
        )
        return set(collect_sorted_rows(mixed, "source", "epoch", "doc_id"))

    smaller = sample_mixture(docs, 500)
    larger = sample_mixture(docs.repartition(5), 560)
    epoch_counts = Counter(row[:2] for row in smaller)
    assert epoch_counts == {("a", 0): 10, ("a", 1): 10, ("a", 2): 5, ("b", 0): 25}
    assert smaller < larger and len(larger) == 56
    assert sample_mixture(docs, 500, seed=1) != smaller


def test_query_meets_token_budget_and_language_weights(spark, sample_dir):
    mixture = queries.source_mixture(spark, sample_dir).collect()
    corpus_tokens = sum(
        len(token_ids(row[1], 2)) for row in read_sample_rows(sample_dir)
    )
    assert all(row.n_tokens == len(token_ids(row.text, 2)) for row in mixture)
    for language, weight in LANGUAGE_WEIGHTS.items():
        sampled_tokens = sum(row.n_tokens for row in mixture if row.lang == language)
        assert sampled_tokens / corpus_tokens == pytest.approx(weight, abs=0.015)


def test_includes_all_edge_case_rows(spark, as_if_large):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(table(spark, rows))
    mixed = mix_sources(
        docs,
        [MixtureLevel("lang"), MixtureLevel("source")],
        corpus_share=9,
        max_epochs=2,
    )
    assert mixed.columns == docs.columns
    expected = [
        (*row, len(token_ids(row[1], 2)), epoch, "extra")
        for row in rows
        for epoch in (0, 1)
    ]
    assert_same_rows(
        mixed.select(*docs.columns[:5], "n_tokens", "epoch", "key"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, []), [MixtureLevel("source")]).collect() == []
