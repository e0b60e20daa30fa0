import math

import numpy as np

from demandlake.llm import embedding_dedup, queries
from demandlake.llm.embedding_dedup import PStableLSH, near_duplicate_vectors
from tests.helpers import assert_same_rows
from tests.llm.corpus import fetch_sql_rows, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=-1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_reference_sql(spark, sample_dir):
    vectors = queries.read_table(spark, sample_dir, "embeddings")
    expected = fetch_sql_rows("near_duplicate_embeddings", embeddings=vectors)
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)


def test_blockwise_comparison_counts_each_pair_once(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(embedding_dedup, "PASS_VECTORS", 5_000)
    rng, axes = np.random.default_rng(1), np.eye(24)
    cluster = [
        rotate_to_cosine(axes[0], rng.uniform(0.975, 0.999), rng) for _ in range(120)
    ]
    chain = [axes[1]]
    for step in range(40):
        chain.append(
            rotate_to_cosine(chain[-1], 0.9799 if step % 9 == 8 else 0.9801, rng)
        )
    scaled = [(v * rng.uniform(0.1, 9)).tolist() for v in cluster + chain]
    labelled = [(v, 1) for v in scaled + scaled[:5] * 4] + [(v, 2) for v in scaled[:9]]
    vectors = table(
        spark, [(n * 37 % 211, *row) for n, row in enumerate(labelled)], VECTORS_SCHEMA
    )
    expected = fetch_sql_rows("near_duplicate_embeddings", embeddings=vectors)
    assert_same_rows(near_duplicate_vectors(vectors), expected)
    assert len({n_links for _, n_links, *_ in expected}) > 20


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1.0, 0.0], 1)] * 2 + [(None, [3e38, -0.0], 1), (31, [1e-44, 0.0], 1)]
    expected_duplicates = [(30, 3, 30, True)] * 2 + [
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(
        near_duplicate_vectors(vectors), expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []


def test_lsh_collides_at_threshold_and_rarely_for_orthogonal_vectors():
    rng, lsh = np.random.default_rng(2), PStableLSH()
    unit_vectors = rotate_to_cosine(np.tile(np.eye(64)[0], (5000, 1)), 0, rng)

    def collision_rate(cosine):
        matches = lsh.codes(unit_vectors) == lsh.codes(
            rotate_to_cosine(unit_vectors, cosine, rng)
        )
        return matches.any(axis=1).mean()

    assert collision_rate(0.98) == 1
    assert collision_rate(0) < 0.002
