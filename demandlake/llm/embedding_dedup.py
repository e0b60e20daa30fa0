"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table projects
vectors onto a few Gaussian directions and quantizes the results, so similar vectors tend to share a
bucket. The number of tables is derived from the target false negative rate. Candidate pairs within
a bucket are verified with exact cosine similarity.

Identical vectors are deduplicated first, and large buckets are split into tiles. A pair is counted
only in the first table where it collides, so tiles return per-vector counts instead of pairs. Each
vector is shuffled to all of its tiles, so tiles are processed in passes to bound peak disk usage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from demandlake.llm.support.arrays import to_list_array
from demandlake.llm.support.components import connected_components, label_components
from demandlake.llm.support.joins import join_lookup, skew_join
from demandlake.llm.support.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    short_lived_shuffles,
)
from demandlake.llm.support.tiles import TILE_KEYS, replicate_to_tiles, get_tile_indices
from demandlake.sources.scratch import materialize, releases_working_tables

BLOCK_VECTORS = 512
# Each pass shuffles up to about twice the distinct vector count, or this many vectors if larger.
PASS_VECTORS = 2_000_000
_HASH_TABLES_PER_PASS = 8


@dataclass(frozen=True)
class PStableLSH:
    """LSH parameters for linking vectors with a cosine similarity of at least ``min_cosine``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold. Each table uses
    ``projections`` directions, quantized into cells ``cell_radii`` times as wide as the distance
    threshold. More projections reduce false positive collisions but require more tables.
    """

    min_cosine: float = 0.98
    projections: int = 12
    cell_radii: float = 6.0
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")

    @property
    def tables(self) -> int:
        width = self.cell_radii
        p_crossing = math.sqrt(2 / math.pi) / width * (1 - math.exp(-width * width / 2))
        p_collision = math.erf(width / math.sqrt(2)) - p_crossing
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(p_collision**self.projections))
        )

    def codes(self, units: np.ndarray) -> np.ndarray:
        """Return one hash code per table for each unit vector."""
        directions, offsets, multipliers = _generate_projections(self, units.shape[1])
        cells = np.floor(units @ directions + offsets).astype(np.int64)
        return cells.reshape(len(units), -1, self.projections) @ multipliers


@releases_working_tables
def near_duplicate_vectors(
    vectors: DataFrame, hashing: PStableLSH = PStableLSH()
) -> DataFrame:
    """Link (vec_id, embedding, label) rows that share a label and meet the cosine threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Vectors of different lengths are never linked. Duplicate rows are
    linked to each other. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    digest_parts = (
        xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab"
    )
    keyed_df = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        xxhash64("label", array_size("embedding")).alias("space"),
        struct(*digest_parts).alias("digest"),
        coalesce(is_valid, lit(False)).alias("usable"),
    )
    nodes = materialize(
        keyed_df.where("usable")
        .groupBy("digest", "space")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "vectors",
    )
    with short_lived_shuffles(vectors.sparkSession):
        links_df = _find_similarity_links(nodes, hashing)
    summary_df = materialize(_summarize_links(nodes, links_df), "verdicts")
    valid_df = skew_join(keyed_df.where("usable"), summary_df, ["digest"], "copies")
    invalid_df = keyed_df.where("NOT usable").select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    return (
        valid_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _find_similarity_links(nodes: DataFrame, hashing: PStableLSH) -> DataFrame:
    """Return the tile-local ``n_links`` and component ``root`` per tile and linked ``node``."""
    codes_df = map_partitions(
        nodes.select("node", "space", "embedding"),
        partial(_hash_vectors, hashing),
        "node BIGINT, space BIGINT, codes ARRAY<BIGINT>",
    )
    members_df = (
        materialize(codes_df, "codes")
        .select("node", "space", posexplode("codes").alias("table", "code"))
        .select("node", "table", xxhash64("space", "table", "code").alias("bucket"))
    )
    buckets_df = materialize(_deduplicate_buckets(members_df), "buckets")
    candidates_df = materialize(
        join_lookup(members_df, buckets_df, ["bucket"], "count"), "memberships"
    )
    return _compare_within_buckets(candidates_df, nodes, hashing)


def _compare_within_buckets(
    members_df: DataFrame, nodes: DataFrame, hashing: PStableLSH
) -> DataFrame:
    """Split buckets into tiles and compare each tile's vectors in exactly one pass."""
    n_blocks = ceil(col("count") / BLOCK_VECTORS)
    n_shuffled = members_df.agg(F.sum(n_blocks)).first()[0] or 0
    n_passes = 1 + n_shuffled // max(2 * nodes.count(), PASS_VECTORS)
    tiles_df = replicate_to_tiles(
        members_df, pmod(xxhash64("node"), n_blocks), n_blocks
    )
    keys = ["bucket", "space", "table", *TILE_KEYS]
    schema = "node BIGINT, root BIGINT, n_links BIGINT"

    def run_pass(pass_idx: int) -> DataFrame:
        pass_df = tiles_df.where(
            pmod(xxhash64("bucket", *TILE_KEYS), n_passes) == pass_idx
        )
        joined_df = pass_df.join(nodes, "node").select(
            *keys, "block", "node", "copies", "embedding"
        )
        return materialize(
            map_groups(joined_df, keys, partial(_compare_tile, hashing), schema),
            "links",
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _deduplicate_buckets(members_df: DataFrame) -> DataFrame:
    """Return buckets with multiple members, keeping the earliest table's for each member set."""
    return (
        members_df.groupBy("bucket", "table")
        .agg(count("*").alias("count"), bit_xor(xxhash64("node")).alias("membership"))
        .where("count > 1")
        .groupBy("count", "membership")
        .agg(min_by("bucket", "table").alias("bucket"))
        .drop("membership")
    )


def _summarize_links(nodes: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the per-copy link count and the component id for each distinct vector."""
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots_df = connected_components(links_df.select("node", "root").distinct())
    members_df = materialize(
        nodes.drop("embedding")
        .join(degrees_df.join(roots_df, "node", "left"), "node", "left")
        .withColumn("root", coalesce("root", "node")),
        "members",
    )
    components_df = (
        members_df.where("n_links > 0")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("size"))
    )
    return join_lookup(
        members_df, materialize(components_df, "groups"), ["root"], "size", "left"
    ).select(
        "digest",
        "copies",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )


def _hash_vectors(hashing: PStableLSH, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length = pa.table(batch.filter(lengths == length))
            for chunk in same_length.to_batches(BLOCK_VECTORS):
                codes = hashing.codes(_normalize_vectors(chunk["embedding"]))
                yield {
                    "node": chunk["node"],
                    "space": chunk["space"],
                    "codes": to_list_array(codes),
                }


def _compare_tile(hashing: PStableLSH, tile: pa.Table) -> Columns:
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    low_idx, high_idx = get_tile_indices(tile)
    is_similar = unit_vectors[low_idx] @ unit_vectors[high_idx].T >= hashing.min_cosine
    i, j = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(low_idx, high_idx) else is_similar
    )
    left, right = low_idx[i], high_idx[j]
    if not len(left):
        return dict.fromkeys(("node", "root", "n_links"), np.zeros(0, np.int64))

    earlier_codes = hashing.codes(unit_vectors)[:, : tile["table"][0].as_py()]
    while len(left) and earlier_codes.size:
        codes, earlier_codes = np.hsplit(earlier_codes, [_HASH_TABLES_PER_PASS])
        is_new_pair = (codes[left] != codes[right]).all(axis=1)
        left = left[is_new_pair]
        right = right[is_new_pair]

    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, node_idx[src], tile["copies"].to_numpy()[dst])
    roots = nodes[label_components(len(nodes), node_idx[left], node_idx[right])]
    has_links = n_links > 0
    return {
        "node": nodes[has_links],
        "root": roots[has_links],
        "n_links": n_links[has_links],
    }


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize in double precision, scaling by the largest element first to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _generate_projections(
    hashing: PStableLSH, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Return random directions scaled by cell width, cell offsets and hash multipliers."""
    rng = np.random.default_rng(hashing.seed)
    n_projections = hashing.tables * hashing.projections
    width = hashing.cell_radii * math.sqrt(2 - 2 * hashing.min_cosine)
    multipliers = rng.integers(1 << 62, size=hashing.projections) * 2 + 1
    return (
        rng.standard_normal((dimensions, n_projections)) / width,
        rng.random(n_projections),
        multipliers,
    )
