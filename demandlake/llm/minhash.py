"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity of shingle sets.

1. One-permutation MinHash signatures are computed map-side, so collapsing exact duplicates into a
   single node shuffles signatures rather than text.
2. Each signature is split into bands. Nodes with an identical band share an LSH bucket.
3. Each bucket yields a star graph of candidate edges from its members (the spokes) to its smallest
   member (the hub). This generates at most ``bands`` edges per node, regardless of bucket size.
4. Candidate edges are verified on the full shingle sets, then merged into connected components.
5. Two spokes can be similar even if neither matches the hub. When a star's spokes span multiple
   components, those outside the largest component are compared with all spokes of that star. Each
   task returns only the edges needed to merge components.

A similar pair is missed only if its texts share no bucket. With 32 bands of 5 values, the false
negative rate is 3 in a million at a similarity of 0.8, and below 1 in 100 million at 0.85.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from demandlake.llm.shingles import (
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from demandlake.llm.support.arrays import hash_groups, to_list_array
from demandlake.llm.support.components import (
    LINK_SCHEMA,
    connected_components,
    build_spanning_stars,
)
from demandlake.llm.support.copies import attach_distinct_texts, text_digest
from demandlake.llm.support.joins import join_lookup, skew_join
from demandlake.llm.support.tasks import Columns, map_groups, map_slices
from demandlake.llm.support.tiles import TILE_KEYS, replicate_to_tiles, get_tile_indices
from demandlake.sources.scratch import materialize, releases_working_tables

# Target number of texts per block. Blocks hold fewer when texts exceed TYPICAL_SHINGLE_COUNT.
BLOCK_TEXTS = 512
TYPICAL_SHINGLE_COUNT = 2_000
# Pruning candidates pays off once a star's load outside its largest component exceeds this.
CROWD = 2_048

_SKETCH_SCHEMA = (
    "doc_id BIGINT, digest BINARY, n_shingles BIGINT, buckets ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``percent`` percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive and percent lie in (0, 100]")

    def reached(self, shared, total):
        """Check whether ``shared / total`` meets the threshold, for scalars, arrays or columns."""
        return 100 * shared >= self.percent * total


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals the row's ``doc_id``. Texts that are null or have no words match nothing. Rows are
    matched by text, so ids need not be unique; ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    digests = docs.select(col("doc_id").cast("long"), text_digest())
    component_id = when(col("n_shingles") > 0, col("first_id")).otherwise(col("doc_id"))
    return skew_join(
        digests, _text_groups(docs, similarity), ["digest"], "copies"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, with all columns unchanged.

    Exactly one row is kept even if that row is itself duplicated. Rows without words belong to no
    group and are always kept.
    """
    wrapped = docs.select(struct("*").alias("row"), text_digest())
    duplicate_texts = _text_groups(docs, similarity).where("copies > 1 OR NOT leads")
    joined = join_lookup(wrapped, duplicate_texts, ["digest"], "copies", "left")
    is_canonical = col("leads") & col("row.doc_id").eqNullSafe(col("first_id"))
    skip_dedup = isnull("copies") | (col("n_shingles") == 0)
    deduplicated = joined.where(is_canonical & ~skip_dedup).dropDuplicates(["digest"])
    return joined.where(skip_dedup).unionByName(deduplicated).select("row.*")


@releases_working_tables
def _text_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text with its group's ``first_id`` and a canonical flag, ``leads``."""
    hashed_docs = docs.select(col("doc_id").cast("long"), text_digest(), "text")
    sketches = materialize(
        map_slices(hashed_docs, partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        "sketches",
    )
    nodes = sketches.drop("buckets")

    star_edges = _star_edges(sketches)
    endpoints = star_edges.select(
        explode(array("node", "hub")).alias("node")
    ).distinct()
    candidates = materialize(nodes.join(endpoints, "node"), "candidates")
    texts = materialize(
        attach_distinct_texts(docs, candidates).select("node", "n_shingles", "text"),
        "texts",
    )
    roots = connected_components(_verify_star_edges(star_edges, texts, similarity))
    roots = connected_components(
        roots.union(_find_spoke_links(star_edges, roots, texts, similarity))
    )

    members = materialize(_with_roots(nodes, roots), "members")
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "digest")
    groups = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    canonical = coalesce("first", sort_key)
    return join_lookup(
        members, materialize(groups.where("n > 1"), "groups"), ["root"], "n", "left"
    ).select(
        "digest",
        "copies",
        "n_shingles",
        canonical.doc_id.alias("first_id"),
        (canonical.digest == col("digest")).alias("leads"),
    )


@releases_working_tables
def _star_edges(sketches: DataFrame) -> DataFrame:
    """Return distinct candidate edges from each ``node`` to the ``hub`` of each of its buckets."""
    members = sketches.where("n_shingles > 0").select(
        "node", explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n")
    )
    edges = skew_join(
        members, materialize(hubs.where("n > 1"), "hubs"), ["bucket"], "n"
    )
    return edges.where("node != hub").select("node", "hub").distinct()


def _verify_star_edges(
    star_edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each spoke with its hub, replicating the hub's text once per block of spokes."""
    spokes = star_edges.join(texts.select("node", _text_weight()), "node")
    star_sizes = materialize(
        spokes.groupBy("hub").agg(F.sum("load").alias("load")), "star-sizes"
    )
    n_blocks = _num_blocks(col("load"))
    spokes = join_lookup(star_edges, star_sizes, ["hub"], "load").select(
        "hub", "node", _assign_block(n_blocks).alias("block")
    )
    hubs = star_sizes.select(
        "hub", "hub", explode(sequence(lit(0).cast("long"), n_blocks - 1))
    )
    members = spokes.union(hubs).join(texts.select("node", "text"), "node")
    return map_groups(
        members, ["hub", "block"], partial(_verify_star, similarity), LINK_SCHEMA
    )


def _find_spoke_links(
    star_edges: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that merge the components of similar spokes within the same star."""
    labelled_nodes = _with_roots(texts.select("node", _text_weight()), roots)
    spokes = _find_unresolved_stars(
        materialize(star_edges.join(labelled_nodes, "node"), "spokes")
    )
    skewed_spokes = spokes.where(col("strays") > CROWD)
    if not skewed_spokes.isEmpty():
        candidates = skewed_spokes.join(
            _filter_candidate_nodes(skewed_spokes, texts, similarity),
            "node",
            "left_semi",
        )
        remaining = spokes.where(col("strays") <= CROWD).unionByName(candidates)
        spokes = _find_unresolved_stars(
            materialize(remaining.select("hub", *labelled_nodes.columns), "spokes")
        )

    # Spokes outside the largest component go in the first (probe) blocks, which are compared with
    # every block. A small star fits in a single tile, so all of its spokes are probes.
    is_small_star = col("star_load") <= BLOCK_TEXTS
    is_probe = is_small_star | (col("root") != col("main_root"))
    n_probe_blocks = _num_blocks(col("strays"))
    n_main_blocks = when(is_small_star, 0).otherwise(
        _num_blocks(col("star_load") - col("strays"))
    )
    tiles = replicate_to_tiles(
        spokes,
        when(is_probe, _assign_block(n_probe_blocks)).otherwise(
            n_probe_blocks + _assign_block(n_main_blocks)
        ),
        when(is_probe, n_probe_blocks + n_main_blocks).otherwise(n_probe_blocks),
    )
    group_keys = ["hub", *TILE_KEYS]
    members = tiles.join(texts, "node").select(*group_keys, "block", "root", "text")
    return map_groups(
        members, group_keys, partial(_compare_tile, similarity), LINK_SCHEMA
    )


def _find_unresolved_stars(spokes: DataFrame) -> DataFrame:
    """Return the spokes of stars that span multiple components.

    Adds each star's total load (``star_load``), its largest component (``main_root``) and the load
    outside that component (``strays``).
    """
    component_loads = spokes.groupBy("hub", "root").agg(F.sum("load").alias("load"))
    star_stats = component_loads.groupBy("hub").agg(
        F.sum("load").alias("star_load"),
        max_by("root", "load").alias("main_root"),
        (F.sum("load") - F.max("load")).alias("strays"),
    )
    return join_lookup(
        spokes,
        materialize(star_stats.where("strays > 0"), "open"),
        ["hub"],
        "star_load",
    )


def _filter_candidate_nodes(
    spokes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the spokes that share enough shingles with other components to possibly match one.

    This prunes, in linear time, large groups of texts that only quote the same passage.
    """
    members = texts.join(spokes.select("node", "root").distinct(), "node")
    schema = "node BIGINT, root BIGINT, n_shingles BIGINT, shingle BIGINT"
    shingles = materialize(
        map_slices(members, partial(_explode_shingles, similarity), schema), "shingles"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("crosses"), count("*").alias("n")
    )
    shared = join_lookup(
        shingles,
        materialize(shingle_stats.where("crosses"), "crossing"),
        ["shingle"],
        "n",
    )
    counts = shared.groupBy("node", "n_shingles").count()
    return counts.where(similarity.reached(col("count"), col("n_shingles")))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _text_weight() -> Column:
    """Return a text's ``load`` for block sizing, in multiples of ``TYPICAL_SHINGLE_COUNT``."""
    return ceil(col("n_shingles") / TYPICAL_SHINGLE_COUNT).alias("load")


def _num_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_TEXTS)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), greatest(n_blocks, lit(1)))


def _compute_sketches(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    signatures = compute_minhash_signatures(
        shingle_sets, similarity.bands * similarity.band_size
    )
    buckets = hash_groups(
        signatures.reshape(len(shingle_sets), similarity.bands, similarity.band_size)
    )
    key_columns = {name: batch[name] for name in ("doc_id", "digest")}
    return key_columns | {
        "n_shingles": list(map(len, shingle_sets)),
        "buckets": to_list_array(buckets),
    }


def _explode_shingles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles = np.concatenate(
        compute_shingle_sets(batch["text"], similarity.shingle_words)
    )
    row_indices = np.repeat(np.arange(len(batch)), batch["n_shingles"].to_numpy())
    node_columns = {
        name: batch[name].take(row_indices) for name in ("node", "root", "n_shingles")
    }
    return node_columns | {"shingle": shingles.view(np.int64)}


def _verify_star(similarity: SimilarityConfig, star: pa.Table) -> Columns:
    nodes = star["node"].to_numpy()
    hubs = star["hub"].to_numpy()
    shingle_sets = compute_shingle_sets(
        star["text"].combine_chunks(), similarity.shingle_words
    )
    hub_shingles = shingle_sets[np.argmax(nodes == hubs)]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = np.array(
        [
            len(np.intersect1d(shingles, hub_shingles, assume_unique=True))
            for shingles in shingle_sets
        ]
    )
    is_match = similarity.reached(overlap, sizes + len(hub_shingles) - overlap)
    return {"node": nodes[is_match], "root": hubs[is_match]}


def _compare_tile(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    roots = tile["root"].to_numpy()
    left, right = get_tile_indices(tile)
    if not len(left) or not len(right):
        return build_spanning_stars(roots[:0], roots[:0])
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = compute_intersection_sizes(
        [shingle_sets[row] for row in left], [shingle_sets[row] for row in right]
    )
    i, j = np.nonzero(
        similarity.reached(overlap, sizes[left, None] + sizes[right] - overlap)
    )
    return build_spanning_stars(roots[left[i]], roots[right[j]])
