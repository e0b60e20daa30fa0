"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnull, least

from demandlake.llm.support.joins import join_lookup
from demandlake.llm.support.tasks import Batches, Columns, map_partitions
from demandlake.sources.scratch import materialize

LINK_SCHEMA = "node BIGINT, root BIGINT"
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges as two columns of node ids.

    The root is the component's smallest node and has no row of its own. Each iteration contracts
    the edges in every partition to stars, then redirects each edge to its target's smallest target
    (pointer jumping). This halves path lengths and never adds edges. Edges are partitioned by their
    larger endpoint, so a very large star does not cause skew.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    links = materialize(edges.select(*endpoints).where("node != root"), "edges")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, 1 + links.count() // EDGES_PER_TASK)
    while True:
        stars = map_partitions(
            links.repartition(n_partitions, "node"), _contract_edges, LINK_SCHEMA
        )
        links = materialize(stars, "stars")
        unconverged = materialize(_find_unconverged_nodes(links), "jumps")
        if unconverged.isEmpty():
            return links.distinct()
        links = join_lookup(links, unconverged, ["root"], "degree", "left").select(
            "node", coalesce("target", "root").alias("root")
        )


def build_spanning_stars(left: np.ndarray, right: np.ndarray) -> Columns:
    """Link each non-root node of an in-memory edge list to the smallest node in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    root = label_components(
        len(nodes), endpoint_indices[: len(left)], endpoint_indices[len(left) :]
    )
    is_non_root = root != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes ``0..n_nodes - 1`` with the smallest node in their component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        yield build_spanning_stars(links["node"].to_numpy(), links["root"].to_numpy())


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that link to multiple roots, or have both incoming and outgoing links."""
    outgoing = links.select(col("node").alias("root"), col("root").alias("to"))
    return (
        outgoing.unionByName(links.select("root"), allowMissingColumns=True)
        .groupBy("root")
        .agg(
            F.min("to").alias("target"),
            F.max("to").alias("last_target"),
            count_if(isnull("to")).alias("degree"),
        )
        .where("target < last_target OR (degree > 0 AND target IS NOT NULL)")
        .drop("last_target")
    )
