"""Sample a corpus to target mixture weights using hierarchical token budgets.

Documents are grouped into a tree, typically by domain, language and source. The total budget is
allocated top-down: each node splits its budget among its children by weight, capped at the tokens
each subtree can supply. A shortfall is redistributed to siblings first, and to the parent's
siblings only once those are exhausted. Each leaf then fills its budget epoch by epoch, with a
separate seeded shuffle for each epoch.

The tree is a DataFrame with one row per node. Siblings with the same size and weight are aggregated
into tiers before sorting, so a node can have any number of children.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    to_json,
    xxhash64,
)

from demandlake.llm.support.expressions import map_lookup
from demandlake.llm.support.joins import (
    enrich_documents,
    hash_bucket,
    join_lookup,
    row_key,
    with_prefix_sum,
)
from demandlake.llm.support.tasks import Columns, map_slices
from demandlake.llm.support.tokens import encoder_for, resolve_tokenizer_path
from demandlake.sources.scratch import materialize, releases_working_tables


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree, with a node for each value of a column or expression.

    A node's weight relative to its siblings is its entry in ``weights`` (or ``default_weight``)
    multiplied by its token count raised to ``size_power``. A weight of zero excludes the node. Null
    values form a regular node with the default weight.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    size_power: float = 0.0

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative")

    def node(self) -> Column:
        return (col(self.column) if isinstance(self.column, str) else self.column).cast(
            "string"
        )

    def stated_weight(self, node: Column) -> Column:
        return map_lookup(node, self.weights, self.default_weight).cast("double")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Sample a mixture of ``total_tokens``, defaulting to ``corpus_share`` of the corpus's tokens.

    Returns one row per document and zero-based ``epoch`` in which it is sampled, with ``n_tokens``
    including one end token. These two columns replace any of the same name; others are unchanged.
    Documents are never split, so each leaf's sample ends at the document boundary nearest its
    budget. No document is used more than ``max_epochs`` times, even if the budget is not met.

    Null text is treated as empty, and ids may be null or non-unique. Duplicate rows all count
    toward the budget and are selected or skipped together. Empty input produces empty output. The
    result does not depend on partitioning.
    """
    if not levels or max_epochs < 1 or corpus_share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "Mixing needs a level, an epoch and a budget that is not negative"
        )
    path = array(*(level.node() for level in levels))
    join_key = row_key(to_json(path), "text")
    sizes = map_slices(
        docs.select(join_key.alias("key"), path.alias("path"), "text"),
        partial(_count_tokens, tokenizer=resolve_tokenizer_path(tokenizer)),
        "key STRUCT<doc_id: BIGINT, hash: BIGINT>, path ARRAY<STRING>, n_tokens BIGINT",
    )
    last_epochs = _last_epochs(
        sizes, levels, total_tokens, corpus_share, max_epochs, seed
    )
    sampled_docs = enrich_documents(
        docs, join_key, last_epochs.hint("shuffle_hash"), "inner"
    )
    return sampled_docs.withColumn("epoch", explode(sequence(lit(0), "epoch")))


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: float,
    max_epochs: int,
) -> DataFrame:
    """Add a token ``budget`` to each (path, tokens) leaf, dropping those with zero weight."""
    weight_filters = (
        level.stated_weight(col("path")[depth]) > 0
        for depth, level in enumerate(levels)
    )
    included_leaves = leaves.where(reduce(and_, weight_filters))
    budgets = None
    for depth, level in enumerate(levels):
        nodes = included_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(F.sum("tokens").alias("tokens"))
        weight = level.stated_weight(col("path")[depth]) * F.pow(
            "tokens", level.size_power
        )
        nodes = nodes.select(
            "path",
            F.slice("path", 1, depth).alias("parent"),
            weight.alias("weight"),
            (col("tokens") * max_epochs).alias("supply"),
        )
        tiers = nodes.groupBy("parent", "supply", "weight").count()
        if budgets is None:
            tiers = tiers.withColumn("budget", lit(total_tokens))
        else:
            tiers = tiers.join(budgets.withColumnRenamed("path", "parent"), "parent")
        allocation = least(col("supply").cast("double"), col("rate") * col("weight"))
        budgets = nodes.join(_compute_allocation_rates(tiers), "parent").select(
            "path", allocation.alias("budget")
        )
    return included_leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _compute_allocation_rates(tiers: DataFrame) -> DataFrame:
    """Compute each parent's water-filling ``rate``; a child gets ``min(supply, rate * weight)``.

    Siblings are exhausted in order of supply per unit of weight. Assuming that exactly the
    preceding tiers are exhausted gives each tier a lower bound on the rate. One of these bounds is
    exact, so the maximum is the true rate. Children totalling n tokens have fewer than sqrt(2n)
    distinct sizes, which bounds the number of tiers per parent.
    """
    parent_window = Window.partitionBy("parent")
    sort_keys = [col("supply") / col("weight"), col("supply"), col("weight")]
    tier_supply, tier_weight = (
        col(name) * col("count") for name in ("supply", "weight")
    )
    exhausted_supply = (
        F.sum(tier_supply).over(parent_window.orderBy(*sort_keys)) - tier_supply
    )
    remaining_weight = F.sum(tier_weight).over(
        parent_window.orderBy(*(key.desc() for key in sort_keys))
    )
    candidate_rates = tiers.withColumn(
        "rate", (col("budget") - exhausted_supply) / remaining_weight
    )
    return candidate_rates.groupBy("parent").agg(F.max("rate").alias("rate"))


@releases_working_tables
def _last_epochs(
    sizes: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    corpus_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return the ``key``, ``n_tokens`` and last ``epoch`` of each sampled document."""
    doc_sizes = materialize(
        sizes.groupBy("key", "path", "n_tokens").agg(F.sum("n_tokens").alias("cost")),
        "doc-sizes",
    )
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("cost").alias("tokens"), count("*").alias("documents")
        ),
        "leaves",
    )
    if total_tokens is None:
        total_tokens = corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    budgets = allocate_leaf_budgets(
        leaves, levels, total_tokens, max_epochs
    ).selectExpr(
        "path",
        "documents",
        "budget DIV tokens AS whole_epochs",
        "budget % tokens AS rest",
    )
    # Full epochs include every document, so ordering only matters for the final, partial epoch.
    with_sort_key = join_lookup(
        doc_sizes, materialize(budgets, "budgets"), ["path"], "documents"
    ).withColumn("draw", xxhash64(lit(seed), "whole_epochs", "key"))
    ordered = with_prefix_sum(
        with_sort_key,
        "cost",
        ["path"],
        hash_bucket(with_sort_key, "draw"),
        ["draw", "key"],
    )
    in_partial_epoch = 2 * col("before") + col("cost") <= 2 * col("rest")
    last_epoch = (col("whole_epochs") + in_partial_epoch.cast("int") - 1).cast("int")
    return ordered.select("key", "n_tokens", last_epoch.alias("epoch")).where(
        "epoch >= 0"
    )


def _count_tokens(batch: pa.RecordBatch, tokenizer: str) -> Columns:
    _, offsets = encoder_for(tokenizer).encode(batch["text"], end_id=0)
    return {"key": batch["key"], "path": batch["path"], "n_tokens": np.diff(offsets)}
