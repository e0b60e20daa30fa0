"""Hyperparameters for model training."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression trees with squared-error loss.

    By default each area gets its own model, and all areas are fitted in parallel in one pass over
    the data. With ``pooled``, a single model is fitted on all areas, without an L2 penalty. The
    mode is never chosen automatically based on data size.
    """

    learning_rate: float = 0.06
    trees: int = 260
    depth: int = 5
    min_leaf_rows: int = 24
    l2_penalty: float = 1.0
    bins: int = 255
    seed: int = 42
    pooled: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= 6:
            raise ValueError(f"The depth must be from 1 to 6, not {self.depth}")
        if min(self.trees, self.min_leaf_rows) < 1 or self.bins < 2:
            raise ValueError(
                "There must be at least one tree, one row per leaf and two bins"
            )
        if min(self.learning_rate, self.l2_penalty) <= 0:
            raise ValueError("The learning rate and the L2 penalty must be positive")
