"""Split the pairwise comparisons of a large group into tiles that each fit in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

TILE_KEYS = ("low_block", "high_block")


def replicate_to_tiles(
    df: DataFrame, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its block with the first ``num_partner_blocks``."""
    partner = explode(sequence(lit(0).cast("long"), num_partner_blocks - 1))
    replicated_df = df.select("*", block.alias("block"), partner.alias("partner"))
    return replicated_df.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def get_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a diagonal tile."""
    block_ids = tile["block"].to_numpy()
    low, high = (np.flatnonzero(block_ids == tile[key][0].as_py()) for key in TILE_KEYS)
    return low, high
