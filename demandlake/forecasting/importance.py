"""Permutation importance: the increase in error when one feature's values are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    get,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from demandlake.forecasting.area_models import AreaModels, spread
from demandlake.forecasting.forecaster import Model
from demandlake.operators.scoring import residual
from demandlake.operators.windows import AREA_HOUR_KEY, top_n_per_area

IMPORTANCE_ROWS = 1200
NUM_SHUFFLES = 4


def permutation_importance(
    model: Model,
    test_df: DataFrame,
    seed: int,
    rows: int = IMPORTANCE_ROWS,
    shuffles: int = NUM_SHUFFLES,
) -> DataFrame:
    """Compute the mean MAE increase per area and feature on each area's last ``rows`` test rows.

    The increase is computed per row, so a feature that changes no prediction scores exactly 0. Rows
    are repartitioned before being exploded into permuted variants, which are scored in one pass.
    """
    recent_df = top_n_per_area(test_df, rows, desc("ts"))
    scored_df = model.predict(recent_df, [*AREA_HOUR_KEY, "demand_mw", *model.features])
    baseline_df = scored_df.withColumn("original_error", F.abs(residual())).drop(
        "predicted_demand_mw"
    )
    baseline_df = spread(baseline_df, "area_id")
    keep_cols = ["area_id", "demand_mw", "original_error"]
    if isinstance(model, AreaModels):
        paired_df = _with_donor_features(baseline_df, model.features, seed, shuffles)
        predictions_df = model.predict_swapped(paired_df, keep_cols)
    else:
        permuted_df = build_permuted_rows(baseline_df, model.features, seed, shuffles)
        predictions_df = model.predict(permuted_df, [*keep_cols, "shuffled"])
    error_increase = F.abs(residual()) - col("original_error")
    return (
        predictions_df.groupBy("area_id", "shuffled")
        .agg(count("*").alias("variants"), avg(error_increase).alias("importance_mae"))
        .select(
            "area_id",
            get(lit(list(model.features)), "shuffled").alias("feature"),
            (col("variants") / shuffles).cast("long").alias("rows_used"),
            "importance_mae",
        )
    )


def build_permuted_rows(
    rows: DataFrame, features: Sequence[str], seed: int, shuffles: int
) -> DataFrame:
    """Replicate each row per ``shuffle`` and feature, permuting the one at index ``shuffled``."""
    permuted_cols = {
        name: when(col("shuffled") == index, col("donor")[name]).otherwise(col(name))
        for index, name in enumerate(features)
    }
    return (
        _with_donor_features(rows, features, seed, shuffles)
        .withColumn("shuffled", explode(lit(list(range(len(features))))))
        .withColumns(permuted_cols)
        .drop("donor")
    )


def _with_donor_features(
    rows: DataFrame, features: Sequence[str], seed: int, shuffles: int
) -> DataFrame:
    """Replicate each row per ``shuffle``, adding another same-area row's features as ``donor``.

    Each shuffle orders an area's rows by a seeded hash and takes the next row as the donor,
    wrapping around at the end. This cyclic permutation uses each value exactly once, regardless of
    partitioning or task retries.
    """
    permutation_window = Window.partitionBy("area_id", "shuffle").orderBy(
        xxhash64(lit(seed), "shuffle", "ts"), "ts"
    )
    feature_struct = struct(*features)
    replicated_df = rows.withColumn(
        "shuffle", explode(lit(list(range(1, shuffles + 1))))
    )
    donor = coalesce(
        lead(feature_struct).over(permutation_window),
        first(feature_struct).over(permutation_window),
    )
    return replicated_df.withColumn("donor", donor)
