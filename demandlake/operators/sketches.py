"""Approximate aggregations across all areas.

Group sizes grow with the data, so these aggregations use fixed-size sketches that merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hour,
    isnull,
    percentile_approx,
    xxhash64,
)

from demandlake.functions.clock import month_start
from demandlake.functions.labels import format_year_month
from demandlake.operators.scoring import INTERVAL_QUANTILES, residual

# 2**15 HyperLogLog buckets give a standard error of about 0.6%.
_HLL_BUCKET_BITS = 15


def summarize_feed_by_month(readings: DataFrame) -> DataFrame:
    """Summarize the raw feed by month.

    Row counts are exact; distinct area-hours, median and p90 are approximate.
    """
    area_hour_sketch = hll_sketch_agg(xxhash64("area_id", "ts"), _HLL_BUCKET_BITS)
    quantiles = percentile_approx("demand_mw", [0.5, 0.9])
    monthly_df = readings.groupBy(month_start("ts").alias("month")).agg(
        count("*").alias("row_count"),
        count_if(isnull("demand_mw")).alias("missing_demand"),
        hll_sketch_estimate(area_hour_sketch).alias("distinct_area_hours"),
        quantiles[0].alias("median_demand_mw"),
        quantiles[1].alias("p90_demand_mw"),
    )
    return monthly_df.withColumn("month", format_year_month("month"))


def compute_pooled_relative_bounds(scored_df: DataFrame) -> DataFrame:
    """Estimate 90% bounds on the residual-to-prediction ratio by hour of day, across all areas.

    These are a fallback for areas with too little history to calibrate their own bounds. Only
    positive predictions are included.
    """
    predicted = col("predicted_demand_mw")
    quantiles = percentile_approx(residual() / predicted, INTERVAL_QUANTILES)
    return (
        scored_df.where(predicted > 0)
        .groupBy(hour("ts").alias("hour_of_day"))
        .agg(
            count("*").alias("scored_hours"),
            quantiles[0].alias("lower_ratio"),
            quantiles[1].alias("upper_ratio"),
        )
    )
