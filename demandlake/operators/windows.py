"""Ranking, join and lookback operators that stay parallel when data is skewed by area or hour."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    struct,
    year,
)

from demandlake.functions.clock import date_of

AREA_KEY = ("area_id",)
AREA_HOUR_KEY = ("area_id", "ts")
AREA_DAY_KEY = ("area_id", "date")
AREA_MONTH_KEY = ("area_id", "year_month")


def deduplicate_by_precedence(
    df: DataFrame, precedence: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate by area and hour, keeping the row with the greatest ``precedence`` values.

    This uses an aggregate instead of a window, so each map task shuffles at most one row per key
    regardless of the number of duplicates. All columns are shuffled, so drop unused ones first.
    Set ``num_partitions`` to repartition by key first, so that no map task sorts its whole input.
    """
    if num_partitions:
        df = df.repartition(num_partitions, *AREA_HOUR_KEY)
    value_cols = [
        name for name in df.columns if name not in (*AREA_HOUR_KEY, *precedence)
    ]
    latest_record = F.max(struct(*precedence, *value_cols)).alias("winner")
    return (
        df.groupBy(*AREA_HOUR_KEY).agg(latest_record).select(*AREA_HOUR_KEY, "winner.*")
    )


def filter_upsert_candidates(
    source_df: DataFrame, target_df: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Return source rows that are new (``is_new``) or have higher precedence than the target row.

    Both inputs must have one row per area and hour. Rows with equal precedence are duplicates of
    the stored version and are excluded.
    """
    target_versions = target_df.select(
        *AREA_HOUR_KEY, struct(*precedence).alias("_rival")
    )
    return (
        source_df.join(target_versions, list(AREA_HOUR_KEY), "left")
        .withColumn("is_new", col("_rival").isNull())
        .where(col("is_new") | (struct(*precedence) > col("_rival")))
        .drop("_rival")
    )


def join_area_facts(series: DataFrame, area_metadata: DataFrame) -> DataFrame:
    """Inner-join ``area_metadata``, which has one row per area, to the series.

    Each row is replicated for every year from its ``first_date`` to its ``last_date``. Adding the
    year to the join key spreads a long series across tasks and lets a subsequent
    ``apply_lookback_window`` reuse the join's shuffle.
    """
    years = explode(sequence(year("first_date"), year("last_date")))
    metadata_by_year = area_metadata.withColumn("_year", years).withColumnRenamed(
        "area_id", "_area"
    )
    join_condition = (col("area_id") == col("_area")) & (year("ts") == col("_year"))
    return series.join(metadata_by_year, join_condition).drop("_area", "_year")


def top_n_per_area(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return each area's first ``n`` rows by ``order_by``, with a 1-based ``position``."""
    return top_n_per_group(df, AREA_KEY, n, *order_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, with a 1-based ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every map task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def filter_latest_dates(hourly_df: DataFrame, num_dates: int) -> DataFrame:
    """Keep the rows on each area's latest ``num_dates`` reported dates.

    The limit is applied map-side, as in ``top_n_per_group``. Each area is reduced to at most
    ``24 * num_dates`` rows in one partition, so downstream per-area windows and aggregates are
    bounded and need no additional shuffle.
    """
    date_desc_window = Window.partitionBy(*AREA_KEY).orderBy(date_of("ts").desc())
    ranked_df = hourly_df.withColumn("_date_rank", dense_rank().over(date_desc_window))
    return ranked_df.where(col("_date_rank") <= num_dates).drop("_date_rank")


def apply_lookback_window(
    series: DataFrame,
    lookback_rows: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    keys: Sequence[str] = AREA_KEY,
) -> DataFrame:
    """Apply window functions to entire series without sorting any series in a single task.

    ``transform(df, window)`` adds columns that read at most ``lookback_rows`` preceding rows in
    ``window``. The first pass partitions by calendar year, which is correct for all but each year's
    first ``lookback_rows`` rows. A second pass recomputes those from the boundary rows (the first
    and last ``lookback_rows`` rows of every year), which cover their full lookback even when years
    are sparse. The result equals that of a single window over the series. For an eight-day
    lookback, boundary rows are under 5% of the data.
    """
    year_window = Window.partitionBy(*keys, "_year").orderBy("ts")
    cross_year_window = Window.partitionBy(*keys).orderBy("ts")
    flagged_df = series.withColumn("_year", year("ts")).withColumns(
        {
            "_opens_year": lag("ts", lookback_rows).over(year_window).isNull(),
            "_closes_year": lead("ts", lookback_rows).over(year_window).isNull(),
        }
    )
    boundary_df = flagged_df.where(col("_opens_year") | col("_closes_year"))
    return (
        transform(flagged_df, year_window)
        .where(~col("_opens_year"))
        .unionByName(transform(boundary_df, cross_year_window).where("_opens_year"))
        .drop("_year", "_opens_year", "_closes_year")
    )
