"""Feature engineering for the day-ahead model. Demand features are lagged by at least 24 rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    cos,
    dayofyear,
    desc,
    explode,
    explode_outer,
    first,
    least,
    lit,
    month,
    row_number,
    sequence,
    sin,
    when,
    year,
    zeroifnull,
)

from demandlake.functions.clock import (
    HOURS_PER_DAY,
    day_of_week,
    epoch_hours,
    is_weekend,
    add_hours,
    year_month,
)
from demandlake.operators.windows import (
    AREA_KEY,
    AREA_HOUR_KEY,
    AREA_MONTH_KEY,
    apply_lookback_window,
    top_n_per_area,
)

# Model features, in the column order used for training.
CALENDAR_FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "day_of_year",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "week_sin",
    "week_cos",
)
HISTORY_FEATURES = (
    "lag_24h",
    "lag_48h",
    "lag_168h",
    "rolling_mean_24h_safe",
    "rolling_mean_168h_safe",
)
FEATURES = CALENDAR_FEATURES + HISTORY_FEATURES

DAY = HOURS_PER_DAY
WEEK = 7 * DAY
LAGS = (DAY, 2 * DAY, WEEK)

# Lookback of the weekly mean (191 rows), and so the number of leading rows with incomplete features.
WARMUP_ROWS = DAY + WEEK - 1


def build_day_ahead_features(series: DataFrame) -> DataFrame:
    """Add the 14 ``FEATURES`` to every row of the series."""
    non_feature_cols = [name for name in series.columns if name not in FEATURES]
    return with_calendar_features(
        with_row_based_history(series.select(*non_feature_cols))
    )


def with_calendar_features(rows: DataFrame) -> DataFrame:
    """Add any missing ``CALENDAR_FEATURES`` to rows that already have the ``HISTORY_FEATURES``.

    Calendar features are derived from ``ts`` and are cheaper to recompute than to store or shuffle.
    """
    missing_cols = {
        name: expr
        for name, expr in _calendar_columns().items()
        if name not in rows.columns
    }
    non_feature_cols = [name for name in rows.columns if name not in FEATURES]
    return rows.withColumns(missing_cols).select(*non_feature_cols, *FEATURES)


def with_row_based_history(
    series: DataFrame, keys: Sequence[str] = AREA_KEY
) -> DataFrame:
    """Add the ``HISTORY_FEATURES`` using row offsets, so lags and rolling windows span gaps.

    A feature is null unless all its input rows exist. Pass ``keys=()`` for a single unkeyed series.
    """
    return apply_lookback_window(series, WARMUP_ROWS, _add_row_history, keys)


def with_time_based_history(
    series: DataFrame, keys: Sequence[str] = AREA_KEY
) -> DataFrame:
    """Add the ``HISTORY_FEATURES`` using hour offsets, so gaps produce nulls.

    Each calendar year is a separate window partition, padded with a copy of the preceding 191 hours.
    """
    row_year = year("ts")
    overlap_year = year(add_hours("ts", WARMUP_ROWS))
    time_window = Window.partitionBy(*keys, "_year").orderBy("_index")

    def lag_by_hours(column: str, hours: int) -> Column:
        return first(column).over(time_window.rangeBetween(-hours, -hours))

    def mean_if_contiguous(sum_col: str, hours: int) -> Column:
        span = col("_index") - F.lag("_index", hours - 1).over(time_window) + 1
        return when(span == hours, col(sum_col) / hours)

    history_cols = [lag_by_hours("demand_mw", lag) for lag in LAGS]
    history_cols += [lag_by_hours("_day_mean", DAY), lag_by_hours("_week_mean", DAY)]
    padded_df = series.withColumn("_index", epoch_hours("ts")).withColumn(
        "_year", explode_outer(sequence(row_year, overlap_year))
    )
    return (
        _add_rolling_sums(padded_df, time_window, rows_back=0)
        .withColumns(
            {
                "_day_mean": mean_if_contiguous("_day_total", DAY),
                "_week_mean": mean_if_contiguous("_week_total", WEEK),
            }
        )
        .withColumns(dict(zip(HISTORY_FEATURES, history_cols)))
        .where(col("_year") == row_year)
        .select(*series.columns, *HISTORY_FEATURES)
    )


def get_history_tail(series: DataFrame) -> DataFrame:
    """Return each area's latest 191 rows, the full lookback needed for features of future hours."""
    return top_n_per_area(series, WARMUP_ROWS, desc("ts")).drop("position")


def build_future_features(series: DataFrame, horizon: int = DAY) -> DataFrame:
    """Build the ``FEATURES`` for the ``horizon`` hours after each area's last observation.

    Only observed demand is used, so beyond 24 hours the features that need newer demand are null.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1 hour, not {horizon}")
    tail_df = top_n_per_area(series, WARMUP_ROWS, desc("ts"))
    # Step 0 is the observed row. Only the latest row is also exploded into the future hours.
    last_step = when(col("position") == 1, horizon).otherwise(0)
    step = col("step")
    extended_df = tail_df.withColumn(
        "step", explode(sequence(lit(0), last_step))
    ).select(
        "area_id",
        "step",
        add_hours("ts", step).alias("ts"),
        when(step == 0, col("demand_mw")).alias("demand_mw"),
    )
    return (
        _add_row_history(extended_df, Window.partitionBy(*AREA_KEY).orderBy("ts"))
        .where(step > 0)
        .withColumns(_calendar_columns())
        .select(*AREA_HOUR_KEY, *FEATURES)
    )


def find_affected_months(month_counts: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the area-months that contain a changed hour or any row within 191 rows of one.

    ``month_counts`` holds the stored row ``count`` for each ``area_id`` and ``year_month``.
    """
    changed_months = changed_df.select(
        "area_id", year_month("ts").alias("year_month")
    ).distinct()
    months = month_counts.join(
        changed_months.withColumn("touched", lit(True)), list(AREA_MONTH_KEY), "full"
    )
    row_count = zeroifnull("count")
    running_count = col("so_far")
    # In each direction, count the rows strictly between a month and the nearest changed month.
    for distance_col, order in (
        ("behind", asc("year_month")),
        ("ahead", desc("year_month")),
    ):
        window = Window.partitionBy(*AREA_KEY).orderBy(order)
        count_at_last_change = F.max(when(col("touched"), running_count)).over(window)
        months = months.withColumn("so_far", F.sum(row_count).over(window))
        months = months.withColumn(
            distance_col, running_count - row_count - count_at_last_change
        )
    return months.where(least("behind", "ahead") < WARMUP_ROWS).select(*AREA_MONTH_KEY)


def recompute_affected_features(
    existing_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Recompute features for each changed hour and the 191 following rows that depend on it.

    ``existing_df`` is the series before the change. It only needs to cover the months returned by
    ``find_affected_months``.
    """

    def add_history_and_age(rows: DataFrame, window: WindowSpec) -> DataFrame:
        last_changed_row = F.max(when(col("_changed"), col("_row"))).over(window)
        numbered_df = rows.withColumn("_row", row_number().over(window))
        return _add_row_history(numbered_df, window).withColumn(
            "_age", col("_row") - last_changed_row
        )

    upserted_df = existing_df.join(
        changed_df, list(AREA_HOUR_KEY), "left_anti"
    ).unionByName(
        changed_df.withColumn("_changed", lit(True)), allowMissingColumns=True
    )
    return (
        apply_lookback_window(upserted_df, WARMUP_ROWS, add_history_and_age)
        .where(col("_age") <= WARMUP_ROWS)
        .withColumns(_calendar_columns())
        .select(*changed_df.columns, *FEATURES)
    )


def _calendar_columns() -> dict[str, Column]:
    hour, weekday = F.hour("ts"), day_of_week("ts")
    day_angle = math.tau * hour / DAY
    week_angle = math.tau * weekday / 7
    return {
        "hour": hour,
        "day_of_week": weekday,
        "month": month("ts"),
        "day_of_year": dayofyear("ts"),
        "is_weekend": is_weekend("ts").cast("int"),
        "hour_sin": sin(day_angle),
        "hour_cos": cos(day_angle),
        "week_sin": sin(week_angle),
        "week_cos": cos(week_angle),
    }


def _add_row_history(rows: DataFrame, window: WindowSpec) -> DataFrame:
    history_cols = [F.lag("demand_mw", lag).over(window) for lag in LAGS]
    history_cols += [col("_day_total") / DAY, col("_week_total") / WEEK]
    aliased_cols = [
        expr.alias(name) for name, expr in zip(HISTORY_FEATURES, history_cols)
    ]
    return _add_rolling_sums(rows, window, rows_back=DAY).select(
        *rows.columns, *aliased_cols
    )


def _add_rolling_sums(rows: DataFrame, window: WindowSpec, rows_back: int) -> DataFrame:
    """Add 24- and 168-row rolling demand sums, lagged by ``rows_back`` and null if incomplete.

    Spark re-aggregates a sliding frame for every row. Building a day from six 4-row sums and a week
    from seven days takes 14 additions instead of 190, without a running sum's floating-point drift.
    """

    def sum_lags(column: str, offsets: range) -> Column:
        return reduce(add, (F.lag(column, offset).over(window) for offset in offsets))

    return (
        rows.withColumn(
            "_part_total", sum_lags("demand_mw", range(rows_back, rows_back + 4))
        )
        .withColumn("_day_total", sum_lags("_part_total", range(0, DAY, 4)))
        .withColumn("_week_total", sum_lags("_day_total", range(0, WEEK, DAY)))
    )
