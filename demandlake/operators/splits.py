"""Chronological train, validation and test splits, counted back from each area's last date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    datediff,
    get,
    greatest,
    lag,
    least,
    lit,
    row_number,
    when,
)

from demandlake.functions.clock import date_of, add_hours
from demandlake.functions.labels import format_iso_timestamp
from demandlake.operators.features import WARMUP_ROWS, WEEK
from demandlake.operators.series import decode_hour_bits, summarize_reported_days
from demandlake.operators.windows import AREA_KEY, join_area_facts, filter_latest_dates

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


class NotEnoughHistory(ValueError):
    """Raised when no area has post-warm-up rows in all of the train, validation and test splits."""

    def __init__(self) -> None:
        super().__init__(
            "No area has enough history for a train, a validation and a test period"
        )


@dataclass(frozen=True)
class Holdout:
    """Holdout lengths in calendar days. The test period comes last, preceded by validation."""

    validation_days: int = 60
    test_days: int = 60

    def __post_init__(self) -> None:
        if min(self.validation_days, self.test_days) < 1:
            raise ValueError(
                "The validation and test periods must each last at least one day"
            )

    @property
    def days(self) -> int:
        return self.validation_days + self.test_days

    def split_of(self, date: Column, last_date: Column) -> Column:
        """Return the split label for ``date`` in a series that ends on ``last_date``."""
        age_days = datediff(last_date, date)
        return (
            when(age_days < self.test_days, TEST)
            .when(age_days < self.days, VALIDATION)
            .otherwise(TRAIN)
        )


def in_split(*splits: str) -> Column:
    """Return a predicate matching rows whose ``split`` is in ``splits``."""
    return col("split").isin(*splits)


def build_split_calendar(series: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Build one row per area describing its warm-up period and three splits.

    Each row has the row count and last hour of every split, an ``enough_history`` flag that is true
    when all three are non-empty, and the boundaries that ``label_splits`` needs. It is computed
    from daily aggregates, which avoids sorting an area's full hourly history.
    """
    area_window = Window.partitionBy(*AREA_KEY)
    hour_count = bit_count("hour_bits")
    prior_hour_count = F.sum(hour_count).over(area_window.orderBy("date")) - hour_count
    daily_df = summarize_reported_days(series).withColumns(
        {
            "warmup": least(
                hour_count, greatest(WARMUP_ROWS - prior_hour_count, lit(0))
            ),
            "split": holdout.split_of(col("date"), F.max("date").over(area_window)),
        }
    )
    warmup_count = col("warmup")

    def get_nth_hour(n: Column) -> Column:
        return add_hours(
            "date", get(decode_hour_bits(col("hour_bits")), (n - 1).cast("int"))
        )

    def count_usable_rows(split: str) -> Column:
        return F.sum(when(in_split(split), hour_count - warmup_count).otherwise(0))

    def get_split_end(split: str) -> Column:
        return F.max(
            when(in_split(split) & (hour_count > warmup_count), col("last_ts"))
        )

    return daily_df.groupBy(*AREA_KEY).agg(
        F.sum(warmup_count).alias("warmup_rows"),
        *[count_usable_rows(split).alias(f"{split}_rows") for split in SPLITS],
        *[
            format_iso_timestamp(get_split_end(split)).alias(f"{split}_end")
            for split in SPLITS
        ],
        (least(*map(count_usable_rows, SPLITS)) > 0).alias("enough_history"),
        F.min("date").alias("first_date"),
        F.max(when(warmup_count > 0, get_nth_hour(warmup_count))).alias("warmup_end"),
        F.max("date").alias("last_date"),
    )


def split_summary(calendar: DataFrame) -> DataFrame:
    """Drop the internal boundary columns from the output of ``build_split_calendar``."""
    return calendar.drop("first_date", "warmup_end", "last_date")


def label_splits(
    series: DataFrame, calendar: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Keep areas with enough history and add a ``split`` label, which is null for warm-up rows."""
    split = holdout.split_of(date_of("ts"), col("last_date"))
    return join_area_facts(series, calendar.where("enough_history")).select(
        *series.columns, when(col("ts") > col("warmup_end"), split).alias("split")
    )


def select_holdout_rows(
    series: DataFrame, holdout: Holdout = Holdout(), lead_in: int = 0
) -> DataFrame:
    """Select all validation and test rows and ``lead_in`` or more prior dates, adding ``split``."""
    last_date = date_of(F.max("ts").over(Window.partitionBy(*AREA_KEY)))
    recent_df = filter_latest_dates(series, holdout.days + lead_in)
    return recent_df.withColumn("split", holdout.split_of(date_of("ts"), last_date))


def select_holdout_tail(series: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Select the tail of each series, for scoring the holdout period without training.

    The result has every validation and test row, with its ``split``, a ``past_warmup`` flag and
    ``baseline_demand_mw`` (demand lagged by 168 rows). It also includes enough preceding train rows
    to compute those columns correctly, and at least one post-warm-up train row if any exists.
    """
    time_window = Window.partitionBy(*AREA_KEY).orderBy("ts")
    return select_holdout_rows(series, holdout, lead_in=WARMUP_ROWS + 1).withColumns(
        {
            "past_warmup": row_number().over(time_window) > WARMUP_ROWS,
            "baseline_demand_mw": lag("demand_mw", WEEK).over(time_window),
        }
    )
