import itertools
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from demandlake.operators import features
from demandlake.operators.features import FEATURES, HISTORY_FEATURES
from demandlake.operators.splits import Holdout, label_splits, build_split_calendar
from demandlake.operators.windows import apply_lookback_window
from tests.helpers import (
    HOUR,
    assert_same_rows,
    frame,
    make_hourly_rows,
    collect_sorted_rows,
    make_seasonal_demand,
)

# Demand in the ramp series is 10,000 plus the row index. The series crosses a year boundary.
RAMP_START = datetime(2024, 12, 27)
RAMP_VALUES = [10_000 + index for index in range(240)]


def make_ramp_df(spark, values=RAMP_VALUES):
    return frame(spark, make_hourly_rows(values, start=RAMP_START))


def collect_history_by_index(features_df):
    rows = collect_sorted_rows(features_df, "ts", *HISTORY_FEATURES)
    return {(row[0] - RAMP_START) // HOUR: row[1:] for row in rows}


def test_history_features_are_null_until_lookback_is_complete(spark):
    history = collect_history_by_index(
        features.build_day_ahead_features(make_ramp_df(spark))
    )
    assert history[23] == (None, None, None, None, None)
    assert history[24] == (10_000, None, None, None, None)
    assert history[47] == (10_023, None, None, 10_011.5, None)
    assert history[100] == (10_076, 10_052, None, 10_064.5, None)
    assert history[190] == (10_166, 10_142, 10_022, 10_154.5, None)
    assert history[191] == (10_167, 10_143, 10_023, 10_155.5, 10_083.5)
    assert history[200] == (10_176, 10_152, 10_032, 10_164.5, 10_092.5)


def test_calendar_features_overwrite_silver_hour_ending(spark):
    sunday_df = frame(
        spark, make_hourly_rows([1], start=datetime(2024, 12, 29, 6))
    ).withColumn("hour", lit(7))
    row = features.build_day_ahead_features(sunday_df).first()
    assert (row.hour, row.day_of_week, row.month, row.day_of_year) == (6, 6, 12, 364)
    assert (row.is_weekend, row.hour_sin, row.hour_cos) == (1, 1, pytest.approx(0))


def test_row_based_lags_skip_gaps_and_time_based_lags_do_not(spark):
    series = make_ramp_df(spark, RAMP_VALUES[:90] + [None] + RAMP_VALUES[91:])
    row_based = collect_history_by_index(features.with_row_based_history(series))
    time_based = collect_history_by_index(features.with_time_based_history(series))
    assert (row_based[100][0], row_based[114][0]) == (10_075, 10_089)
    assert (time_based[100][0], time_based[114][0]) == (10_076, None)
    assert (time_based[137][3], time_based[138][3]) == (None, 10_102.5)


def test_row_and_time_based_history_match_without_gaps(spark):
    assert_same_rows(
        features.with_time_based_history(make_ramp_df(spark)),
        features.with_row_based_history(make_ramp_df(spark)),
    )


def test_features_do_not_leak_demand_newer_than_24_rows(spark):
    values = make_seasonal_demand(300)
    perturbed = values[:227] + [value * 1e9 for value in values[227:]]
    before, after = (
        collect_sorted_rows(
            features.build_day_ahead_features(make_ramp_df(spark, series)),
            "ts",
            *FEATURES,
        )
        for series in (values, perturbed)
    )
    assert before[:251] == after[:251]
    assert before[251] != after[251]


def test_outlier_has_no_effect_outside_lookback_window(spark):
    history = collect_history_by_index(
        features.with_row_based_history(make_ramp_df(spark, [1e300] + [0.5] * 200))
    )
    assert history[192] == (0.5,) * 5


def test_future_features_use_observed_demand_only(spark):
    history = collect_history_by_index(
        features.build_future_features(make_ramp_df(spark), horizon=25)
    )
    assert sorted(history) == list(range(240, 265))
    assert history[240] == (10_216, 10_192, 10_072, 10_204.5, 10_132.5)
    assert history[263] == (10_239, 10_215, 10_095, 10_227.5, 10_155.5)
    assert history[264] == (None, 10_216, 10_096, None, None)


def test_rejects_horizon_below_one_hour(spark):
    with pytest.raises(ValueError, match="horizon"):
        features.build_future_features(make_ramp_df(spark), horizon=0)


@pytest.mark.parametrize("reach", [1, 3, 20])
def test_lookback_matches_single_window_over_series(spark, reach):
    rng, rows, expected = random.Random(reach), [], []
    for area in range(60):
        steps = [1, *rng.sample([1, 1, 40, 300, 900, 20_000], 2)]
        offsets = itertools.accumulate(rng.choices(steps, k=rng.randint(1, 150)))
        for index, offset in enumerate(offsets):
            rows.append((area, RAMP_START + offset * HOUR, index, None))
            expected.append((*rows[-1], sum(range(max(index - reach, 0), index + 1))))

    def add_rolling_sum(df, window):
        return df.withColumn(
            "total", F.sum("demand_mw").over(window.rowsBetween(-reach, 0))
        )

    assert_same_rows(
        apply_lookback_window(frame(spark, rows), reach, add_rolling_sum), expected
    )


def test_splits_align_to_calendar_days_after_warmup(spark):
    series = frame(
        spark,
        make_hourly_rows(range(13 * 24 + 1))
        + make_hourly_rows(range(12 * 24), area=2)[1:],
    )
    holdout = Holdout(validation_days=3, test_days=1)
    calendar = build_split_calendar(series, holdout)
    size_columns = (
        "warmup_rows",
        "train_rows",
        "validation_rows",
        "test_rows",
        "enough_history",
    )
    assert collect_sorted_rows(calendar, "area_id", *size_columns) == [
        (1, 191, 49, 72, 1, True),
        (2, 191, 0, 72, 24, False),
    ]
    labels = collect_sorted_rows(
        label_splits(series, calendar, holdout), "area_id", "demand_mw", "split"
    )
    expected = [None] * 191 + ["train"] * 49 + ["validation"] * 72 + ["test"]
    assert labels == [(1, index, split) for index, split in enumerate(expected)]


def test_holdout_rejects_empty_period():
    with pytest.raises(ValueError, match="at least one day"):
        Holdout(test_days=0)
