"""Test queries on small tables against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from demandlake.queries import accuracy, dashboard, ingest, marts, quality
from demandlake.sources.tables import (
    HOURLY_READINGS,
    OPERATOR_FORECASTS,
    REPORT_FILES,
    REPORT_ROWS,
)
from tests.helpers import (
    DAY,
    REPORT_HEADER,
    HOUR,
    START,
    assert_same_rows,
    to_reading_rows,
    make_hourly_rows,
    make_bronze_line,
    write_table,
)

FRIDAY, SATURDAY, MONDAY = (datetime(2025, 1, day) for day in (3, 4, 6))
LAST_DAY = datetime(2025, 6, 30)


def tables(folder, series, predictions=()):
    """Write the readings and forecasts tables. Predictions are (area, timestamp, MW) tuples."""
    forecast_rows = [
        (i, area, START, ts, mw) for i, (area, ts, mw) in enumerate(predictions)
    ]
    write_table(folder, HOURLY_READINGS, to_reading_rows(series))
    write_table(folder, OPERATOR_FORECASTS, forecast_rows)
    return str(folder)


@pytest.fixture(scope="module")
def two_areas(tmp_path_factory):
    """Two areas totalling 40, 40 and 20 MW on Friday, 5 and 0 on Saturday, and 20 on Monday."""
    series = [
        *make_hourly_rows([10, 30, 20], 1, FRIDAY),
        *make_hourly_rows([5, 0], 1, SATURDAY),
        *make_hourly_rows([20], 1, MONDAY),
        *make_hourly_rows([30, 10, 0], 2, FRIDAY),
    ]
    past = [
        (1, FRIDAY, 14),
        (1, MONDAY, 18),
        (1, SATURDAY, 4),
        (2, FRIDAY + 2 * HOUR, 99),
    ]
    future = [
        (1, MONDAY + hours * HOUR, mw)
        for hours, mw in [(1, 3), (7, 8), (24, 8), (25, 50)]
    ]
    return tables(
        tmp_path_factory.mktemp("areas"), series, [*past, *future, (3, MONDAY, 1)]
    )


@pytest.fixture(scope="module")
def period_edges(tmp_path_factory):
    """Area 1 has a week at 100 MW followed by rows on each side of the split boundaries.

    Its validation errors are -10, 0 and 30, whose 5% and 95% quantiles are -9 and 27. Area 2 has
    a single row, in the test split.
    """
    # (days before the last date, hour, demand, prediction)
    cases = [
        (120, 23, 500, 0),
        (119, 0, 90, 100),
        (90, 0, 120, 120),
        (60, 23, 140, 110),
        (59, 0, 80, 90),
        (30, 0, 200, 173),
        (0, 0, 50, 20),
    ]
    first_week = make_hourly_rows([100] * 168, 1, LAST_DAY - 200 * DAY)
    series = [
        (1, LAST_DAY - days * DAY + hour * HOUR, mw, None)
        for days, hour, mw, _ in cases
    ]
    predictions = [(*row[:2], mw) for row, (*_, mw) in zip(series, cases)]
    rows = [*first_week, *series, (2, LAST_DAY, 7, None)]
    return tables(
        tmp_path_factory.mktemp("edges"), rows, [*predictions, (2, LAST_DAY, 9)]
    )


def test_residual_bounds_use_119_to_60_days_before_last_date(spark, period_edges):
    assert_same_rows(accuracy.residual_bounds(spark, period_edges), [(1, 3, -9, 27)])


def test_prediction_intervals_cover_last_60_days(spark, period_edges):
    expected = [
        (1, LAST_DAY - 59 * DAY, 80, 90, 100, 81, 117, 10),
        (1, LAST_DAY - 30 * DAY, 200, 173, 100, 164, 200, 27),
        (1, LAST_DAY, 50, 20, 100, 11, 47, 30),
        (2, LAST_DAY, 7, 9, None, None, None, 2),
    ]
    assert_same_rows(accuracy.prediction_intervals(spark, period_edges), expected)


def test_interval_coverage_bounds_are_inclusive(spark, period_edges):
    assert_same_rows(
        accuracy.interval_coverage(spark, period_edges), [(1, 3, 1, 1, 100 / 3, 36)]
    )


def test_baseline_comparison(spark, period_edges):
    # The test demands 80, 200 and 50 have a total sum of squares of 12,600. The absolute errors
    # are 10, 27 and 30 for the model, and 20, 100 and 50 for the baseline.
    model_metrics = (
        67 / 3,
        math.sqrt(1729 / 3),
        (12.5 + 13.5 + 60) / 3,
        1 - 1729 / 12600,
    )
    baseline_metrics = (
        170 / 3,
        math.sqrt(12900 / 3),
        (25 + 50 + 100) / 3,
        1 - 12900 / 12600,
    )
    expected = [(1, 3, *model_metrics, *baseline_metrics, 100 * 103 / 170)]
    assert_same_rows(accuracy.baseline_comparison(spark, period_edges), expected)


def test_seasonal_naive_forecast_repeats_previous_week(spark, tmp_path):
    # Area 1 rises by 1 MW per row, so every usable validation row is 168 MW above its baseline.
    rising_series = make_hourly_rows(
        range(200), 1, LAST_DAY - 100 * DAY
    ) + make_hourly_rows([200], 1, LAST_DAY)
    folder = tables(
        tmp_path,
        rising_series
        + make_hourly_rows(range(168), 2)
        + make_hourly_rows(range(167), 3),
    )
    expected = [
        (1, LAST_DAY + (n + 1) * HOUR, 33 + n, 201 + n, 201 + n) for n in range(24)
    ]
    expected += [(2, START + (168 + n) * HOUR, n, None, None) for n in range(24)]
    assert_same_rows(accuracy.seasonal_naive_forecast(spark, folder), expected)


def test_error_profile(spark, two_areas):
    expected = [
        (1, "Weekday", 0, 2, -1, 3, 4),
        (1, "Weekend", 0, 1, 1, 1, 1),
        (2, "Weekday", 2, 1, -99, 99, 99),
    ]
    assert_same_rows(accuracy.error_profile(spark, two_areas), expected)


def test_forecast_peak_is_earliest_maximum_within_24_hours(spark, two_areas):
    assert_same_rows(
        dashboard.forecast_peak(spark, two_areas), [(1, MONDAY + 7 * HOUR, 8, 3)]
    )


def test_system_daily_demand(spark, two_areas):
    expected = [
        (FRIDAY.date(), 100 / 3, 40, 20, 0.1, 0, 100 / 120, 2, 2),
        (SATURDAY.date(), 2.5, 5, 0, 0.005, 0, 0.5, 1, 1),
        (MONDAY.date(), 20, 20, 20, 0.02, 0, 1, 1, 1),
    ]
    assert_same_rows(marts.system_daily_demand(spark, two_areas), expected)


def test_system_peak_contributions(spark, two_areas):
    expected = [
        (FRIDAY, 1, 1, 40, 10, 25, 1 / 3),
        (FRIDAY, 2, 1, 40, 30, 75, 1),
        (FRIDAY + HOUR, 1, 2, 40, 30, 75, 1),
        (FRIDAY + HOUR, 2, 2, 40, 10, 25, 1 / 3),
        (FRIDAY + 2 * HOUR, 1, 3, 20, 20, 100, 2 / 3),
        (FRIDAY + 2 * HOUR, 2, 3, 20, 0, 0, 0),
        (MONDAY, 1, 4, 20, 20, 100, 2 / 3),
        (SATURDAY, 1, 5, 5, 5, 100, 1 / 6),
        (SATURDAY + HOUR, 1, 6, 0, 0, None, 0),
    ]
    assert_same_rows(marts.system_peak_contributions(spark, two_areas), expected)


def test_peak_hour_frequency(spark, two_areas):
    expected = [
        (1, "Weekday", 0, 1, 20, 50),
        (1, "Weekday", 1, 1, 30, 50),
        (1, "Weekend", 0, 1, 5, 100),
        (2, "Weekday", 0, 1, 30, 100),
    ]
    assert_same_rows(marts.peak_hour_frequency(spark, two_areas), expected)


def test_weekend_shape_gap(spark, two_areas):
    expected = [
        (1, 0, 15, 5, 10, 200 / 3),
        (1, 1, 30, 0, 30, 100),
        (1, 2, 20, None, None, None),
        *((2, hour, mw, None, None, None) for hour, mw in enumerate([30, 10, 0])),
    ]
    assert_same_rows(marts.weekend_shape_gap(spark, two_areas), expected)


def test_data_coverage(spark, two_areas):
    expected = [
        (1, MONDAY, 0, "Jan 2025", "Jan 06, 2025", "January 06, 2025"),
        (2, FRIDAY + 2 * HOUR, 70, "Jan 2025", "Jan 03, 2025", "January 03, 2025"),
    ]
    assert_same_rows(quality.data_coverage(spark, two_areas), expected)


def test_recent_load_factor_averages_last_30_reported_days(spark, tmp_path):
    days = [[1, 100], [0], [10], *[[0, 10]] * 28]
    series = [
        row
        for n, day in enumerate(days)
        for row in make_hourly_rows(day, 1, START + 2 * n * DAY)
    ]
    expected = [
        (1, 30, date(2025, 1, 3), date(2025, 3, 2), (1 + 28 * 0.5) / 29),
        (2, 1, START.date(), START.date(), None),
    ]
    folder = tables(tmp_path, series + make_hourly_rows([0], 2))
    assert_same_rows(dashboard.recent_load_factor(spark, folder), expected)


def test_lag_alignment_audit_flags_lags_spanning_a_gap(spark, tmp_path):
    folder = tables(
        tmp_path, make_hourly_rows([*[1] * 30, None, None, None, *[1] * 30])
    )
    expected = [(1, 24, 36, 24, 27), (1, 48, 12, 12, 51), (1, 168, 0, 0, None)]
    assert_same_rows(quality.lag_alignment_audit(spark, folder), expected)


def test_source_lineage(spark, tmp_path):
    lines_by_file = {
        1: [
            make_bronze_line(hour="1"),
            make_bronze_line(hour="2"),
            make_bronze_line(hour="25"),
        ],
        2: [make_bronze_line(hour="2"), make_bronze_line(hour="3")],
        3: [
            make_bronze_line(hour="1", url="r_2025.csv"),
            make_bronze_line(hour="2", demand="NaN", url="r_2025.csv"),
        ],
        4: [make_bronze_line(hour="1", url="R.csv")],
    }
    rows = [
        (file_id, n, 1, *fields)
        for file_id in lines_by_file
        for n, fields in enumerate(lines_by_file[file_id], 1)
    ]
    write_table(tmp_path, REPORT_ROWS, rows + rows[:3])
    expected = [
        (1, "R.csv", 1, 1, 0, 1, 0, None, None),
        (1, "r.csv", 2, 5, 1, 2, 2, START + HOUR, START + 2 * HOUR),
        (1, "r_2025.csv", 1, 2, 1, 0, 1, START, START),
    ]
    assert_same_rows(ingest.source_lineage(spark, str(tmp_path)), expected)


def test_report_set_check(spark, tmp_path):
    reports = [
        ("r_2021.csv", REPORT_HEADER),
        ("r_2023.csv", "Date,Hour,Market Demand"),
        ("r_2025.csv", REPORT_HEADER),
        ("r_2025.csv", None),
        ("r_25.csv", REPORT_HEADER),
    ]
    files = [
        (n, 1, url, START + n * DAY, body) for n, (url, body) in enumerate(reports)
    ]
    write_table(tmp_path, REPORT_FILES, files)
    expected = [
        (1, "2022", 0, 0, None, "absent"),
        (1, "2023", 1, 0, None, "rejected"),
        (1, "2024", 0, 0, None, "absent"),
        (1, "2025", 2, 1, START + 2 * DAY, "ok"),
        (1, "current", 1, 1, START + 4 * DAY, "ok"),
    ]
    assert_same_rows(ingest.report_set_check(spark, str(tmp_path)), expected)
