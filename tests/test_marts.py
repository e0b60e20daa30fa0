"""Test the Gold marts and dashboard panels against hand-computed examples."""

from datetime import date, datetime

import pytest

from demandlake.operators import marts, panels
from tests.helpers import (
    DAY,
    START,
    assert_same_rows,
    frame,
    make_hourly_rows,
    collect_sorted_rows,
)


def test_daily_kpis_break_peak_ties_by_earliest_hour(spark):
    series = frame(
        spark, make_hourly_rows([None, 9, 6, 9]) + make_hourly_rows([0, -4], area=2)
    )
    day = START.date()
    assert_same_rows(
        marts.daily_demand(series),
        [(1, day, 8, 9, 6, 0.024, 1, 8 / 9), (2, day, -2, 0, -4, -0.004, 0, None)],
    )


def test_monthly_demand_averages_over_hours_not_days(spark):
    series = frame(
        spark,
        make_hourly_rows([10, 10, 10]) + make_hourly_rows([50], start=START + DAY),
    )
    assert collect_sorted_rows(marts.monthly_demand(series)) == [
        (1, "2025-01", 20, 50, 0.08)
    ]


@pytest.mark.parametrize(("exact", "p90"), [(True, 9.1), (False, 9)])
def test_only_exact_percentile_interpolates(spark, exact, p90):
    saturday_rows = [
        (1, datetime(2025, 1, 4, 17) + 7 * n * DAY, n, None) for n in range(1, 11)
    ]
    profile = marts.hourly_profile(frame(spark, saturday_rows), exact)
    assert_same_rows(profile, [(1, "Weekend", 17, 5.5, p90)])


def test_year_over_year_is_null_when_prior_year_is_missing(spark):
    demand_by_year = {2021: 80, 2022: 100, 2024: 5}
    may_rows = [
        (1, datetime(year, 5, 1), mw, None) for year, mw in demand_by_year.items()
    ]
    growth = marts.year_over_year(marts.monthly_demand(frame(spark, may_rows)))
    assert collect_sorted_rows(growth, "month", "peak_change_percent") == [
        ("2021-05", None),
        ("2022-05", 25),
        ("2024-05", None),
    ]


def test_kpi_strip_starts_90_days_before_as_of_date(spark):
    rows = [
        (1, START + offset * DAY, mw, None)
        for offset, mw in ((-91, 9000), (-90, 1000), (5, 2001))
    ]
    daily = marts.daily_demand(
        frame(spark, rows + make_hourly_rows([7], area=2, start=START - 200 * DAY))
    )
    assert collect_sorted_rows(panels.kpi_strip(daily, START.date())) == [
        (1, 1501, 2001, 1, 3),
        (2, None, None, None, None),
    ]
    assert collect_sorted_rows(panels.kpi_strip(daily))[0] == (1, 2001, 2001, 1, 2)
    assert collect_sorted_rows(panels.kpi_strip(daily, date(2030, 1, 1)))[0] == (
        1,
        None,
        None,
        None,
        None,
    )


def test_panels_round_half_away_from_zero_with_float_tolerance(spark):
    schema = (
        "area_id BIGINT, ts TIMESTAMP_NTZ, forecast_demand_mw DOUBLE, lower_90_mw DOUBLE, "
        "upper_90_mw DOUBLE"
    )
    rows = [(1, START, 2.5, -2.5 + 1e-12, 2.5 - 1e-12), (2, START, 2.4999, None, -0.5)]
    assert collect_sorted_rows(
        panels.outlook(frame(spark, rows, schema)).drop("ts")
    ) == [
        (1, 3, -3, 3),
        (2, 2, None, -1),
    ]


def test_highest_hours_are_ranked_by_rounded_value(spark):
    ranked = panels.highest_hours(
        marts.top_peak_hours(frame(spark, make_hourly_rows([9.6, 10.4, 11])))
    )
    assert [(row.ts.hour, row.demand_mw) for row in ranked.collect()] == [
        (2, 11),
        (0, 10),
        (1, 10),
    ]
