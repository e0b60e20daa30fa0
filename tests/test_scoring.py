"""Check error metrics against hand-computed values and approximate aggregates against exact ones."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from demandlake.operators import scoring
from demandlake.queries import accuracy, marts, quality
from tests.helpers import frame, fetch_sql_records


def metrics(spark, actual, predicted):
    schema = "area_id BIGINT, demand_mw DOUBLE, predicted_demand_mw DOUBLE"
    scored_df = frame(spark, [(1, *pair) for pair in zip(actual, predicted)], schema)
    return scoring.compute_regression_metrics(scored_df).first()[2:]


def test_perfect_predictions(spark):
    assert metrics(spark, [100, 200, 300], [100, 200, 300]) == (0, 0, 0, 1)


def test_imperfect_predictions(spark):
    expected = pytest.approx((16.6667, 19.1485, 8.3333, 0.945), abs=1e-4)
    assert metrics(spark, [100, 200, 300], [110, 190, 330]) == expected


def test_mape_is_undefined_if_any_actual_is_zero(spark):
    assert metrics(spark, [0, 2], [1, 1]) == (1, 1, None, 0)


def test_r2_of_constant_demand(spark):
    assert metrics(spark, [0.1] * 3, [0.1] * 3)[3] == 1
    assert metrics(spark, [0.1] * 3, [0.1, 0.1, 0.2])[3] == 0


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_records(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def assert_rank_is_near(estimate, values, quantile, relative_error):
    """Assert the estimate is in ``values``, within ``relative_error * n + 1`` of the target rank."""
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_hourly_profile_approx_is_within_tolerance(spark, data_dir):
    groups = group_records(
        fetch_sql_records("hourly_series", data_dir),
        lambda record: (
            record["area_id"],
            record["ts"].weekday() >= 5,
            record["ts"].hour,
        ),
    )
    for row in marts.hourly_profile_approx(spark, data_dir).collect():
        records = groups.pop((row.area_id, row.day_type == "Weekend", row.hour_of_day))
        values = [record["demand_mw"] for record in records]
        assert row.average_demand_mw == pytest.approx(sum(values) / len(values))
        assert_rank_is_near(row.p90_demand_mw, values, 0.9, 0.0001)
    assert not groups


def test_readings_summary_approx_is_within_tolerance(spark, data_dir):
    readings_by_month = group_records(
        fetch_sql_records("delivered_readings", data_dir),
        lambda row: f"{row['ts']:%Y-%m}",
    )
    for row in quality.readings_summary_approx(spark, data_dir).collect():
        readings = readings_by_month.pop(row.month)
        values = [
            reading["demand_mw"]
            for reading in readings
            if reading["demand_mw"] is not None
        ]
        distinct_count = len(
            {(reading["area_id"], reading["ts"]) for reading in readings}
        )
        assert (row.row_count, row.missing_demand) == (
            len(readings),
            len(readings) - len(values),
        )
        assert row.distinct_area_hours == pytest.approx(distinct_count, rel=0.03, abs=2)
        assert_rank_is_near(row.median_demand_mw, values, 0.5, 0.001)
        assert_rank_is_near(row.p90_demand_mw, values, 0.9, 0.001)
    assert not readings_by_month


def test_residual_bounds_approx_are_within_tolerance(spark, data_dir):
    scored = [
        record
        for record in fetch_sql_records("scored_hours", data_dir)
        if record["predicted_mw"] > 0
    ]
    groups = group_records(scored, lambda record: record["ts"].hour)
    for row in accuracy.residual_bounds_approx(spark, data_dir).collect():
        ratios = [
            record["error"] / record["predicted_mw"]
            for record in groups.pop(row.hour_of_day)
        ]
        assert row.scored_hours == len(ratios)
        assert_rank_is_near(row.lower_ratio, ratios, 0.05, 0.001)
        assert_rank_is_near(row.upper_ratio, ratios, 0.95, 0.001)
    assert not groups
