from demandlake.operators.series import hourly_series
from tests.helpers import DAY, START, frame, make_readings_df, collect_sorted_rows


def test_deduplication_keeps_entire_latest_row_with_non_null_demand(spark):
    versions = [
        (9, 1, START, 1, 11, START),
        (7, 1, START, 2, 22, START + DAY),
        (8, 1, START, 3, None, START + DAY),
        (6, 1, START, None, 44, START + 2 * DAY),
    ]
    series_df = hourly_series(make_readings_df(spark, versions * 2))
    assert collect_sorted_rows(series_df, "demand_mw", "market_demand_mw") == [
        (3, None)
    ]
    assert collect_sorted_rows(hourly_series(series_df)) == collect_sorted_rows(
        series_df
    )
