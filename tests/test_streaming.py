"""Streaming jobs must match the batch result despite out-of-order input and mid-run failures."""

from dataclasses import replace
from pathlib import Path

import pytest

from demandlake import cli
from demandlake.forecasting.training import TrainingRun
from demandlake.operators.features import build_future_features
from demandlake.operators.series import hourly_series
from demandlake.queries import inputs, streams
from demandlake.sources.partitioned import by_day
from demandlake.sources.tables import HOURLY_READINGS
from demandlake.streaming import jobs, sinks
from demandlake.streaming.replay import assign_batch_number
from tests.helpers import (
    to_reading_rows,
    frame,
    make_hourly_rows,
    make_readings_df,
    collect_sorted_rows,
)

JOBS = {
    "bronze_ingest": jobs.BRONZE,
    "silver_refresh": jobs.SILVER,
    "daily_demand": jobs.DAILY_DEMAND,
    "raw_quality_report": jobs.QUALITY,
    "top_peak_hours": jobs.PEAK_HOURS,
    "future_history_features": jobs.FUTURE_FEATURES,
    "daily_forecast_errors": jobs.FORECAST_ERRORS,
}


class FailAfterWriteSink:
    """Sink wrapper that raises after writing, forcing Spark to replay the micro-batch."""

    def __init__(self, sink):
        self._sink = sink

    def __getattr__(self, name):
        def write_then_fail(*args):
            getattr(self._sink, name)(*args)
            raise ConnectionError("lost before the commit")

        return write_then_fail


def test_stream_command_processes_available_data_and_stops(spark, tmp_path, folder):
    make_readings_df(spark, to_reading_rows(make_hourly_rows([3, 5]))).write.parquet(
        f"{tmp_path}/hourly_readings"
    )
    cli.main(["stream", "daily", str(tmp_path), folder])
    assert collect_sorted_rows(
        jobs.DAILY_DEMAND.read(spark, folder), "average_demand_mw"
    ) == [(4,)]


def test_stream_command_accepts_partitioning_and_batch_size_options(
    spark, tmp_path, folder
):
    readings_df = make_readings_df(
        spark, to_reading_rows(make_hourly_rows(range(48)))
    ).repartition(2)
    readings_df.write.parquet(f"{tmp_path}/hourly_readings")
    sizing_args = ["--partition-by", "day", "--buckets", "3", "--batch-files", "1"]
    cli.main(["stream", "peaks", str(tmp_path), folder, *sizing_args])
    assert len(list(Path(folder).glob("checkpoint/commits/[0-9]"))) == 2
    peaks_df = jobs.PEAK_HOURS.read(spark, folder, jobs.Sizing(by_day, buckets=3))
    assert collect_sorted_rows(peaks_df, "demand_mw") == [
        (demand,) for demand in range(23, 48)
    ]
    with pytest.raises(ValueError, match="year_month_day"):
        jobs.PEAK_HOURS.read(spark, folder)


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    readings_df = make_readings_df(
        spark, to_reading_rows(make_hourly_rows([3, 5, 7, 9]))
    ).repartition(2)
    readings_df.write.parquet(HOURLY_READINGS.path(tmp_path))
    assert collect_sorted_rows(
        streams.stream_daily_demand(spark, str(tmp_path)), "average_demand_mw"
    ) == [(6,)]


def test_downward_revision_of_peak_promotes_26th_ranked_hour(spark, folder):
    sink = sinks.PeakHours(spark, folder)
    sink.merge(
        make_readings_df(spark, to_reading_rows(make_hourly_rows(range(100, 130))))
    )
    sink.merge(
        make_readings_df(
            spark, to_reading_rows(make_hourly_rows([*[None] * 29, 1]), version=1)
        )
    )
    assert collect_sorted_rows(sink.read(), "demand_mw") == [
        (demand,) for demand in range(104, 129)
    ]


def test_streaming_forecasts_match_batch_forecasts(spark, awkward_dir):
    history_df, _ = inputs.split_by_ingest_time(
        HOURLY_READINGS.read(spark, awkward_dir), inputs.DEFAULT_INGEST_CUTOFF
    )
    forecaster = TrainingRun(hourly_series(history_df)).forecaster
    features_df = build_future_features(inputs.load_demand(spark, awkward_dir))
    expected = collect_sorted_rows(
        forecaster.score(features_df, keep=("lag_24h", "lag_168h"))
    )
    assert expected and all(None not in row for row in expected)
    assert (
        collect_sorted_rows(streams.stream_forecast_scoring(spark, awkward_dir))
        == expected
    )


@pytest.mark.parametrize("sizes", [[3, 3, 3], [0, 0], [2]])
def test_replay_delivers_each_row_exactly_once_in_order(spark, sizes):
    rows = make_hourly_rows(range(sum(sizes)))
    batch_number = assign_batch_number(frame(spark, rows), "ts", len(sizes))
    batches = [
        collect_sorted_rows(frame(spark, rows).where(batch_number == i))
        for i in range(len(sizes))
    ]
    assert list(map(len, batches)) == sizes
    assert [row for batch in batches for row in batch] == rows
