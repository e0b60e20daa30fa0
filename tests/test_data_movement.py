"""Tests that bound the shuffle volume and rows per task of table loads."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from demandlake.operators import layout
from demandlake.operators.cleaning import find_conflicting_hours
from demandlake.operators.features import (
    build_day_ahead_features,
    build_future_features,
)
from demandlake.operators.series import hourly_series
from demandlake.plans.incremental import FeatureTable, SilverTable
from demandlake.sources import partitioned
from demandlake.streaming.sinks import ForecastErrors, FutureFeatures
from tests.helpers import (
    SERIES_SCHEMA,
    assert_same_rows,
    to_reading_rows,
    frame,
    make_hourly_rows,
    make_readings_df,
)

TASK_ROWS = 1000


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that simulates large inputs: a low task row limit, no auto-broadcast."""
    monkeypatch.setattr(layout, "MOST_ROWS_PER_TASK", TASK_ROWS)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages += [
        stage
        for stage in map(status_store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]


def make_report_df(spark, file_id, num_hours):
    """Build the Bronze lines of one report file, with demand set to ``file_id`` in every row."""
    return spark.range(num_hours).selectExpr(
        f"{file_id}L AS file_id",
        "int(id) AS line_no",
        "1L AS area_id",
        "string(date_add(DATE '2025-01-01', int(id / 24))) AS date_text",
        "string(id % 24 + 1) AS hour_text",
        "'0' AS market_text",
        f"'{file_id}' AS demand_text",
        "'r.csv' AS source_url",
        "TIMESTAMP_NTZ '2026-01-01' AS ingested_at",
    )


def max_avg_rows_per_task(stages):
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_initial_feature_load_shuffles_rows_only_twice(large, folder):
    rows = make_hourly_rows(range(10_000)) + make_hourly_rows(range(5000), area=2)
    table = FeatureTable(large, folder)
    with recorded_stages(large) as stages:
        table.merge(make_readings_df(large, to_reading_rows(rows)), 1)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.3 * len(rows)
    expected = build_day_ahead_features(frame(large, rows).drop("market_demand_mw"))
    assert_same_rows(table.read().drop("load_no"), expected)


def test_silver_merge_ranks_bounded_rows_per_task(large, folder):
    table = SilverTable(large, folder)
    table.merge(make_report_df(large, 1, 12_000), 1)
    table.merge(make_report_df(large, 3, 100), 2)
    with recorded_stages(large) as stages:
        table.merge(make_report_df(large, 2, 12_010), 3)
    assert (
        max_avg_rows_per_task(stage for stage in stages if not stage.outputRecords())
        <= 2 * TASK_ROWS
    )
    changes = table.changes(3).groupBy("change", "demand_mw").count()
    assert_same_rows(
        changes, [("kept", 3, 100), ("updated", 2, 11_900), ("inserted", 2, 10)]
    )


def test_readings_without_a_forecast_are_shuffled_once(large, folder, monkeypatch):
    def make_events_df(rows, version):
        return make_readings_df(large, to_reading_rows(rows, version)).unionByName(
            forecast_df, allowMissingColumns=True
        )

    monkeypatch.setattr(partitioned, "MOST_EXACT_KEYS", 0)
    forecast_df = frame(large, make_hourly_rows([7] * 48)).selectExpr(
        "1L AS run_id", "area_id", "ts AS issued_at", "ts", "demand_mw AS predicted_mw"
    )
    hourly_rows = make_hourly_rows([10] * 12_000)
    errors = ForecastErrors(large, folder)
    with recorded_stages(large) as stages:
        errors.merge(make_events_df(hourly_rows, 0))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(hourly_rows)
    errors.merge(make_events_df(make_hourly_rows([5] * 24), 1))
    assert_same_rows(
        errors.read().select("scored_hours", "bias_mw"), [(24, -2), (24, 3)]
    )


def test_conflict_detection_reads_bounded_rows_per_task(large):
    bronze_df = (
        make_report_df(large, 1, 6000)
        .union(make_report_df(large, 2, 10))
        .union(make_report_df(large, 2, 10))
    )
    with recorded_stages(large) as stages:
        conflicts = find_conflicting_hours(bronze_df).collect()
    assert max_avg_rows_per_task(stages) <= TASK_ROWS
    assert [row[2:] for row in conflicts] == [(2, 1, 2, 2, 2, False)] * 10


@pytest.mark.parametrize("most_exact_keys", [0, 100_000])
def test_read_after_small_upsert_does_not_shuffle_table(
    large, folder, monkeypatch, most_exact_keys
):
    monkeypatch.setattr(partitioned, "MOST_EXACT_KEYS", most_exact_keys)
    table = partitioned.PartitionedTable(
        large, folder, SERIES_SCHEMA, partitioned.by_month("ts"), ["area_id", "ts"]
    )
    initial_rows = make_hourly_rows(range(3000))
    revised_rows = make_hourly_rows([-1, -2]) + make_hourly_rows([-3], area=None)
    table.upsert(frame(large, initial_rows + make_hourly_rows([-9], area=None)))
    table.upsert(frame(large, revised_rows))
    with recorded_stages(large) as stages:
        assert_same_rows(table.read().where("demand_mw < 0"), revised_rows)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert_same_rows(table.read(), initial_rows[2:] + revised_rows)
    with table.touched_by(frame(large, revised_rows[:1]), ["area_id", "ts"]) as scope:
        assert_same_rows(table.lookup(scope), revised_rows[:1])


def test_readings_too_old_for_future_features_are_not_shuffled(large, folder):
    sparse_values = [hour if hour % 5 == 0 else None for hour in range(5000)]
    rows = (
        make_hourly_rows(range(20_000))
        + make_hourly_rows(sparse_values, area=2)
        + make_hourly_rows(range(30), area=3)
    )
    null_rows = [
        (area, ts, None, None)
        for area, ts, *_ in make_hourly_rows(range(5400), area=2)[4900:]
    ]
    batch = make_readings_df(large, to_reading_rows(rows + null_rows))
    table = FutureFeatures(large, folder)
    with recorded_stages(large) as stages:
        table.merge(batch)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 4
    stored_df = table.read()
    assert_same_rows(
        stored_df,
        build_future_features(hourly_series(batch)).select(*stored_df.columns),
    )
