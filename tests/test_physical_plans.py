"""Physical plan checks that guard the scalability of the queries."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_add

from demandlake.operators import panels
from demandlake.operators.features import (
    build_day_ahead_features,
    with_row_based_history,
)
from demandlake.operators.splits import label_splits, build_split_calendar
from demandlake.queries import (
    accuracy,
    dashboard,
    features,
    ingest,
    inputs,
    marts,
    quality,
)
from demandlake.sources.partitioned import PartitionedTable, by_month
from demandlake.sources.scratch import materialize
from tests.helpers import SERIES_SCHEMA, frame, make_hourly_rows

EXPECTED_SHUFFLES = {
    ingest.report_contract_audit: 0,
    ingest.typed_report_rows: 0,
    quality.readings_summary_approx: 1,
    quality.raw_quality_report: 2,
    marts.daily_demand: 2,
    marts.hourly_profile: 2,
    marts.top_peak_hours: 2,
    marts.weekend_shape_gap: 2,
    dashboard.peak_table: 2,
    features.split_summary: 2,
    features.future_features: 2,
    features.clock_lag_features: 2,
    features.day_ahead_features: 3,
    accuracy.seasonal_naive_metrics: 2,
    accuracy.seasonal_naive_forecast: 3,
    accuracy.regression_metrics: 3,
    accuracy.baseline_comparison: 3,
    accuracy.interval_coverage: 3,
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans as if its inputs were too large to broadcast or coalesce."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def get_shuffle_keys(plan):
    """Return the partitioning columns of each executed shuffle, excluding reused exchanges."""
    shuffles = re.findall(r"[-:] Exchange (.*), [A-Z_]+, \[", plan)
    return [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_shuffle_count_and_no_python_or_nested_loops(
    large, awkward_dir, executed_plan, query
):
    plan = executed_plan(query(large, awkward_dir))
    assert len(get_shuffle_keys(plan)) == EXPECTED_SHUFFLES[query]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan)


def test_readings_use_column_pruning_pushdown_and_partial_aggregation(
    large, awkward_dir, executed_plan
):
    plan = executed_plan(marts.daily_demand(large, awkward_dir))
    assert "market_demand_mw" not in plan
    assert (
        "PushedFilters: [IsNotNull(area_id), IsNotNull(ts), IsNotNull(demand_mw)]"
        in plan
    )
    assert "partial_max(struct(ingested_at" in plan


@pytest.mark.parametrize(
    "query",
    [marts.top_peak_hours, features.future_features, accuracy.baseline_comparison],
)
def test_window_group_limit_applies_before_shuffle(
    large, awkward_dir, executed_plan, query
):
    assert re.search(
        "WindowGroupLimit .* Partial", executed_plan(query(large, awkward_dir))
    )


@pytest.mark.parametrize("query", [quality.missing_hours, features.split_summary])
def test_coverage_queries_avoid_hourly_shuffle(
    large, awkward_dir, executed_plan, query
):
    assert ["area_id", "ts"] not in get_shuffle_keys(
        executed_plan(query(large, awkward_dir))
    )


def test_kpi_strip_pushes_down_90_day_filter(large, awkward_dir, executed_plan):
    plan = executed_plan(dashboard.kpi_strip(large, awkward_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts,", plan)
    assert get_shuffle_keys(plan).count(["area_id", "ts"]) == 1
    daily_df = materialize(marts.daily_demand(large, awkward_dir), "daily")
    panel_df = panels.kpi_strip(daily_df, date(2025, 4, 1))
    assert "GreaterThanOrEqual(date,2025-01-01)" in executed_plan(panel_df)


def test_residual_bounds_limit_to_holdout_dates_before_shuffle(
    large, awkward_dir, executed_plan
):
    plan = executed_plan(accuracy.residual_bounds(large, awkward_dir))
    assert re.search("WindowGroupLimit .* 120, Partial", plan)


def test_features_reuse_split_join_shuffle(large, awkward_dir, executed_plan):
    demand_df = inputs.load_demand(large, awkward_dir)
    labelled_df = label_splits(
        demand_df, materialize(build_split_calendar(demand_df), "calendar")
    )
    keys = get_shuffle_keys(executed_plan(build_day_ahead_features(labelled_df)))
    assert sorted(keys) == [
        ["_area", "_year"],
        ["area_id"],
        ["area_id", "ts"],
        ["area_id", "ts"],
    ]


def test_single_long_series_is_spread_across_partitions(large):
    num_hours = 40 * 8760
    start = lit("1986-01-01").cast("timestamp_ntz")
    series_df = large.range(num_hours).select(
        timestamp_add("HOUR", "id", start).alias("ts"), col("id").alias("demand_mw")
    )
    sizes_df = (
        with_row_based_history(series_df, keys=()).groupBy(spark_partition_id()).count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < num_hours / 3


def test_merge_prunes_partitions_to_batch_months(large, folder, executed_plan):
    table = PartitionedTable(
        large, folder, SERIES_SCHEMA, by_month("ts"), ["area_id", "ts"]
    )
    table.upsert(frame(large, make_hourly_rows(range(2000))))
    with table.touched_by(
        frame(large, make_hourly_rows([1])), ["area_id", "ts"]
    ) as scope:
        plan = executed_plan(table.lookup(scope))
    assert re.search(r"PartitionFilters: \[.*year_month#\d+ = 202501", plan)
