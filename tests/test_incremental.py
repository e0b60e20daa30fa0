"""Test that incremental loads match a full rebuild, are idempotent and recover from failures."""

import random
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from demandlake.operators.features import build_day_ahead_features
from demandlake.operators.series import hourly_series
from demandlake.plans.incremental import (
    BronzeTable,
    DailyMart,
    FeatureTable,
    SilverTable,
)
from demandlake.sources import paths
from demandlake.sources.partitioned import by_day, by_month
from demandlake.sources.tables import REPORT_FILES
from tests.helpers import (
    DAY,
    REPORT_HEADER,
    HOUR,
    START,
    assert_same_rows,
    make_bronze_df,
    to_reading_rows,
    frame,
    make_hourly_rows,
    make_bronze_line,
    list_part_files,
    make_readings_df,
    count_parquet_rows,
    collect_sorted_rows,
)

parametrize_layouts = pytest.mark.parametrize("layout", [by_month, by_day])


def die(*_):
    raise ConnectionError


def test_interrupted_bronze_load_does_not_duplicate_lines(spark, folder, monkeypatch):
    def make_report_files_df(*file_ids):
        bodies = {1: f"{REPORT_HEADER}\na\nb", 2: f"{REPORT_HEADER}\na\nb", 3: None}
        rows = [(file_id, 1, "r.csv", START, bodies[file_id]) for file_id in file_ids]
        return frame(spark, rows, REPORT_FILES.schema)

    table = BronzeTable(spark, folder)
    table.load_new(make_report_files_df())
    table.load_new(make_report_files_df(1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(paths, "write_text", die)
        table.load_new(make_report_files_df(1, 2))
    assert collect_sorted_rows(table.read(), "file_id") == [(1,), (1,)]

    for _ in range(2):
        table.load_new(make_report_files_df(1, 2, 3))
    reconciliation = collect_sorted_rows(table.reconcile().drop("area_id"))
    assert reconciliation == [(1, 2, True, 2), (2, 3, True, 2), (3, 3, False, 0)]
    assert collect_sorted_rows(table.rejected_files(), "file_id", "status") == [
        (3, "no_header")
    ]


@parametrize_layouts
def test_silver_merge_respects_precedence_and_is_idempotent(spark, folder, layout):
    table = SilverTable(spark, folder, layout)
    table.merge(
        make_bronze_df(
            spark,
            make_bronze_line(hour="1", url="r_2025.csv"),
            make_bronze_line(hour="2"),
            make_bronze_line(hour="3"),
        ),
        1,
    )
    batch = make_bronze_df(
        spark, *[make_bronze_line(hour=hour, demand="9") for hour in "124"], file_id=2
    )
    table.merge(batch, 2)
    files_before = list_part_files(folder)
    table.merge(batch, 3)
    assert list_part_files(folder) == files_before
    assert collect_sorted_rows(table.changes(2), "hour", "demand_mw", "change") == [
        (1, 1, "kept"),
        (2, 9, "updated"),
        (3, 1, "kept"),
        (4, 9, "inserted"),
    ]


@parametrize_layouts
def test_backfill_overwrites_only_target_year(spark, folder, layout):
    table = SilverTable(spark, folder, layout)
    table.merge(
        make_bronze_df(
            spark,
            make_bronze_line("2024-12-31"),
            make_bronze_line("2025-01-01"),
            make_bronze_line("2025-06-01"),
        ),
        1,
    )
    other_year_files = list_part_files(f"{folder}/data/year=2024")
    restated_df = make_bronze_df(
        spark,
        *[make_bronze_line(day, demand="9") for day in ("2024-12-31", " 2025-01-01")],
    )
    for _ in range(2):
        table.backfill_year(restated_df, 2025)
        assert collect_sorted_rows(table.read(), "ts", "demand_mw") == [
            (START - DAY, 1),
            (START, 9),
        ]
    assert list_part_files(f"{folder}/data/year=2024") == other_year_files != []


@pytest.mark.parametrize("stage", ["write", "swap"])
def test_failed_backfill_preserves_existing_data(spark, folder, monkeypatch, stage):
    table = SilverTable(spark, folder)
    table.merge(
        make_bronze_df(
            spark, make_bronze_line("2025-01-01"), make_bronze_line("2025-06-01")
        ),
        1,
    )
    rows_before = collect_sorted_rows(table.read())
    files_before = list_part_files(folder)
    write_parquet = DataFrameWriter.parquet
    write_text = paths.write_text

    def fail_during_write(writer, *args, **kwargs):
        write_parquet(writer, *args, **kwargs)
        for part_file in {*list_part_files(folder)} - {*files_before}:
            part_file.write_bytes(b"cut off")
        die()

    def fail_during_swap(session, path, text):
        write_text(session, path, text[:20])
        die()

    restated_df = make_bronze_df(spark, make_bronze_line("2025-01-01", demand="9"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        if stage == "write":
            patch.setattr(DataFrameWriter, "parquet", fail_during_write)
        else:
            patch.setattr(paths, "write_text", fail_during_swap)
        table.backfill_year(restated_df, 2025)
    reopened = SilverTable(spark, folder)
    assert collect_sorted_rows(reopened.read()) == rows_before
    reopened.backfill_year(restated_df, 2025)
    assert collect_sorted_rows(reopened.read(), "ts", "demand_mw") == [(START, 9)]
    reopened.merge(make_bronze_df(spark, make_bronze_line("2025-06-02", demand="7")), 2)
    assert collect_sorted_rows(reopened.read(), "demand_mw") == [(7,), (9,)]


def test_revising_one_area_writes_only_changed_rows(spark, folder):
    mart = DailyMart(spark, folder)
    initial_rows = to_reading_rows(
        [row for area in range(20) for row in make_hourly_rows(range(240), area=area)]
    )
    mart.merge(make_readings_df(spark, initial_rows), 1)
    files_before = set(list_part_files(folder))
    mart.merge(
        make_readings_df(
            spark, initial_rows + to_reading_rows(make_hourly_rows([999]), version=1)
        ),
        2,
    )
    files_after = set(list_part_files(folder))
    assert files_before < files_after
    assert [
        count_parquet_rows([part_file]) for part_file in files_after - files_before
    ] == [1, 1]


def test_batch_can_be_retried_after_failure_between_writes(spark, folder, monkeypatch):
    mart = DailyMart(spark, folder)
    write_text = paths.write_text
    mart.merge(make_readings_df(spark, to_reading_rows(make_hourly_rows([5, 9]))), 1)
    revision_df = make_readings_df(
        spark, to_reading_rows(make_hourly_rows([None, 1]), version=1)
    )

    def fail_on_readings_commit(session, path, text):
        (die if "/readings/" in path else write_text)(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(paths, "write_text", fail_on_readings_commit)
        mart.merge(revision_df, 2)
    mart.merge(revision_df, 2)
    mart.merge(
        make_readings_df(
            spark, to_reading_rows(make_hourly_rows([None, None, 3]), version=2)
        ),
        3,
    )
    assert collect_sorted_rows(mart.read(), "average_demand_mw", "peak_demand_mw") == [
        (3, 5)
    ]


@parametrize_layouts
def test_revision_can_lower_daily_peak(spark, folder, layout):
    mart = DailyMart(spark, folder, layout)
    mart.merge(
        make_readings_df(
            spark,
            to_reading_rows(
                make_hourly_rows([5, 9, 7]) + make_hourly_rows([3], start=START + DAY)
            ),
        ),
        1,
    )
    batch = make_readings_df(
        spark,
        to_reading_rows(
            [*make_hourly_rows([None, 1]), (1, START + DAY, None, 1)], version=1
        ),
    )
    mart.merge(batch, 2)
    files_before = list_part_files(folder)
    mart.merge(batch, 3)
    assert list_part_files(folder) == files_before
    daily_rows = collect_sorted_rows(
        mart.read(), "date", "peak_demand_mw", "hour_of_day", "load_no"
    )
    assert [row[1:] for row in daily_rows] == [(7, 2, 2), (3, 0, 1)]


def test_feature_merge_rewrites_only_affected_rows(spark, folder):
    rng = random.Random(3)
    start = datetime(2024, 7, 1)
    dense_rows = make_hourly_rows(
        [rng.randint(1, 999) for _ in range(9000)], start=start
    )
    sparse_rows = [
        (2, start + 61 * n * HOUR, rng.randint(1, 999), None) for n in range(1200)
    ]
    late_rows = [dense_rows.pop(4400), sparse_rows.pop(300), sparse_rows.pop(0)]
    revised_rows = [
        (*row[:2], 5000, None) for row in (dense_rows[7000], sparse_rows[900])
    ]
    initial_rows = to_reading_rows(dense_rows + sparse_rows, 1)
    batch = to_reading_rows(late_rows + revised_rows + make_hourly_rows([1], area=3), 2)
    stale_rows = to_reading_rows([(*dense_rows[100][:2], -1, None)], 0)

    table = FeatureTable(spark, folder)
    table.merge(make_readings_df(spark, initial_rows), 1)
    table.merge(make_readings_df(spark, batch + stale_rows), 2)
    series = hourly_series(make_readings_df(spark, initial_rows + batch)).select(
        "area_id", "ts", "demand_mw"
    )
    assert_same_rows(table.read().drop("load_no"), build_day_ahead_features(series))
    assert table.read().where("load_no = 2").count() == 5 * 192 + 1

    files_before = list_part_files(folder)
    table.merge(make_readings_df(spark, batch), 3)
    assert list_part_files(folder) == files_before


def test_revised_hour_writes_only_affected_rows_with_daily_partitions(spark, folder):
    values = list(range(30 * 24))
    table = FeatureTable(spark, folder, by_day)
    table.merge(make_readings_df(spark, to_reading_rows(make_hourly_rows(values))), 1)
    files_before = set(list_part_files(f"{folder}/data"))
    values[250] = -1
    table.merge(
        make_readings_df(
            spark, to_reading_rows(make_hourly_rows(values)[250:251], version=1)
        ),
        2,
    )
    new_files = set(list_part_files(f"{folder}/data")) - files_before
    assert (len(new_files), count_parquet_rows(new_files)) == (9, 192)
    expected = build_day_ahead_features(
        frame(spark, make_hourly_rows(values)).drop("market_demand_mw")
    )
    assert_same_rows(table.read().drop("load_no"), expected)
