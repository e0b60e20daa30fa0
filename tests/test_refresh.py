"""End-to-end tests of the refresh jobs, starting from a landing directory of reports."""

from itertools import islice
from pathlib import Path

import pytest

from demandlake import cli
from demandlake.plans import resumable
from demandlake.plans.gold import load_dashboard_views
from demandlake.queries import refreshes
from demandlake.sources import outputs
from tests.helpers import (
    assert_same_rows,
    make_hourly_rows,
    write_report_files,
    list_part_files,
    make_report_text,
    collect_sorted_rows,
    make_seasonal_demand,
    fetch_sql_records,
)

LONG_SERIES = make_hourly_rows(make_seasonal_demand(170 * 24 + 10), area=1)
SHORT_SERIES = make_hourly_rows(make_seasonal_demand(100), area=2)
LAST_HOUR = LONG_SERIES[-1][1]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_report_files(
        tmp_path_factory.mktemp("landing"),
        {
            "area_id=1/hourly_2025.csv": make_report_text(LONG_SERIES[:-50]),
            "area_id=1/hourly.csv": make_report_text(LONG_SERIES[-100:]),
            "area_id=2/hourly.csv": make_report_text(SHORT_SERIES),
            "area_id=2/hourly_2024.csv": "Service unavailable",
        },
    )


def test_dashboard_rejects_missing_and_partially_written_outputs(spark, tmp_path):
    success_markers = {
        f"{output.name}/_SUCCESS": "" for output in outputs.DASHBOARD_OUTPUTS[2:]
    }
    output_dir = write_report_files(
        tmp_path, {**success_markers, "monthly_demand/part-0.csv": ""}
    )
    with pytest.raises(FileNotFoundError, match="lacks daily_demand, monthly_demand;"):
        outputs.load_dashboard_outputs(spark, output_dir)


def test_full_refresh_summary_on_sample_reports(spark, sample_dir):
    summary_df = refreshes.full_refresh(spark, sample_dir)
    quality_records = fetch_sql_records(
        "quality_report", sample_dir, "reports_to_silver"
    )
    assert_same_rows(
        summary_df.select("area_id", "data_rows", "data_cutoff"),
        [
            (area["area_id"], area["row_count"], area["end_timestamp"])
            for area in quality_records
        ],
    )
    split_records = fetch_sql_records("split_summary", sample_dir, "reports_to_silver")
    assert_same_rows(
        summary_df.selectExpr("area_id", "next_forecast_start IS NOT NULL"),
        [(area["area_id"], area["enough_history"]) for area in split_records],
    )
    improvements = [
        pct
        for (pct,) in collect_sorted_rows(summary_df, "mae_improvement_percent")
        if pct is not None
    ]
    assert sum(pct > 0 for pct in improvements) > len(improvements) / 2


def test_strict_refresh_command_exits_with_rejection_reason(spark, landing, folder):
    with pytest.raises(SystemExit, match="hourly_2024.csv: no line starts with"):
        cli.main(["refresh", landing, folder, "--strict"])


def test_interrupted_refresh_is_unpublished_and_resumable(
    spark, landing, folder, capsys
):
    def run_first_three_steps(run_id):
        return list(
            islice(resumable.run_refresh_steps(spark, landing, folder, run_id), 3)
        )

    assert run_first_three_steps("a") == ["bronze", "silver", "daily_demand"]
    with pytest.raises(FileNotFoundError):
        resumable.get_published_folder(spark, folder)
    completed_files = list_part_files(folder)
    write_report_files(
        Path(folder), {"runs/a/monthly_demand/part-broken.csv": "half a fi"}
    )

    resumed_steps = resumable.run_refresh(spark, "no longer needed", folder, "a")
    assert resumed_steps == [
        "monthly_demand",
        "hourly_profile",
        "top_peak_hours",
        "data_quality_report",
    ]
    assert set(completed_files) <= set(list_part_files(folder))
    resumed_dir = resumable.get_published_folder(spark, folder)

    cli.main(["resumable", landing, folder, "--run-id", "b"])
    assert len(capsys.readouterr().out.split(",")) == 7
    run_first_three_steps("c")
    uninterrupted_dir = resumable.get_published_folder(spark, folder)
    assert uninterrupted_dir.endswith("/b")
    for output in (
        *outputs.DASHBOARD_OUTPUTS[:4],
        outputs.DATA_QUALITY_REPORT,
        outputs.SILVER,
    ):
        assert_same_rows(
            output.read(spark, resumed_dir), output.read(spark, uninterrupted_dir)
        )
