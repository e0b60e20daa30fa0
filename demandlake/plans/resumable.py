"""Resumable refresh from source reports to Gold that can be interrupted at any point.

Each run writes to ``<root>/runs/<run_id>``. Readers use ``get_published_folder`` to locate the
latest complete run, so they never see a mix of old and new marts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators.cleaning import silver_rows
from demandlake.operators.quality import quality_report
from demandlake.operators.reports import DEFAULT_YEARS, ReportLayout, select_reports
from demandlake.plans.gold import MARTS
from demandlake.plans.ingest import screen_reports
from demandlake.sources import outputs, paths
from demandlake.sources.landing import read_reports
from demandlake.sources.outputs import OutputTable


def run_refresh_steps(
    spark: SparkSession,
    source: str,
    root: str,
    run_id: str,
    years: Sequence[int] = DEFAULT_YEARS,
    include_current: bool = True,
    layout: ReportLayout = ReportLayout(),
    strict: bool = False,
) -> Iterator[str]:
    """Write each incomplete output and yield its name, then publish the run.

    Each layer is built from the persisted upstream layer, so a resumed run is consistent even if
    more reports have arrived since it started. Run ids must sort chronologically, as ISO dates do.
    """
    run_folder = f"{root}/runs/{run_id}"

    def build_bronze() -> DataFrame:
        files = select_reports(read_reports(spark, source), years, include_current)
        return screen_reports(files, run_folder, layout, strict)

    def make_step(upstream: OutputTable, transform: Callable[[DataFrame], DataFrame]):
        return lambda: transform(upstream.read(spark, run_folder))

    build_silver = partial(silver_rows, date_format=layout.date_format)
    steps = {
        outputs.BRONZE: build_bronze,
        outputs.SILVER: make_step(outputs.BRONZE, build_silver),
        **{
            mart: make_step(outputs.SILVER, transform)
            for mart, transform in MARTS.items()
        },
        outputs.DATA_QUALITY_REPORT: make_step(outputs.SILVER, quality_report),
    }
    for output, build_df in steps.items():
        if not output.is_complete(spark, run_folder):
            output.write(build_df(), run_folder)
            yield output.name
    paths.write_text(spark, f"{root}/published/{run_id}")


def run_refresh(
    spark: SparkSession, source: str, root: str, run_id: str, **options
) -> list[str]:
    """Run or resume ``run_refresh_steps`` to completion and return the written outputs' names."""
    return list(run_refresh_steps(spark, source, root, run_id, **options))


def get_published_folder(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest complete run."""
    published_run_ids = paths.list_names(spark, f"{root}/published")
    if not published_run_ids:
        raise FileNotFoundError(f"No refresh in {root} is complete")
    return f"{root}/runs/{published_run_ids[-1]}"
