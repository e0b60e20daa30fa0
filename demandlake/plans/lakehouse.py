"""End-to-end pipeline that writes catalog tables, and the SQL dashboard that queries them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.training import TrainingRun
from demandlake.functions.parsing import ISO_DATE
from demandlake.operators import marts
from demandlake.operators.cleaning import INGEST_PRECEDENCE, SILVER_COLUMNS, silver_rows
from demandlake.operators.layout import repartition_by_area_year
from demandlake.operators.panels import PANEL_SOURCES, get_panel_sql
from demandlake.operators.quality import silver_summary
from demandlake.operators.reports import DEFAULT_YEARS, ReportLayout, select_reports
from demandlake.operators.splits import Holdout
from demandlake.plans.gold import write_short_history_report
from demandlake.plans.ingest import screen_reports
from demandlake.sources import outputs
from demandlake.sources.catalog import Schema
from demandlake.sources.landing import read_reports
from demandlake.sources.scratch import working_scope


@working_scope()
def lakehouse_refresh(
    spark: SparkSession,
    source: str,
    schema: Schema,
    report_folder: str,
    years: Sequence[int] = DEFAULT_YEARS,
    include_current: bool = True,
    *,
    layout: ReportLayout = ReportLayout(),
    strict: bool = False,
    boosting: Boosting = Boosting(),
    holdout: Holdout = Holdout(),
) -> dict[str, DataFrame]:
    """Rebuild the six catalog tables from the reports in ``source`` and return them by name.

    Unlike the file-based pipeline, this keeps the most recently ingested line for each hour, uses
    an approximate p90 for the load shape and retains lineage columns for the peak hours. Rejected
    files, the Silver summary, areas with insufficient history and the model's test metrics are
    written to ``report_folder``.
    """
    files = select_reports(read_reports(spark, source), years, include_current)
    bronze = schema.publish(
        screen_reports(files, report_folder, layout, strict), "bronze"
    )
    silver = publish_silver(bronze, schema, layout.date_format)
    outputs.SILVER_SUMMARY.write(silver_summary(silver), report_folder)

    training_run = TrainingRun(silver, boosting, holdout)
    write_short_history_report(training_run.calendar, report_folder)
    gold_tables = {
        "gold_daily": marts.daily_demand(silver).drop("hour_of_day"),
        "gold_hourly_profile": marts.hourly_profile(silver, exact=False),
        "gold_peak_hours": marts.get_top_demand_rows(silver).drop("position"),
        "gold_forecast": training_run.forecast(),
    }
    outputs.MODEL_METRICS.write(training_run.nested_metrics(), report_folder)
    return {"bronze": bronze, "silver": silver, **schema.publish_all(gold_tables)}


def publish_silver(
    bronze: DataFrame, schema: Schema, date_format: str = ISO_DATE
) -> DataFrame:
    """Overwrite the ``silver`` table, keeping each hour's most recently ingested valid line."""
    silver = silver_rows(bronze, INGEST_PRECEDENCE, date_format).select(
        *SILVER_COLUMNS, "ingested_at"
    )
    return schema.publish(repartition_by_area_year(silver), "silver")


def publish_dashboard_tables(
    training_run: TrainingRun, schema: Schema
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's four Gold tables from a training run and its demand series."""
    series = training_run.series
    gold_tables = {
        "gold_daily": marts.daily_demand(series),
        "gold_hourly_profile": marts.hourly_profile(series),
        "gold_peak_hours": marts.top_peak_hours(series),
        "gold_forecast": training_run.forecast(),
    }
    return schema.publish_all(gold_tables)


def get_dashboard_sql(schema: Schema) -> dict[str, str]:
    """Return the SQL for the five panels over the schema's Gold tables, keyed by panel name."""
    return {
        panel: get_panel_sql(panel, schema.qualified(table))
        for panel, table in PANEL_SOURCES.items()
    }


def query_dashboard_panels(
    spark: SparkSession, schema: Schema, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Run the five panel queries on the published tables. ``as_of`` defaults to their latest date."""
    return {
        panel: spark.sql(statement, args={"as_of": as_of})
        for panel, statement in get_dashboard_sql(schema).items()
    }
