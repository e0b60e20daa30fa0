"""End-to-end runs. Each returns a summary of what it published, read from the stored outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from demandlake.forecasting.training import TrainingRun
from demandlake.operators.cleaning import silver_rows
from demandlake.operators.reports import DEFAULT_YEARS
from demandlake.plans import gold, lakehouse, refresh, resumable
from demandlake.queries import inputs
from demandlake.sources import outputs
from demandlake.sources.catalog import Schema, create_temp_schema
from demandlake.sources.scratch import create_scratch_folder, working_scope
from demandlake.sources.tables import REPORT_FILES, REPORT_ROWS


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    include_current: bool = True,
) -> DataFrame:
    """Build all file outputs and a forecast from reports; return each area's size and accuracy."""
    folder = create_scratch_folder(spark, "refresh")
    return refresh.full_refresh(
        spark, REPORT_FILES.path(data_dir), folder, years, include_current
    )


def lakehouse_refresh(
    spark: SparkSession, data_dir: str, schema: Schema | None = None
) -> DataFrame:
    """Build six catalog tables from reports; return row counts and checksums per table and area."""
    tables = lakehouse.lakehouse_refresh(
        spark,
        REPORT_FILES.path(data_dir),
        schema or create_temp_schema(spark, "lakehouse"),
        create_scratch_folder(spark, "lakehouse-reports"),
    )
    checksum_columns = {
        "silver": "demand_mw",
        "gold_daily": "average_demand_mw",
        "gold_hourly_profile": "average_demand_mw",
        "gold_peak_hours": "demand_mw",
    }
    return _summarize_tables(
        tables,
        "table_name",
        lambda name: [
            F.sum(_column_or_null(checksum_columns.get(name))).alias("demand_sum_mw")
        ],
    )


def gold_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four CSV marts from Bronze; return count, checksum and max per mart and area."""
    series = gold.materialize_series(silver_rows(REPORT_ROWS.read(spark, data_dir)))
    marts = gold.write_marts(series, create_scratch_folder(spark, "marts"))
    sum_and_max_columns = {
        "daily_demand": ("average_demand_mw", "peak_demand_mw"),
        "monthly_demand": ("average_demand_mw", "peak_demand_mw"),
        "hourly_profile": ("average_demand_mw", "p90_demand_mw"),
        "top_peak_hours": ("demand_mw", "demand_mw"),
    }

    def build_aggs(name: str) -> list[Column]:
        sum_col, max_col = sum_and_max_columns[name]
        return [
            F.sum(sum_col).alias("demand_sum_mw"),
            F.max(max_col).alias("highest_mw"),
        ]

    return _summarize_tables(marts, "mart", build_aggs)


def sql_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    schema: Schema | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the Gold tables and run the five SQL panels; return a checksum per panel and area."""
    schema = schema or create_temp_schema(spark, "dashboard")
    with working_scope():
        training = TrainingRun(gold.materialize_series(inputs.series(spark, data_dir)))
        lakehouse.publish_dashboard_tables(training, schema)
    checksum_columns = {
        "kpi_strip": "peak_demand_mw",
        "daily_trend": "peak_demand_mw",
        "load_shape": "average_demand_mw",
        "highest_hours": "demand_mw",
    }
    return _summarize_tables(
        lakehouse.query_dashboard_panels(spark, schema, as_of),
        "panel",
        lambda name: [
            F.sum(_column_or_null(checksum_columns.get(name))).alias("value_sum")
        ],
    )


def dashboard_outputs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reload the nine dashboard files; return count and time range per file and area."""
    time_columns = {
        "daily_demand": "date",
        "top_peak_hours": "ts",
        "forecast_evaluation": "ts",
        "next_24h_forecast": "ts",
    }

    def build_aggs(name: str) -> list[Column]:
        time_col = _column_or_null(time_columns.get(name), "timestamp_ntz")
        return [F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")]

    return _summarize_tables(
        _write_gold(spark, data_dir, create_scratch_folder(spark, "gold")),
        "output_name",
        build_aggs,
    )


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's four headline tiles as text, using the model's own stored forecast."""
    folder = create_scratch_folder(spark, "gold")
    _write_gold(spark, data_dir, folder)
    return gold.load_dashboard_views(spark, folder)["headlines"]


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh after its first mart, resume it, and return the published daily mart."""
    source = REPORT_FILES.path(data_dir)
    root = create_scratch_folder(spark, "restart")
    run_id = "drill"
    for completed_step in resumable.run_refresh_steps(spark, source, root, run_id):
        if completed_step == outputs.DAILY_DEMAND.name:
            break
    resumable.run_refresh(spark, source, root, run_id)
    return outputs.DAILY_DEMAND.read(spark, resumable.get_published_folder(spark, root))


@working_scope()
def _write_gold(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    return gold.write_gold(
        TrainingRun(gold.materialize_series(inputs.series(spark, data_dir))), folder
    )


def _summarize_tables(
    tables: Mapping[str, DataFrame],
    label_col: str,
    build_aggs: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return ``row_count`` and aggregates per table and area, naming the table in ``label_col``."""
    summaries = (
        df.groupBy("area_id")
        .agg(count("*").alias("row_count"), *build_aggs(name))
        .select(lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _column_or_null(name: str | None, data_type: str = "double") -> Column:
    return (col(name) if name else lit(None)).cast(data_type)
