"""Data quality and completeness queries for the hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import dashboard, quality, sketches
from demandlake.operators.series import hourly_series
from demandlake.queries import inputs
from demandlake.sources import outputs
from demandlake.sources.scratch import create_scratch_folder
from demandlake.sources.tables import HOURLY_READINGS


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each area's row count, time span, gaps, nulls and demand range after cleaning as JSON."""
    report = quality.quality_report(inputs.series(spark, data_dir))
    return outputs.DATA_QUALITY_REPORT.write(
        report, create_scratch_folder(spark, "quality")
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics on the raw readings, including duplicates and null demand."""
    return quality.quality_report(HOURLY_READINGS.read(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four labelled quality checks per area, formatted for display."""
    return dashboard.quality_checks(
        quality.quality_report(inputs.series(spark, data_dir))
    )


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's time range and its lag in hours behind the most up-to-date area."""
    return dashboard.data_coverage(
        quality.quality_report(inputs.series(spark, data_dir))
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each area's missing hours. Gaps are reported but never imputed."""
    return quality.missing_hours(inputs.load_demand(spark, data_dir))


def outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive missing hours into spans to distinguish isolated gaps from long outages."""
    readings = HOURLY_READINGS.read(spark, data_dir).drop("market_demand_mw")
    return quality.outage_spans(readings, hourly_series)


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often gaps make the 24, 48 and 168-row lags span more than that many hours."""
    return quality.lag_alignment(inputs.load_demand(spark, data_dir))


def readings_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw feed's duplication and demand distribution by month in a single pass."""
    return sketches.summarize_feed_by_month(HOURLY_READINGS.read(spark, data_dir))
