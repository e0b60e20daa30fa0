"""Queries that ingest reports into Bronze and Silver, with file-level and line-level audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import cleaning, quality, reports
from demandlake.plans import ingest, lakehouse
from demandlake.sources import outputs
from demandlake.sources.catalog import create_temp_schema
from demandlake.sources.scratch import create_scratch_folder
from demandlake.sources.tables import REPORT_FILES, REPORT_ROWS


def report_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for a header and both measure columns before loading."""
    return reports.audit_reports(REPORT_FILES.read(spark, data_dir))


def report_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which annual and current reports are present and valid for each area."""
    return reports.check_report_set(REPORT_FILES.read(spark, data_dir))


def bronze_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write the raw lines of all valid reports to Bronze, with source file lineage."""
    folder = create_scratch_folder(spark, "bronze")
    return ingest.ingest_bronze(
        spark, REPORT_FILES.path(data_dir), folder, strict=strict
    )


def reports_to_silver(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = reports.DEFAULT_YEARS,
    include_current: bool = True,
) -> DataFrame:
    """Clean the selected reports and write a Silver table with one row per area and hour."""
    folder = create_scratch_folder(spark, "silver")
    return ingest.load_silver(
        spark, REPORT_FILES.path(data_dir), folder, years, include_current
    )


def typed_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every Bronze line into typed columns, with nulls for unparseable values."""
    return cleaning.parse_lines(REPORT_ROWS.read(spark, data_dir)).select(
        "file_id",
        "line_no",
        "area_id",
        "date",
        "hour",
        *cleaning.MEASURES,
        "source_url",
    )


def rejected_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines rejected during cleaning to a quarantine table for review."""
    rejected = cleaning.get_rejected_lines(REPORT_ROWS.read(spark, data_dir))
    return outputs.QUARANTINE.write(
        rejected, create_scratch_folder(spark, "quarantine")
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from Bronze, giving annual reports precedence over the current report."""
    return ingest.refresh_silver(
        REPORT_ROWS.read(spark, data_dir), create_scratch_folder(spark, "silver")
    )


def silver_latest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver as a catalog table, giving precedence to the most recently ingested line."""
    bronze = REPORT_ROWS.read(spark, data_dir)
    return lakehouse.publish_silver(bronze, create_temp_schema(spark, "silver"))


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Silver per area to verify that hours are unique and demand is non-null."""
    return quality.silver_summary(
        cleaning.silver_rows(REPORT_ROWS.read(spark, data_dir))
    )


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each source URL that are invalid, superseded or retained in Silver."""
    return cleaning.source_lineage(REPORT_ROWS.read(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with conflicting reports and flag whether the precedence rule affects the result."""
    return cleaning.find_conflicting_hours(REPORT_ROWS.read(spark, data_dir))
