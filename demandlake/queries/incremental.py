"""Incremental load queries. Each loads the data ingested before a cutoff, then applies the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandlake.operators.series import hourly_series, summarize_reported_days
from demandlake.operators.windows import AREA_DAY_KEY
from demandlake.plans.incremental import (
    BronzeTable,
    DailyMart,
    FeatureTable,
    SilverTable,
)
from demandlake.queries.inputs import DEFAULT_INGEST_CUTOFF, split_by_ingest_time
from demandlake.sources.scratch import create_scratch_folder
from demandlake.sources.tables import HOURLY_READINGS, REPORT_FILES, REPORT_ROWS

_INITIAL, _BATCH = 1, 2


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_INGEST_CUTOFF
) -> DataFrame:
    """Load the pre-cutoff files, then all files twice; the ledger shows the load is idempotent."""
    files = REPORT_FILES.read(spark, data_dir)
    bronze = BronzeTable(spark, create_scratch_folder(spark, "bronze"))
    initial, _ = split_by_ingest_time(files, cutoff)
    for batch in (initial, files, files):
        bronze.load_new(batch)
    return bronze.reconcile()


def silver_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_INGEST_CUTOFF
) -> DataFrame:
    """Upsert newer Bronze lines into Silver and return each row with its change type."""
    initial, batch = split_by_ingest_time(REPORT_ROWS.read(spark, data_dir), cutoff)
    silver = SilverTable(spark, create_scratch_folder(spark, "silver"))
    silver.merge(initial, _INITIAL)
    silver.merge(batch, _BATCH)
    return silver.changes(_BATCH)


def silver_year_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    cutoff: str = "2026-01-10 00:00:00",
) -> DataFrame:
    """Backfill one year of Silver after its annual reports arrive, leaving other years unchanged."""
    bronze = REPORT_ROWS.read(spark, data_dir)
    initial, _ = split_by_ingest_time(bronze, cutoff)
    silver = SilverTable(spark, create_scratch_folder(spark, "silver"))
    silver.merge(initial, _INITIAL)
    silver.backfill_year(bronze, year)
    return silver.read()


def daily_demand_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_INGEST_CUTOFF
) -> DataFrame:
    """Upsert a batch into the daily mart; ``refreshed`` flags the days reported in the batch."""
    initial, batch = split_by_ingest_time(HOURLY_READINGS.read(spark, data_dir), cutoff)
    mart = DailyMart(spark, create_scratch_folder(spark, "daily"))
    mart.merge(initial, _INITIAL)
    mart.merge(batch, _BATCH)
    batch_days = summarize_reported_days(hourly_series(batch)).select(
        *AREA_DAY_KEY, lit(True).alias("refreshed")
    )
    daily = mart.read().drop("load_no").join(batch_days, list(AREA_DAY_KEY), "left")
    return daily.fillna({"refreshed": False})


def feature_table_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_INGEST_CUTOFF
) -> DataFrame:
    """Upsert a batch into the feature table and return the rewritten rows."""
    initial, batch = split_by_ingest_time(HOURLY_READINGS.read(spark, data_dir), cutoff)
    table = FeatureTable(spark, create_scratch_folder(spark, "features"))
    table.merge(initial, _INITIAL)
    table.merge(batch, _BATCH)
    return table.read().where(col("load_no") == _BATCH).drop("load_no")
