"""Output table definitions: names, file formats, schemas and sort order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from demandlake.concurrency import run_concurrently
from demandlake.sources import paths
from demandlake.sources.tables import REPORT_ROWS

_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"ignoreNullFields": False, "mode": "FAILFAST"},
    "parquet": {},
}


@dataclass(frozen=True)
class OutputTable:
    """A table stored as part files in ``<folder>/<name>``.

    If ``order`` is set, each area's rows are written to a single file, sorted by those expressions.
    """

    name: str
    format: str
    schema: str
    order: tuple[str, ...] = ()

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}"

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Overwrite the output's data and schema, and read it back."""
        schema = StructType.fromDDL(self.schema)
        df = df.select(*schema.names).to(schema)
        if self.order:
            df = df.repartition("area_id").sortWithinPartitions(*map(expr, self.order))
        writer = df.write.format(self.format).options(**_FORMAT_OPTIONS[self.format])
        writer.mode("overwrite").save(self.path(folder))
        return self.read(df.sparkSession, folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the output with its declared schema. A malformed record fails the read."""
        reader = spark.read.format(self.format).options(**_FORMAT_OPTIONS[self.format])
        return reader.schema(self.schema).load(self.path(folder))

    def is_complete(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker from a completed write."""
        return paths.exists(spark, f"{self.path(folder)}/_SUCCESS")


_AREA_HOUR_DDL = "area_id BIGINT, ts TIMESTAMP_NTZ"
_ERROR_METRICS_DDL = (
    "STRUCT<mae_mw DOUBLE, rmse_mw DOUBLE, mape_percent DOUBLE, r2 DOUBLE>"
)
_SPLIT_SIZES_DDL = "train_rows BIGINT, validation_rows BIGINT, test_rows BIGINT"

BRONZE = OutputTable("bronze", "parquet", REPORT_ROWS.schema)
SILVER = OutputTable(
    "silver",
    "parquet",
    f"{_AREA_HOUR_DDL}, date DATE, hour INT, market_demand_mw DOUBLE, demand_mw DOUBLE, "
    "source_url STRING",
)
BRONZE_CSV = replace(BRONZE, format="csv")
SILVER_CSV = replace(SILVER, format="csv", order=("area_id", "ts"))

# Rejected inputs and run diagnostics.
REJECTED_FILES = OutputTable(
    "rejected_files",
    "json",
    "file_id BIGINT, area_id BIGINT, source_url STRING, status STRING, reason STRING",
)
QUARANTINE = OutputTable(
    "quarantine", "parquet", f"{REPORT_ROWS.schema}, reason STRING"
)
SILVER_SUMMARY = OutputTable(
    "silver_summary",
    "json",
    "area_id BIGINT, row_count BIGINT, start_timestamp TIMESTAMP_NTZ, "
    "end_timestamp TIMESTAMP_NTZ, missing_demand BIGINT, distinct_timestamps BIGINT",
)
SHORT_HISTORY = OutputTable(
    "short_history_areas",
    "json",
    f"area_id BIGINT, warmup_rows BIGINT, {_SPLIT_SIZES_DDL}",
)

DAILY_DEMAND = OutputTable(
    "daily_demand",
    "csv",
    "area_id BIGINT, date DATE, average_demand_mw DOUBLE, peak_demand_mw DOUBLE, "
    "minimum_demand_mw DOUBLE, total_energy_gwh DOUBLE, hour_of_day INT, load_factor DOUBLE",
    ("area_id", "date"),
)
MONTHLY_DEMAND = OutputTable(
    "monthly_demand",
    "csv",
    "area_id BIGINT, month STRING, average_demand_mw DOUBLE, peak_demand_mw DOUBLE, "
    "total_energy_gwh DOUBLE",
    ("area_id", "month"),
)
HOURLY_PROFILE = OutputTable(
    "hourly_profile",
    "csv",
    "area_id BIGINT, day_type STRING, hour_of_day INT, average_demand_mw DOUBLE, "
    "p90_demand_mw DOUBLE",
    ("area_id", "day_type", "hour_of_day"),
)
TOP_PEAK_HOURS = OutputTable(
    "top_peak_hours",
    "csv",
    f"{_AREA_HOUR_DDL}, position INT, demand_mw DOUBLE, market_demand_mw DOUBLE",
    ("area_id", "position"),
)
FORECAST_EVALUATION = OutputTable(
    "forecast_evaluation",
    "csv",
    f"{_AREA_HOUR_DDL}, demand_mw DOUBLE, predicted_demand_mw DOUBLE, baseline_demand_mw DOUBLE, "
    "lower_90_mw DOUBLE, upper_90_mw DOUBLE, absolute_error_mw DOUBLE",
    ("area_id", "ts"),
)
NEXT_24H_FORECAST = OutputTable(
    "next_24h_forecast",
    "csv",
    f"{_AREA_HOUR_DDL}, forecast_demand_mw DOUBLE, lower_90_mw DOUBLE, upper_90_mw DOUBLE",
    ("area_id", "ts"),
)
FEATURE_IMPORTANCE = OutputTable(
    "feature_importance",
    "csv",
    "area_id BIGINT, feature STRING, rows_used BIGINT, importance_mae DOUBLE",
    ("area_id", "-importance_mae", "feature"),
)
MODEL_METRICS = OutputTable(
    "model_metrics",
    "json",
    f"area_id BIGINT, model {_ERROR_METRICS_DDL}, seasonal_naive_baseline {_ERROR_METRICS_DDL}, "
    f"mae_improvement_percent DOUBLE, {_SPLIT_SIZES_DDL}, "
    "train_end STRING, validation_end STRING, test_end STRING, prediction_interval STRING",
)
DATA_QUALITY_REPORT = OutputTable(
    "data_quality_report",
    "json",
    "area_id BIGINT, row_count BIGINT, start_timestamp STRING, end_timestamp STRING, "
    "duplicate_timestamps BIGINT, missing_timestamps BIGINT, missing_demand BIGINT, "
    "missing_market_demand BIGINT, minimum_demand_mw DOUBLE, maximum_demand_mw DOUBLE",
)

DASHBOARD_OUTPUTS = (
    DAILY_DEMAND,
    MONTHLY_DEMAND,
    HOURLY_PROFILE,
    TOP_PEAK_HOURS,
    FORECAST_EVALUATION,
    NEXT_24H_FORECAST,
    FEATURE_IMPORTANCE,
    MODEL_METRICS,
    DATA_QUALITY_REPORT,
)


def write_all(
    tables: Mapping[OutputTable, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several independent outputs concurrently and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(output.write, df, folder) for output, df in tables.items()]
    return {
        output.name: df for output, df in zip(tables, run_concurrently(spark, *writes))
    }


def load_dashboard_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the nine Gold outputs, keyed by name. Raises if any is missing or incomplete."""
    missing = [
        output.name
        for output in DASHBOARD_OUTPUTS
        if not output.is_complete(spark, folder)
    ]
    if missing:
        raise FileNotFoundError(
            f"{folder} lacks {', '.join(missing)}; run a full refresh first"
        )
    return {output.name: output.read(spark, folder) for output in DASHBOARD_OUTPUTS}
