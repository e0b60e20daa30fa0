"""The four input tables. Their schemas are declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).where("false")


@dataclass(frozen=True)
class InputTable:
    """A Parquet table at ``<data_dir>/<name>.parquet``. ``arrival`` is its arrival time column."""

    name: str
    schema: str
    arrival: str = "ingested_at"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, landing_folder: str, **options: str
    ) -> DataFrame:
        """Stream rows from Parquet files as they arrive in the landing folder."""
        return (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(landing_folder)
        )


# Complete report documents, one row per fetch.
REPORT_FILES = InputTable(
    "report_files",
    "file_id BIGINT, area_id BIGINT, source_url STRING, ingested_at TIMESTAMP_NTZ, body STRING",
)

# Bronze: report lines as raw text.
REPORT_ROWS = InputTable(
    "report_rows",
    "file_id BIGINT, line_no INT, area_id BIGINT, date_text STRING, hour_text STRING, "
    "market_text STRING, demand_text STRING, source_url STRING, ingested_at TIMESTAMP_NTZ",
)

# Typed hourly readings as delivered, including duplicates and revisions.
HOURLY_READINGS = InputTable(
    "hourly_readings",
    "reading_id BIGINT, area_id BIGINT, ts TIMESTAMP_NTZ, demand_mw DOUBLE, "
    "market_demand_mw DOUBLE, ingested_at TIMESTAMP_NTZ",
)

# Day-ahead forecasts as published by each area's operator, including reissues.
OPERATOR_FORECASTS = InputTable(
    "operator_forecasts",
    "run_id BIGINT, area_id BIGINT, issued_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, predicted_mw DOUBLE",
    arrival="issued_at",
)

INPUT_TABLES = (REPORT_FILES, REPORT_ROWS, HOURLY_READINGS, OPERATOR_FORECASTS)
