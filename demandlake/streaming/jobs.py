"""Structured Streaming job definitions.

The functions connect any stream to a sink table and return the writer, leaving the checkpoint and
trigger to the caller. The ``StreamJob`` constants configure all of this for Parquet file sources.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandlake.forecasting.forecaster import Forecaster
from demandlake.operators.quality import quality_partials
from demandlake.plans.incremental import BronzeTable, DailyMart, SilverTable
from demandlake.sources.partitioned import AREA_BUCKETS, TimeLayout, by_month
from demandlake.sources.scratch import cached
from demandlake.sources.tables import (
    HOURLY_READINGS,
    OPERATOR_FORECASTS,
    REPORT_FILES,
    REPORT_ROWS,
    InputTable,
)
from demandlake.streaming.sinks import (
    ForecastErrors,
    FutureFeatures,
    LiveForecast,
    PeakHours,
    QualityMonitor,
)


def ingest_reports(files: DataFrame, bronze: BronzeTable) -> DataStreamWriter:
    """Append new report lines to bronze. Rejected files are recorded without failing the stream."""
    return files.writeStream.foreachBatch(lambda batch_df, _: bronze.load_new(batch_df))


def merge_loads(rows: DataFrame, table: SilverTable | DailyMart) -> DataStreamWriter:
    """Merge each micro-batch as one incremental load, including late and revised rows."""
    return rows.writeStream.foreachBatch(table.merge)


def renew_areas(
    readings: DataFrame, table: PeakHours | FutureFeatures
) -> DataStreamWriter:
    """Refresh the peak hours, future features or forecast of every area with new readings."""
    return readings.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df))


def monitor_quality(readings: DataFrame, monitor: QualityMonitor) -> DataStreamWriter:
    """Maintain running counts of rows, duplicates, nulls and missing hours.

    Incrementing counts is not idempotent, so they are kept in Spark's checkpointed state and the
    sink only receives totals.
    """

    def write_batch(partials: DataFrame, _: int) -> None:
        with cached(partials.repartition("area_id")) as updated_partials:
            monitor.merge(updated_partials)

    return (
        quality_partials(readings)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )


def track_forecast_errors(
    readings: DataFrame, forecasts: DataFrame, errors: ForecastErrors
) -> DataStreamWriter:
    """Match forecasts to actuals in the sink, as a stream-stream join can't retract revised matches."""
    events = readings.unionByName(forecasts, allowMissingColumns=True)
    return events.writeStream.foreachBatch(lambda batch_df, _: errors.merge(batch_df))


class StoredTable(Protocol):
    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class Sizing:
    """Table partitioning and micro-batch size limits for a job.

    ``layout`` and ``buckets`` are persisted with a table and must not change. At most one batch
    limit may be set, and it can change between runs.
    """

    layout: TimeLayout = by_month
    buckets: int = AREA_BUCKETS
    batch_files: int | None = None
    batch_bytes: int | None = None

    def source_options(self) -> dict[str, str]:
        limits = {
            "maxFilesPerTrigger": self.batch_files,
            "maxBytesPerTrigger": self.batch_bytes,
        }
        return {
            option: str(limit) for option, limit in limits.items() if limit is not None
        }


@dataclass(frozen=True)
class StreamJob:
    """A job that streams Parquet files under ``<landing_dir>/<input name>`` into a sink table.

    ``sized_by`` lists the ``Sizing`` fields that are passed to ``open_table``.
    """

    inputs: tuple[InputTable, ...]
    open_table: Callable[..., StoredTable]
    connect: Callable[..., DataStreamWriter]
    sized_by: tuple[str, ...] = ()

    def start(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        interval: str | None = None,
        sizing: Sizing = Sizing(),
        suffix: str = "",
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process available data and stop.

        ``suffix`` is appended to each input folder name, e.g. ``.parquet`` for stored tables.
        """
        options = {"recursiveFileLookup": "true", **sizing.source_options()}
        streams = [
            table.read_stream(spark, f"{landing_dir}/{table.name}{suffix}", **options)
            for table in self.inputs
        ]
        writer = self.connect(*streams, self._table(spark, folder, sizing))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )

    def read(
        self, spark: SparkSession, folder: str, sizing: Sizing = Sizing()
    ) -> DataFrame:
        """Read the sink table as of the latest micro-batch."""
        return self._table(spark, folder, sizing).read()

    def _table(self, spark: SparkSession, folder: str, sizing: Sizing) -> StoredTable:
        return self.open_table(
            spark, folder, *(getattr(sizing, name) for name in self.sized_by)
        )


_READINGS_INPUTS = (HOURLY_READINGS,)

BRONZE = StreamJob((REPORT_FILES,), BronzeTable, ingest_reports)
SILVER = StreamJob((REPORT_ROWS,), SilverTable, merge_loads, ("layout",))
DAILY_DEMAND = StreamJob(_READINGS_INPUTS, DailyMart, merge_loads, ("layout",))
QUALITY = StreamJob(_READINGS_INPUTS, QualityMonitor, monitor_quality, ("buckets",))
PEAK_HOURS = StreamJob(_READINGS_INPUTS, PeakHours, renew_areas, ("layout", "buckets"))
FUTURE_FEATURES = StreamJob(_READINGS_INPUTS, FutureFeatures, renew_areas, ("buckets",))
FORECAST_ERRORS = StreamJob(
    (HOURLY_READINGS, OPERATOR_FORECASTS),
    ForecastErrors,
    track_forecast_errors,
    ("layout",),
)


def create_live_forecast_job(forecaster_folder: str) -> StreamJob:
    """Create a job that serves a saved forecaster, reloading it each time the job starts."""

    def open_table(spark: SparkSession, folder: str, buckets: int) -> LiveForecast:
        return LiveForecast(
            spark, folder, Forecaster.load(spark, forecaster_folder), buckets
        )

    return StreamJob(_READINGS_INPUTS, open_table, renew_areas, ("buckets",))
