"""Sink tables maintained only by streaming jobs. Every ``merge`` is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake.forecasting.forecaster import Forecaster
from demandlake.operators import marts
from demandlake.operators.features import (
    HISTORY_FEATURES,
    WARMUP_ROWS,
    build_future_features,
    get_history_tail,
)
from demandlake.operators.published import scored_hours
from demandlake.operators.quality import merge_quality_partials
from demandlake.operators.scoring import compute_daily_errors
from demandlake.operators.series import (
    hourly_predictions,
    hourly_series,
    filter_recent_readings,
)
from demandlake.operators.windows import (
    AREA_KEY,
    AREA_DAY_KEY,
    AREA_MONTH_KEY,
    top_n_per_group,
)
from demandlake.plans.incremental import HourlyVersionTable
from demandlake.sources import outputs
from demandlake.sources.partitioned import (
    AREA_BUCKETS,
    PartitionedTable,
    TimeLayout,
    partition_by_area,
    by_month,
)
from demandlake.sources.tables import HOURLY_READINGS, OPERATOR_FORECASTS


class QualityMonitor:
    """Data quality report for the raw feed, rolled up from a stream's ``quality_partials``."""

    _PARTIALS = (
        "area_id BIGINT, block BIGINT, row_count BIGINT, hour_count BIGINT, "
        "first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, missing_demand BIGINT, "
        "missing_market_demand BIGINT, minimum_demand_mw DOUBLE, maximum_demand_mw DOUBLE"
    )

    def __init__(self, spark: SparkSession, folder: str, buckets: int = AREA_BUCKETS):
        layout = partition_by_area(buckets)
        report_schema = outputs.DATA_QUALITY_REPORT.schema
        self._partials = PartitionedTable(
            spark, f"{folder}/partials", self._PARTIALS, layout, (*AREA_KEY, "block")
        )
        self._report = PartitionedTable(
            spark, f"{folder}/report", report_schema, layout, AREA_KEY
        )

    def merge(self, partials: DataFrame) -> None:
        """Upsert the totals of changed blocks and recompute the report for the affected areas."""
        self._partials.upsert(partials)
        with self._partials.touched_by(partials, AREA_KEY) as affected_areas:
            self._report.upsert(
                merge_quality_partials(self._partials.lookup(affected_areas))
            )

    def read(self) -> DataFrame:
        return self._report.read()


class PeakHours:
    """The top 25 peak demand hours per area, allowing for revisions that retract a peak.

    The top hours of each area-month are stored as candidates, partitioned by area. Each batch
    re-ranks the affected months, so a displaced hour can re-enter without a full history scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TimeLayout = by_month,
        buckets: int = AREA_BUCKETS,
    ):
        peaks_schema = outputs.TOP_PEAK_HOURS.schema
        area_layout = partition_by_area(buckets)
        self._readings = HourlyVersionTable(spark, f"{folder}/readings", layout)
        self._candidates = PartitionedTable(
            spark,
            f"{folder}/candidates",
            f"{peaks_schema}, year_month INT",
            area_layout,
            AREA_MONTH_KEY,
        )
        self._peaks = PartitionedTable(
            spark, f"{folder}/peaks", peaks_schema, area_layout, AREA_KEY
        )

    def merge(self, readings: DataFrame) -> None:
        """Merge a batch of readings and replace the peak hours of every affected area."""

        def refresh_peaks(hourly_df: DataFrame) -> None:
            monthly_peaks = top_n_per_group(
                hourly_df, AREA_MONTH_KEY, marts.PEAK_HOURS, *marts.peak_demand_order()
            )
            self._candidates.upsert(monthly_peaks)
            with self._candidates.touched_by(hourly_df, AREA_KEY) as affected_areas:
                self._peaks.upsert(
                    marts.top_peak_hours(self._candidates.lookup(affected_areas))
                )

        self._readings.merge(readings, AREA_MONTH_KEY, refresh_peaks)

    def read(self) -> DataFrame:
        return self._peaks.read()


class FutureFeatures:
    """History features for each area's next 24 hours.

    The features depend only on an area's last 191 rows, so that tail is the only state stored.
    Hours are inserted and updated but never deleted, so an evicted row cannot re-enter the tail.
    """

    _COLUMNS = HISTORY_FEATURES

    def __init__(self, spark: SparkSession, folder: str, buckets: int = AREA_BUCKETS):
        layout = partition_by_area(buckets)
        value_fields = ", ".join(f"{name} DOUBLE" for name in self._COLUMNS)
        schema = f"area_id BIGINT, ts TIMESTAMP_NTZ, {value_fields}"
        readings_schema = HOURLY_READINGS.schema
        self._tails = PartitionedTable(
            spark, f"{folder}/tails", readings_schema, layout, AREA_KEY
        )
        self._table = PartitionedTable(
            spark, f"{folder}/next_hours", schema, layout, AREA_KEY
        )

    def merge(self, readings: DataFrame) -> None:
        """Merge a batch of readings and replace the 24 output rows of every area in the batch."""
        with self._tails.touched_by(readings, AREA_KEY) as affected_areas:
            history = self._tails.lookup(affected_areas).unionByName(readings)
            if affected_areas.is_small:
                history = filter_recent_readings(history, WARMUP_ROWS)
            self._tails.upsert(get_history_tail(hourly_series(history)))
            self._table.upsert(self._next_hours(self._tails.lookup(affected_areas)))

    def read(self) -> DataFrame:
        return self._table.read()

    def _next_hours(self, history_tails: DataFrame) -> DataFrame:
        return build_future_features(history_tails)


class LiveForecast(FutureFeatures):
    """24-hour forecasts, with the two main lag features, for each area the forecaster covers."""

    _INPUTS = ("lag_24h", "lag_168h")
    _COLUMNS = (*_INPUTS, "forecast_demand_mw", "lower_90_mw", "upper_90_mw")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecaster: Forecaster,
        buckets: int = AREA_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._forecaster = forecaster

    def _next_hours(self, history_tails: DataFrame) -> DataFrame:
        return self._forecaster.score(
            build_future_features(history_tails), keep=self._INPUTS
        )


class ForecastErrors:
    """Daily error metrics for published forecasts. Forecasts and actuals may arrive in any order."""

    _SCHEMA = (
        "area_id BIGINT, date DATE, scored_hours BIGINT, mae_mw DOUBLE, rmse_mw DOUBLE, "
        "bias_mw DOUBLE"
    )

    def __init__(self, spark: SparkSession, folder: str, layout: TimeLayout = by_month):
        self._readings = HourlyVersionTable(spark, f"{folder}/readings", layout)
        self._forecasts = HourlyVersionTable(
            spark, f"{folder}/forecasts", layout, OPERATOR_FORECASTS, hourly_predictions
        )
        self._table = PartitionedTable(
            spark, f"{folder}/errors", self._SCHEMA, layout("date"), AREA_DAY_KEY
        )

    def merge(self, events: DataFrame) -> None:
        """Merge readings and forecasts, unioned by name, and recompute errors for affected days."""
        self._readings.merge(events.where("demand_mw IS NOT NULL"))
        self._forecasts.merge(events.where("predicted_mw IS NOT NULL"))
        with self._readings.touched_by(events, AREA_DAY_KEY) as affected_days:
            predictions = self._forecasts.lookup(affected_days)
            with self._readings.touched_by(predictions, AREA_DAY_KEY) as predicted_days:
                scored = scored_hours(
                    self._readings.lookup(predicted_days), predictions
                )
                errors = compute_daily_errors(scored).join(
                    affected_days.keys, list(AREA_DAY_KEY), "left_semi"
                )
                self._table.upsert(errors)

    def read(self) -> DataFrame:
        return self._table.read()
