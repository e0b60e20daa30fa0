"""Write the Gold outputs and build the dashboard views from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandlake.concurrency import run_concurrently
from demandlake.forecasting.training import TrainingRun
from demandlake.operators import dashboard, marts
from demandlake.operators.layout import repartition_by_area_year
from demandlake.operators.quality import quality_report
from demandlake.operators.windows import AREA_HOUR_KEY
from demandlake.sources import outputs
from demandlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MARTS = {
    outputs.DAILY_DEMAND: marts.daily_demand,
    outputs.MONTHLY_DEMAND: marts.monthly_demand,
    outputs.HOURLY_PROFILE: marts.hourly_profile,
    outputs.TOP_PEAK_HOURS: marts.top_peak_hours,
}


def materialize_series(series: DataFrame) -> DataFrame:
    """Materialize a series so that downstream consumers do not each repeat the input cleaning."""
    hourly_df = series.select(*AREA_HOUR_KEY, "demand_mw", "market_demand_mw")
    return materialize(repartition_by_area_year(hourly_df), "series")


def write_marts(series: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the four marts and return them read back from storage, keyed by name."""
    return outputs.write_all(
        {output: build(series) for output, build in MARTS.items()}, folder
    )


def write_short_history_report(calendar: DataFrame, folder: str) -> None:
    """Write the areas in a split calendar that have too little history to forecast."""
    area_count = outputs.SHORT_HISTORY.write(
        calendar.where(~col("enough_history")), folder
    ).count()
    if area_count:
        report_path = outputs.SHORT_HISTORY.path(folder)
        log.warning(
            "%d area(s) have too little history to forecast, see %s",
            area_count,
            report_path,
        )


def write_training_results(training_run: TrainingRun, folder: str) -> None:
    """Write a training run's evaluation, feature importance and metrics, and save its forecaster.

    Raises ``NotEnoughHistory`` if no area has enough history.
    """
    write_short_history_report(training_run.calendar, folder)
    training_run.require_history()
    _write_model_outputs(training_run, folder, {})


def write_gold(training_run: TrainingRun, folder: str) -> dict[str, DataFrame]:
    """Write all nine dashboard outputs for a training run's series, and load them back.

    The marts are written concurrently with model training. If no area has enough history, the model
    outputs are empty.
    """
    series = training_run.series
    series_outputs = {
        **{output: build(series) for output, build in MARTS.items()},
        outputs.DATA_QUALITY_REPORT: quality_report(series),
    }

    def train_and_write() -> None:
        write_short_history_report(training_run.calendar, folder)
        _write_model_outputs(
            training_run, folder, {outputs.NEXT_24H_FORECAST: training_run.forecast()}
        )

    run_concurrently(
        series.sparkSession,
        train_and_write,
        lambda: outputs.write_all(series_outputs, folder),
    )
    return outputs.load_dashboard_outputs(series.sparkSession, folder)


def load_dashboard_views(
    spark: SparkSession, folder: str, evaluation_days: int = 14
) -> dict[str, DataFrame]:
    """Build all dashboard views, keyed by name, using only the nine stored outputs."""
    gold = outputs.load_dashboard_outputs(spark, folder)
    daily_df = gold["daily_demand"]
    forecast = gold["next_24h_forecast"]
    metrics = gold["model_metrics"].select(
        "area_id", "model.*", "mae_improvement_percent"
    )
    return {
        "headlines": dashboard.headline_labels(
            dashboard.headline_kpis(metrics, forecast, daily_df)
        ),
        "coverage": dashboard.data_coverage(gold["data_quality_report"]),
        "latest_days": dashboard.latest_days(daily_df),
        "latest_months": dashboard.latest_months(gold["monthly_demand"]),
        "peak_table": dashboard.peak_table(gold["top_peak_hours"]),
        "forecast": forecast,
        "forecast_peak": dashboard.forecast_peak(forecast),
        "evaluation": dashboard.evaluation_window(
            gold["forecast_evaluation"], evaluation_days
        ),
        "load_shape": gold["hourly_profile"],
        "top_features": dashboard.top_features(gold["feature_importance"]),
        "quality_checks": dashboard.quality_checks(gold["data_quality_report"]),
    }


def get_forecaster_folder(folder: str) -> str:
    """Return the path of the saved forecaster under the output ``folder``."""
    return f"{folder}/forecaster"


def _write_model_outputs(
    training_run: TrainingRun,
    folder: str,
    extra_outputs: dict[outputs.OutputTable, DataFrame],
) -> None:
    model_outputs = {
        outputs.FORECAST_EVALUATION: training_run.evaluation(),
        outputs.FEATURE_IMPORTANCE: training_run.importance(),
        outputs.MODEL_METRICS: training_run.nested_metrics(),
    }
    run_concurrently(
        training_run.series.sparkSession,
        lambda: outputs.write_all(model_outputs | extra_outputs, folder),
        lambda: training_run.forecaster.save(get_forecaster_folder(folder)),
    )
