"""Command-line interface. The master and all other Spark settings come from the environment."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlake.forecasting.settings import Boosting
from demandlake.operators.dashboard import EVALUATION_WINDOWS
from demandlake.operators.reports import DEFAULT_YEARS, ReportLayout
from demandlake.operators.splits import NotEnoughHistory
from demandlake.plans.gold import load_dashboard_views
from demandlake.plans.ingest import RejectedReports
from demandlake.plans.lakehouse import query_dashboard_panels, lakehouse_refresh
from demandlake.plans.refresh import full_refresh
from demandlake.plans.resumable import run_refresh
from demandlake.queries import (
    accuracy,
    dashboard,
    features,
    incremental,
    ingest,
    marts,
    models,
    quality,
    refreshes,
    streams,
)
from demandlake.sources.catalog import Schema
from demandlake.sources.partitioned import AREA_BUCKETS, by_day, by_month
from demandlake.streaming import jobs

_QUERY_MODULES = (
    refreshes,
    ingest,
    incremental,
    quality,
    marts,
    dashboard,
    features,
    accuracy,
    models,
    streams,
)
_STREAMS = {
    "bronze": jobs.BRONZE,
    "silver": jobs.SILVER,
    "daily": jobs.DAILY_DEMAND,
    "quality": jobs.QUALITY,
    "peaks": jobs.PEAK_HOURS,
    "features": jobs.FUTURE_FEATURES,
    "errors": jobs.FORECAST_ERRORS,
}
_LAYOUTS = {"month": by_month, "day": by_day}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with an error message and status 1 if the job rejects its input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        arguments.run(arguments)
    except (FileNotFoundError, NotEnoughHistory, RejectedReports) as error:
        raise SystemExit(f"demandlake: {error}") from error


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "demandlake", description="Hourly demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_cmd = add_command("refresh", _refresh)
    lakehouse_cmd = add_command("lakehouse", _lakehouse)
    resumable_cmd = add_command("resumable", _resumable)
    for cmd in (refresh_cmd, lakehouse_cmd, resumable_cmd):
        cmd.add_argument(
            "reports", help="a landing folder, or a *.parquet table of reports"
        )
        cmd.add_argument("output", help="the folder to write to")
        cmd.add_argument("--years", type=int, nargs="*", default=DEFAULT_YEARS)
        cmd.add_argument(
            "--skip-current", action="store_true", help="load annual reports only"
        )
        cmd.add_argument(
            "--strict", action="store_true", help="fail on a rejected report"
        )
        cmd.add_argument("--demand-field", default=ReportLayout.demand_field)
        cmd.add_argument("--market-field", default=ReportLayout.market_field)
        cmd.add_argument(
            "--date-format", default=ReportLayout.date_format, help="a Spark pattern"
        )
    for cmd in (refresh_cmd, lakehouse_cmd):
        cmd.add_argument(
            "--pooled", action="store_true", help="fit one model for all areas"
        )
    resumable_cmd.add_argument(
        "--run-id", required=True, help="sorts in time order, like 2026-06-16"
    )
    lakehouse_cmd.add_argument(
        "--schema", default="demand", help="the catalog schema to publish in"
    )
    lakehouse_cmd.add_argument("--format", default="parquet", help="the table format")
    lakehouse_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="today, for the KPI strip"
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("table", choices=_STREAMS)
    forecast_cmd = add_command("stream-forecast", _stream_forecast)
    forecast_cmd.add_argument("forecaster", help="the folder of a saved forecaster")
    for cmd in (stream_cmd, forecast_cmd):
        cmd.add_argument(
            "landing", help="holds a folder of Parquet files for each input table"
        )
        cmd.add_argument("output", help="the folder of the table and its checkpoint")
        cmd.add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
        cmd.add_argument("--partition-by", choices=_LAYOUTS, default="month")
        cmd.add_argument(
            "--buckets", type=int, default=AREA_BUCKETS, help="of tables kept by area"
        )
        batch_group = cmd.add_mutually_exclusive_group()
        batch_group.add_argument(
            "--batch-files", type=int, help="the most files to take at once"
        )
        batch_group.add_argument(
            "--batch-bytes", type=int, help="about the most bytes to take at once"
        )

    dashboard_cmd = add_command("dashboard", _dashboard)
    dashboard_cmd.add_argument("folder", help="the output folder of a refresh")
    dashboard_cmd.add_argument(
        "--days", type=int, choices=EVALUATION_WINDOWS, default=14
    )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=named_queries(), metavar="name")
    query_cmd.add_argument("data_dir", help="the folder with the input tables")
    query_cmd.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    add_command("list", _list)
    return parser


def _refresh(arguments: argparse.Namespace) -> None:
    """Rebuild Bronze, Silver, Gold, the model and the forecast as files."""
    options = {
        **_get_report_options(arguments),
        "boosting": Boosting(pooled=arguments.pooled),
    }
    _show_tables(
        summary=full_refresh(_spark(), arguments.reports, arguments.output, **options)
    )


def _lakehouse(arguments: argparse.Namespace) -> None:
    """Rebuild Bronze, Silver, Gold and the forecast as catalog tables."""
    options = {
        **_get_report_options(arguments),
        "boosting": Boosting(pooled=arguments.pooled),
    }
    schema = Schema(arguments.schema, f"{arguments.output}/tables", arguments.format)
    lakehouse_refresh(_spark(), arguments.reports, schema, arguments.output, **options)
    _show_tables(**query_dashboard_panels(_spark(), schema, arguments.as_of))


def _resumable(arguments: argparse.Namespace) -> None:
    """Start or resume a refresh up to the marts, and publish it once complete."""
    run_args = (arguments.reports, arguments.output, arguments.run_id)
    written = run_refresh(_spark(), *run_args, **_get_report_options(arguments))
    print("written:", ", ".join(written) or "nothing")


def _stream(arguments: argparse.Namespace) -> None:
    """Incrementally update a table from new files in the landing folder."""
    _run_stream(_STREAMS[arguments.table], arguments)


def _stream_forecast(arguments: argparse.Namespace) -> None:
    """Update a saved forecaster's forecasts from new readings in the landing folder."""
    _run_stream(jobs.create_live_forecast_job(arguments.forecaster), arguments)


def _dashboard(arguments: argparse.Namespace) -> None:
    """Show the dashboard views for the output of a refresh."""
    _show_tables(**load_dashboard_views(_spark(), arguments.folder, arguments.days))


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query on the input tables."""
    result_df = named_queries()[arguments.name](_spark(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _show_tables(**{arguments.name: result_df})


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _get_report_options(arguments: argparse.Namespace) -> dict:
    return {
        "years": arguments.years,
        "include_current": not arguments.skip_current,
        "layout": ReportLayout(
            arguments.demand_field, arguments.market_field, arguments.date_format
        ),
        "strict": arguments.strict,
    }


def _run_stream(job: jobs.StreamJob, arguments: argparse.Namespace) -> None:
    layout = _LAYOUTS[arguments.partition_by]
    sizing = jobs.Sizing(
        layout, arguments.buckets, arguments.batch_files, arguments.batch_bytes
    )
    query = job.start(
        _spark(), arguments.landing, arguments.output, arguments.every, sizing
    )
    query.awaitTermination()


def _show_tables(**tables: DataFrame) -> None:
    for name, df in tables.items():
        print(name)
        df.show(truncate=False)


def _spark() -> SparkSession:
    return SparkSession.builder.appName("demandlake").getOrCreate()
