"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from demandlake.queries.sql import render_sql
from demandlake.sources.tables import HOURLY_READINGS, INPUT_TABLES, REPORT_ROWS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
START = datetime(2025, 1, 1)
SERIES_SCHEMA = (
    "area_id BIGINT, ts TIMESTAMP_NTZ, demand_mw DOUBLE, market_demand_mw DOUBLE"
)
REPORT_HEADER = "Date,Hour,Market Demand,Area Demand"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    names, dtypes = zip(*(field.split() for field in schema.split(",")))
    columns = list(zip(*rows)) or [[]] * len(names)
    arrays = [
        pa.array(values, _ARROW_TYPES[dtype]) for values, dtype in zip(columns, dtypes)
    ]
    return pa.table(arrays, names=names)


def frame(spark, rows, schema=SERIES_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(folder, table, rows):
    pq.write_table(make_arrow_table(rows, table.schema), table.path(folder))


def write_report_files(folder, reports):
    """Write report files, given as ``{relative path: text or bytes}``."""
    for name, body in reports.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
    return str(folder)


def list_part_files(folder):
    """List the part files under a folder. Spark generates new file names on every write."""
    return sorted(Path(folder).rglob("part-*"))


def count_parquet_rows(files):
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_bronze_line(
    date="2025-01-01", hour="1", market="2", demand="1", url="r.csv", ingested_at=START
):
    return (date, hour, market, demand, url, ingested_at)


def make_bronze_df(spark, *lines, file_id=1):
    rows = [
        (file_id, line_no, 1, *fields) for line_no, fields in enumerate(lines, start=1)
    ]
    return frame(spark, rows, REPORT_ROWS.schema)


def make_readings_df(spark, rows):
    return frame(spark, rows, HOURLY_READINGS.schema)


def to_reading_rows(series_rows, version=0):
    """Convert series rows to readings; a higher ``version`` gets a later ingestion time."""
    first_id = version * 1_000_000
    return [
        (first_id + n, *row, START + version * DAY) for n, row in enumerate(series_rows)
    ]


def make_hourly_rows(values, area=1, start=START):
    """Build series rows for consecutive hours; ``None`` leaves a gap."""
    return [
        (area, start + index * HOUR, float(value), value + 100.0)
        for index, value in enumerate(values)
        if value is not None
    ]


def make_seasonal_demand(num_hours, level=1000, seed=0):
    """Generate demand with daily seasonality, a weekend dip, slow weather drift and noise."""
    rng = random.Random(seed)
    weather = 0.0
    values = []
    for index in range(num_hours):
        weather = 0.995 * weather + rng.gauss(0, 0.008)
        is_weekend = (START + index * HOUR).weekday() >= 5
        seasonality = 1 + 0.2 * math.sin(math.tau * index / 24) - 0.1 * is_weekend
        values.append(round(level * (seasonality + weather + rng.gauss(0, 0.01))))
    return values


def make_report_text(series_rows):
    lines = [
        f"{ts:%Y-%m-%d},{ts.hour + 1},{market:g},{mw:g}"
        for _, ts, mw, market in series_rows
    ]
    return "\n".join(["Hourly statement,,,", REPORT_HEADER, *lines, ""])


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def run_sql(name, data_dir, source="hourly_series"):
    """Run one of the library's SQL queries in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        result = connection.sql(render_sql(name, source))
        return result.columns, result.fetchall()


def fetch_sql_records(name, data_dir, source="hourly_series"):
    columns, rows = run_sql(name, data_dir, source)
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance for summation order."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if hasattr(rows, "collect")
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
