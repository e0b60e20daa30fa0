"""Tables that load new, late and revised data incrementally, without a full rebuild.

Applying a batch is idempotent. That makes a failed load safe to retry, and lets the streaming
jobs use the same tables as exactly-once sinks. ``load_no`` is the caller's batch identifier; each
row stores the ``load_no`` of the load that last wrote it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, when, zeroifnull

from demandlake.functions.clock import date_of, year_month
from demandlake.functions.parsing import ISO_DATE
from demandlake.operators.cleaning import SOURCE_PRECEDENCE, SILVER_COLUMNS, silver_rows
from demandlake.operators.features import (
    FEATURES,
    build_day_ahead_features,
    find_affected_months,
    recompute_affected_features,
)
from demandlake.operators.layout import (
    repartition_by_time_range,
    estimate_num_partitions,
)
from demandlake.operators.marts import daily_demand
from demandlake.operators.reports import ReportLayout, bronze_lines, report_verdicts
from demandlake.operators.series import (
    READING_PRECEDENCE,
    hourly_series,
    summarize_reported_days,
)
from demandlake.operators.windows import (
    AREA_KEY,
    AREA_DAY_KEY,
    AREA_HOUR_KEY,
    AREA_MONTH_KEY,
    deduplicate_by_precedence,
    filter_upsert_candidates,
)
from demandlake.sources import outputs, paths
from demandlake.sources.partitioned import (
    AREA_BUCKETS,
    PartitionedTable,
    BatchScope,
    TimeLayout,
    partition_by_area,
    by_month,
)
from demandlake.sources.scratch import cached
from demandlake.sources.tables import (
    HOURLY_READINGS,
    REPORT_ROWS,
    InputTable,
    create_empty_df,
)

log = logging.getLogger(__name__)


class BronzeTable:
    """Bronze table with a ledger of processed files, which prevents loading a file twice.

    Each load writes its lines and ledger entries to its own partitions, then writes a commit
    marker. Readers see only committed loads, and retrying a failed load overwrites partial output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: ReportLayout = ReportLayout()
    ):
        self._spark = spark
        self._folder = folder
        self._layout = layout

    def load_new(self, files: DataFrame) -> None:
        """Append the lines of files whose ``file_id`` is not in the ledger."""
        load_no = self._last_load() + 1
        # Counting materializes the cache, so the planner can broadcast a small set of new ids
        # instead of shuffling the file bodies.
        with cached(
            files.select("file_id").join(self.ledger(), "file_id", "left_anti")
        ) as new_ids:
            log.info("Load %d has %d new file(s)", load_no, new_ids.count())
            new_files = files.join(new_ids, "file_id", "left_semi")
            for dataset, transform in (
                ("lines", bronze_lines),
                ("ledger", report_verdicts),
            ):
                path = f"{self._folder}/{dataset}/load_no={load_no}"
                transform(new_files, self._layout).write.mode("overwrite").parquet(path)
        paths.write_text(self._spark, f"{self._folder}/commits/{load_no}")

    def read(self) -> DataFrame:
        """Return all committed Bronze lines."""
        return self._committed("lines", REPORT_ROWS.schema).drop("load_no")

    def ledger(self) -> DataFrame:
        """Return the validation status and ``load_no`` of every accepted or rejected file."""
        return self._committed("ledger", outputs.REJECTED_FILES.schema)

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return self.ledger().where(col("status") != "ok")

    def reconcile(self) -> DataFrame:
        """Return each ledger entry with the number of Bronze lines stored for that file."""
        line_counts = self.read().groupBy("file_id").count()
        return (
            self.ledger()
            .join(line_counts, "file_id", "left")
            .select(
                "file_id",
                "area_id",
                "load_no",
                (col("status") == "ok").alias("accepted"),
                zeroifnull("count").alias("bronze_rows"),
            )
        )

    def _last_load(self) -> int:
        return max(
            map(int, paths.list_names(self._spark, f"{self._folder}/commits")),
            default=0,
        )

    def _committed(self, dataset: str, schema: str) -> DataFrame:
        schema = f"{schema}, load_no INT"
        last_load_no = self._last_load()
        if not last_load_no:
            return create_empty_df(self._spark, schema)
        df = self._spark.read.schema(schema).parquet(f"{self._folder}/{dataset}")
        return df.where(col("load_no") <= last_load_no)


class SilverTable:
    """Silver table that stores precedence columns, so merges need not reread older Bronze data."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TimeLayout = by_month,
        date_format: str = ISO_DATE,
    ):
        schema = (
            f"{outputs.SILVER.schema}, ingested_at TIMESTAMP_NTZ, file_id BIGINT, line_no INT, "
            "load_no BIGINT, is_new BOOLEAN"
        )
        self._table = PartitionedTable(
            spark, folder, schema, layout("ts"), AREA_HOUR_KEY
        )
        self._date_format = date_format

    def merge(self, bronze: DataFrame, load_no: int) -> None:
        """Upsert valid lines that add a new area-hour or take precedence over the existing row."""
        num_partitions = estimate_num_partitions(bronze)
        cleaned = silver_rows(
            bronze, date_format=self._date_format, tasks=num_partitions
        )
        candidates = cleaned.withColumn("load_no", lit(load_no))
        if not self._table.exists():
            self._table.upsert(candidates.withColumn("is_new", lit(True)))
            return
        with cached(candidates), self._table.touched_by(
            candidates, AREA_DAY_KEY
        ) as day_scope:
            versions = self._table.versions(day_scope).select(
                *AREA_HOUR_KEY, *SOURCE_PRECEDENCE
            )
            num_partitions = max(num_partitions, estimate_num_partitions(versions))
            existing = deduplicate_by_precedence(
                versions, SOURCE_PRECEDENCE, num_partitions
            )
            copartitioned = candidates.repartition(num_partitions, *AREA_HOUR_KEY)
            self._table.upsert(
                filter_upsert_candidates(copartitioned, existing, SOURCE_PRECEDENCE)
            )

    def backfill_year(self, bronze: DataFrame, year: int) -> None:
        """Rebuild one calendar year from its Bronze lines, leaving other years unchanged.

        The year's existing data stays readable until its replacement is fully written.
        """
        if "yyyy" in self._date_format:
            # This filter is pushed down to the scan, so lines from other years are never parsed.
            bronze = bronze.where(col("date_text").contains(f"{year:04d}"))
        self._table.replace_coarsest(
            silver_rows(bronze, date_format=self._date_format), year
        )

    def read(self) -> DataFrame:
        """Return one row per area and hour."""
        return self._table.read().select(*SILVER_COLUMNS)

    def changes(self, load_no: int) -> DataFrame:
        """Return all rows, labelled ``inserted``, ``updated`` or ``kept`` for the latest load."""
        upsert_type = when(col("is_new"), "inserted").otherwise("updated")
        change_type = when(col("load_no") == load_no, upsert_type).otherwise("kept")
        return self._table.read().select(*SILVER_COLUMNS, change_type.alias("change"))


class HourlyVersionTable:
    """Current version of each area-hour, used to maintain tables derived from hourly data.

    A revision can lower a peak, so aggregates cannot be updated from a batch alone. This table
    allows them to be recomputed for only the days or months that a batch changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TimeLayout = by_month,
        table: InputTable = HOURLY_READINGS,
        deduplicate: Callable[[DataFrame], DataFrame] = hourly_series,
    ):
        schema = f"{table.schema}, date DATE"
        self._table = PartitionedTable(
            spark, folder, schema, layout("ts"), AREA_HOUR_KEY
        )
        self._columns = table.columns
        self._resolve = deduplicate

    def touched_by(
        self, batch: DataFrame, keys: Sequence[str]
    ) -> AbstractContextManager[BatchScope]:
        """Return a context manager for the batch's scope by ``AREA_DAY_KEY`` or ``AREA_MONTH_KEY``."""
        return self._table.touched_by(batch.withColumn("date", date_of("ts")), keys)

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str] = AREA_DAY_KEY,
        on_change: Callable[[DataFrame], None] = lambda df: None,
    ) -> None:
        """Upsert versions that add a new area-hour or take precedence over the existing version.

        ``on_change`` is called first, with all current rows of the changed area-days or
        area-months. This table is written last, so retrying a failed batch yields the same changes.
        """
        period_columns = {"date": date_of("ts"), "year_month": year_month("ts")}
        if not self._table.exists():
            current = self._resolve_by_time(batch.select(*self._columns)).withColumns(
                period_columns
            )
            on_change(current)
            self._table.upsert(current, clustered=True)
            return
        with self.touched_by(batch, keys) as scope:
            # The existing version wins ties, because ``stored`` is the first value compared.
            versions = batch.select(lit(False).alias("stored"), *self._columns).union(
                self._table.versions(scope).select(lit(True), *self._columns)
            )
            with cached(self._resolve_by_time(versions)) as deduplicated:
                current = deduplicated.withColumns(period_columns)
                changed = current.where("NOT stored")
                on_change(
                    current.join(
                        changed.select(*keys).distinct(), list(keys), "left_semi"
                    )
                )
                self._table.upsert(changed, clustered=True)

    def lookup(self, scope: BatchScope) -> DataFrame:
        """Return the current version of every hour in the scope's ``covering_keys``."""
        return self._resolve(self._table.versions(scope).select(*self._columns))

    def _resolve_by_time(self, versions: DataFrame) -> DataFrame:
        """Deduplicate versions and cluster them by time for writing, using a single shuffle."""
        return self._resolve(
            repartition_by_time_range(versions, estimate_num_partitions(versions))
        )


class DailyMart:
    """The daily KPI mart, recomputed only for the area-days that a batch of readings changes."""

    def __init__(self, spark: SparkSession, folder: str, layout: TimeLayout = by_month):
        self._readings = HourlyVersionTable(spark, f"{folder}/readings", layout)
        schema = f"{outputs.DAILY_DEMAND.schema}, load_no BIGINT"
        self._table = PartitionedTable(
            spark, f"{folder}/daily", schema, layout("date"), AREA_DAY_KEY
        )

    def merge(self, readings: DataFrame, load_no: int) -> None:
        """Merge a batch, ignoring duplicate or stale readings and those with null demand."""

        def upsert_daily_demand(hourly_df: DataFrame) -> None:
            self._table.upsert(
                daily_demand(hourly_df).withColumn("load_no", lit(load_no))
            )

        self._readings.merge(readings, AREA_DAY_KEY, upsert_daily_demand)

    def read(self) -> DataFrame:
        """Return the mart, with the ``load_no`` that last changed each day."""
        return self._table.read()


class FeatureTable:
    """Incrementally maintained day-ahead features for each area and hour.

    A new or revised hour affects the history features of the next 191 rows. Those rows are
    recomputed with it, reading only the months that contain them and the preceding 191 rows.
    """

    _SERIES = (*AREA_HOUR_KEY, "demand_mw", *READING_PRECEDENCE)
    _MONTH_SIZES = "area_id BIGINT, year_month INT, count BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TimeLayout = by_month,
        buckets: int = AREA_BUCKETS,
    ):
        empty_features = build_day_ahead_features(
            create_empty_df(spark, HOURLY_READINGS.schema).select(*self._SERIES)
        )
        schema = f"{empty_features.schema.toDDL()}, load_no BIGINT"
        self._table = PartitionedTable(
            spark, folder, schema, layout("ts"), AREA_HOUR_KEY
        )
        self._month_sizes = PartitionedTable(
            spark,
            f"{folder}/month_sizes",
            self._MONTH_SIZES,
            partition_by_area(buckets),
            AREA_MONTH_KEY,
        )

    def merge(self, readings: DataFrame, load_no: int) -> None:
        """Merge a batch of readings and rewrite the rows whose features may have changed."""
        versions = readings.select(*self._SERIES)
        batch = hourly_series(versions)
        if not self._table.exists():
            num_partitions = estimate_num_partitions(versions)
            series = hourly_series(repartition_by_time_range(versions, num_partitions))
            # Partition by year and area so the same task can compute and write an area-year's features.
            by_year = series.repartitionByRange(num_partitions, F.year("ts"), "area_id")
            self._store(
                batch, build_day_ahead_features(by_year), load_no, clustered=True
            )
            return
        with cached(batch), self._table.touched_by(batch, AREA_HOUR_KEY) as hour_scope:
            existing = self._table.lookup(hour_scope)
            changed = filter_upsert_candidates(
                batch, existing, READING_PRECEDENCE
            ).drop("is_new")
            with cached(changed), self._month_sizes.touched_by(
                changed, AREA_KEY
            ) as area_scope:
                affected_months = find_affected_months(
                    self._month_sizes.lookup(area_scope), changed
                )
                with self._table.touched_by(
                    affected_months, AREA_MONTH_KEY
                ) as month_scope:
                    context = self._table.lookup(month_scope).select(*self._SERIES)
                    recomputed = recompute_affected_features(context, changed)
                    self._store(context.unionByName(changed), recomputed, load_no)

    def read(self) -> DataFrame:
        """Return each hour's demand and features, with the ``load_no`` that last wrote the row."""
        return self._table.read().select(
            *AREA_HOUR_KEY, "demand_mw", *FEATURES, "load_no"
        )

    def _store(
        self,
        full_month_rows: DataFrame,
        features: DataFrame,
        load_no: int,
        clustered: bool = False,
    ) -> None:
        """Upsert the monthly row counts, then the features.

        The counts are written first so that they are correct on retry if the feature write fails.
        """
        days = summarize_reported_days(full_month_rows).withColumn(
            "year_month", year_month("date")
        )
        row_counts = days.groupBy(*AREA_MONTH_KEY).agg(
            F.sum(bit_count("hour_bits")).alias("count")
        )
        self._month_sizes.upsert(row_counts)
        self._table.upsert(
            features.withColumn("load_no", lit(load_no)), clustered=clustered
        )
