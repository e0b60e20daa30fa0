"""Bronze to Silver: type casting, validation, deduplication and auditing of dropped lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from demandlake.functions.clock import HOURS_PER_DAY, date_of, add_hours
from demandlake.functions.parsing import (
    ISO_DATE,
    parse_date,
    parse_number,
    evaluate_once,
)
from demandlake.operators.layout import estimate_num_partitions
from demandlake.operators.windows import AREA_HOUR_KEY, deduplicate_by_precedence
from demandlake.sources.scratch import materialize, releases_working_tables

# Sort keys for deduplicating an hour's valid lines. '_' sorts after '.', so by source an annual
# report (hourly_2025.csv) takes precedence over the current one (hourly.csv).
SOURCE_PRECEDENCE = ("source_url", "ingested_at", "file_id", "line_no")
INGEST_PRECEDENCE = ("ingested_at", "source_url", "file_id", "line_no")

MEASURES = ("market_demand_mw", "demand_mw")
SILVER_COLUMNS = (*AREA_HOUR_KEY, "date", "hour", *MEASURES, "source_url")


def parse_lines(bronze: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Add typed ``date``, ``hour`` and measure columns. Unparseable values become null."""
    parsed_cols = evaluate_once(
        date=parse_date(col("date_text"), date_format),
        hour=parse_number(col("hour_text")),
        market_demand_mw=parse_number(col("market_text")),
        demand_mw=parse_number(col("demand_text")),
    )
    return bronze.select("*", parsed_cols)


def get_rejected_lines(bronze: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Return the distinct lines that fail validation, with the first failed check as ``reason``."""
    parsed_df = parse_lines(bronze, date_format)
    checked_df = parsed_df.select(*bronze.columns, _rejection_reason().alias("reason"))
    return checked_df.where(col("reason").isNotNull()).distinct()


def get_valid_lines(bronze: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Return the lines that pass validation. Source hours are 1 to 24; ``ts`` is the hour start."""
    valid_df = parse_lines(bronze, date_format).where(_rejection_reason().isNull())
    return valid_df.select(
        "area_id", _hour_start().alias("ts"), *MEASURES, *SOURCE_PRECEDENCE
    )


def silver_rows(
    bronze: DataFrame,
    precedence: Sequence[str] = SOURCE_PRECEDENCE,
    date_format: str = ISO_DATE,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate valid lines by area and hour, returning ``SILVER_COLUMNS`` and lineage columns.

    Validation runs first, so an invalid revision never replaces a valid line. Gaps are not filled.
    """
    deduped_df = deduplicate_by_precedence(
        get_valid_lines(bronze, date_format), precedence, tasks
    )
    return deduped_df.withColumns(
        {"date": date_of("ts"), "hour": hour("ts") + 1}
    ).select(*SILVER_COLUMNS, "ingested_at", "file_id", "line_no")


@releases_working_tables
def source_lineage(bronze: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Count the distinct lines per area and URL that were invalid, superseded or kept in Silver."""
    source_keys = ["area_id", "source_url"]
    ts = when(_rejection_reason().isNull(), _hour_start()).alias("ts")
    parsed_df = parse_lines(bronze, date_format).select(
        "area_id", ts, *SOURCE_PRECEDENCE
    )
    lines_df = materialize(parsed_df.distinct(), "lines")
    bronze_stats = lines_df.groupBy(*source_keys).agg(
        count_distinct("file_id").alias("fetches"),
        count("*").alias("line_count"),
        count_if(isnull("ts")).alias("invalid_lines"),
    )
    silver_stats = (
        deduplicate_by_precedence(lines_df.dropna(subset="ts"), SOURCE_PRECEDENCE)
        .groupBy(*source_keys)
        .agg(
            count("*").alias("won"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    silver_count = zeroifnull("won")
    return bronze_stats.join(silver_stats, source_keys, "left").select(
        *bronze_stats.columns,
        (col("line_count") - col("invalid_lines") - silver_count).alias(
            "superseded_lines"
        ),
        silver_count.alias("silver_lines"),
        "first_ts",
        "last_ts",
    )


def find_conflicting_hours(bronze: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Return hours with conflicting valid demand values and the value each precedence rule keeps."""
    valid_df = get_valid_lines(bronze, date_format).drop("market_demand_mw")
    versions_df = valid_df.repartition(
        estimate_num_partitions(bronze), *AREA_HOUR_KEY
    ).distinct()
    hourly_stats = versions_df.groupBy(*AREA_HOUR_KEY).agg(
        count("*").alias("versions"),
        F.min("demand_mw").alias("lowest_mw"),
        F.max("demand_mw").alias("highest_mw"),
        max_by("demand_mw", struct(*SOURCE_PRECEDENCE)).alias("by_source_mw"),
        max_by("demand_mw", struct(*INGEST_PRECEDENCE)).alias("by_ingest_mw"),
    )
    return hourly_stats.where(col("lowest_mw") != col("highest_mw")).withColumn(
        "rules_differ", col("by_source_mw") != col("by_ingest_mw")
    )


def _rejection_reason() -> Column:
    return (
        when(col("date").isNull(), "bad_date")
        .when(col("hour").isNull(), "bad_hour")
        .when(col("demand_mw").isNull(), "bad_demand")
        .when(~_hour_in_range(), "hour_out_of_range")
    )


def _hour_start() -> Column:
    return add_hours("date", when(_hour_in_range(), col("hour").try_cast("int")) - 1)


def _hour_in_range() -> Column:
    """Check that the truncated hour is 1 to 24, so 24.9 is in range and 0.5 is not."""
    return (col("hour") >= 1) & (col("hour") < HOURS_PER_DAY + 1)
