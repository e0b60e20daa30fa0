"""Partitioning by row count.

Hourly data compresses so well that Spark's size-based partitions hold millions of rows. Sorting or
grouping such a partition exhausts task memory and spills to disk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

MOST_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 25_000


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Count the rows in the given DataFrames and return a suitable number of partitions."""
    total_rows = sum(df.count() for df in dfs)
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, total_rows // _MIN_ROWS_PER_TASK),
        math.ceil(total_rows / MOST_ROWS_PER_TASK),
    )


def repartition_by_time_range(rows: DataFrame, tasks: int) -> DataFrame:
    """Range-partition by time, keeping all versions of an area-hour in the same partition.

    An area's consecutive hours stay together, so they compress better than with hash partitioning.
    """
    return rows.repartitionByRange(tasks, "ts", "area_id")


def repartition_by_area_year(series: DataFrame) -> DataFrame:
    """Repartition a series by area and year, sorted by area and time, before writing it.

    Deduplication leaves a few hours of every area in every partition. With that layout, each read
    task would shuffle partial aggregates for every area, which scales as areas times tasks.
    """
    return series.repartition("area_id", year("ts")).sortWithinPartitions(
        "area_id", "ts"
    )
