"""Skew-resistant joins and prefix sums."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from demandlake.llm.support.tasks import get_shuffle_partitions
from demandlake.sources import paths
from demandlake.sources.scratch import create_scratch_folder

HOT_KEY_ROWS = 200
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small, else using ``skew_join``."""
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return skew_join(rows, lookup_df, keys, count_col, how)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join skewed rows to a large lookup table with one row per join key.

    ``count_col`` is the lookup column holding each key's row count. Up to ``MAX_HOT_KEYS`` of the
    most frequent keys are broadcast, so their rows avoid the shuffle. Each remaining key has either
    few rows or less than ``1 / MAX_HOT_KEYS`` of the total. Both inputs are scanned twice.
    """
    keys = list(keys)
    frequent_df = lookup_df.where(col(count_col) >= HOT_KEY_ROWS)
    hot_keys_df = broadcast(
        frequent_df.orderBy(desc(count_col), *keys).limit(MAX_HOT_KEYS)
    )
    shuffle_joined_df = rows.join(hot_keys_df, keys, "left_anti").join(
        lookup_df, keys, how
    )
    return rows.join(hot_keys_df, keys).unionByName(shuffle_joined_df)


def materialize_bucketed(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize wide rows bucketed by ``key``, so joins on it shuffle only the other side.

    Input that was just grouped by the key produces one file per bucket. Spark reads bucketing
    metadata only from the catalog, so the table stays registered until its plan is resolved.
    """
    spark = rows.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    name = f"demandlake_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, label)}/rows"
    writer = rows.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    writer.saveAsTable(
        name, "parquet", path=paths.absolute(spark, path), compression="zstd"
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def row_key(*content_cols: Column | str) -> Column:
    """Build a document key that tolerates null or non-unique ids. Duplicate rows share a key."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64(*content_cols).alias("hash"))


def enrich_documents(
    docs: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the columns of ``lookup_df``, which must be unique on its ``key`` column, to ``docs``.

    Lookup columns overwrite document columns of the same name; all others are unchanged.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    struct_col = "facts".ljust(max(map(len, docs.columns)) + 1, "_")
    nested_df = lookup_df.select(struct("*").alias(struct_col))
    joined_df = docs.join(nested_df, key == col(struct_col)["key"], how)
    return joined_df.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(struct_col)


def with_prefix_sum(
    rows: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a ``before`` column with the exclusive prefix sum of ``value_col`` within each group.

    ``bucket`` must be non-decreasing along ``order``. Rows are partitioned by group and bucket, so
    the group-wide window only processes one total per bucket.
    """

    def exclusive_sum(window) -> Column:
        running_total = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col(value_col)

    keys = [*group_cols, "bucket"]
    rows = rows.withColumn("bucket", bucket)
    bucket_totals = rows.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    bucket_offsets = bucket_totals.select(
        *keys,
        exclusive_sum(Window.partitionBy(*group_cols).orderBy("bucket")).alias(
            "before"
        ),
    )
    sum_in_bucket = exclusive_sum(Window.partitionBy(*keys).orderBy(*order))
    joined_df = rows.join(bucket_offsets.hint("shuffle_hash"), keys)
    return joined_df.withColumn("before", col("before") + sum_in_bucket).drop("bucket")


def hash_bucket(rows: DataFrame, name: str) -> Column:
    """Bucket a 64-bit hash column by its high bits into several uniform, ordered buckets per task."""
    return shiftright(name, 61 - get_shuffle_partitions(rows.sparkSession).bit_length())


def _fits_broadcast(df: DataFrame) -> bool:
    """Check the row count against the broadcast limit, counting four array elements as one row."""
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    row_weight = sum(
        (coalesce(array_size(name), lit(0)) / 4 for name in array_cols), lit(1)
    )
    return (df.agg(F.sum(row_weight)).first()[0] or 0) <= MAX_BROADCAST_ROWS
