"""Replay stored tables through a streaming job to simulate live ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when

from demandlake.functions.clock import timestamp_ntz_lit
from demandlake.sources import paths
from demandlake.sources.scratch import create_scratch_folder, working_scope
from demandlake.streaming.jobs import Sizing, StreamJob


def replay(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a job's input tables in several batches and return the final sink table.

    If every input has multiple files, they are streamed in place. Otherwise each input is
    partitioned by arrival time in a single write, and the job restarts from its checkpoint for
    each batch, as a scheduled job would. The result is the same either way. ``folder`` must be new.
    """
    file_counts = [
        paths.count_files(spark, table.path(data_dir), "[^._]*") for table in job.inputs
    ]
    if min(file_counts) > 1:
        sizing = Sizing(batch_files=-(-max(file_counts) // num_batches))
        job.start(
            spark, data_dir, folder, sizing=sizing, suffix=".parquet"
        ).awaitTermination()
        return job.read(spark, folder)

    with working_scope():
        staging_dir = create_scratch_folder(spark, "deliveries")
        landing_dir = create_scratch_folder(spark, "landing")
        for table in job.inputs:
            df = table.read(spark, data_dir)
            batched_df = df.withColumn(
                "delivery", assign_batch_number(df, table.arrival, num_batches)
            )
            batched_df.write.parquet(
                f"{staging_dir}/{table.name}", partitionBy="delivery"
            )
            paths.make_folder(spark, f"{landing_dir}/{table.name}")
        for batch_number in range(num_batches):
            for table in job.inputs:
                partition = f"{table.name}/delivery={batch_number}"
                if paths.exists(spark, f"{staging_dir}/{partition}"):
                    paths.rename(
                        spark,
                        f"{staging_dir}/{partition}",
                        f"{landing_dir}/{table.name}/{batch_number}",
                    )
            job.start(spark, landing_dir, folder).awaitTermination()
    return job.read(spark, folder)


def assign_batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a zero-based batch number that splits rows into roughly equal batches by arrival time."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = df.agg(percentile_approx(arrival_col, quantiles)).first()[0] or []
    after_cutoff_flags = (
        when(col(arrival_col) > timestamp_ntz_lit(cutoff), 1).otherwise(0)
        for cutoff in cutoffs[:-1]
    )
    return sum(after_cutoff_flags, start=lit(0))
