"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import demandlake
from demandlake.sources import paths
from demandlake.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]

SLICE_BYTES = 4 << 20
_MODULES_ARCHIVE = "demandlake-modules.zip"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields dicts of output columns, to each partition's Arrow batches."""
    _ship_modules(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold a few megabytes of the ``by`` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, by)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func``, which returns NumPy columns, to each group. Group size must be bounded.

    Unlike ``applyInArrow``, this transfers many groups per batch, which keeps the overhead of small
    groups low. The keys must be non-null integers.
    """

    def apply_per_group(table: pa.Table) -> Columns:
        bounds = pairwise([*_find_group_starts(table, keys), len(table)])
        return concat_columns(
            [func(table.slice(start, stop - start)) for start, stop in bounds]
        )

    return map_group_batches(df, keys, apply_per_group, schema)


def map_group_batches(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to tables of one or more complete groups. Group size must be bounded."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = _find_group_starts(table, keys)[-1]
            pending_batches = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield func(table.slice(0, last_group_start))
        if pending_batches:
            yield func(pa.Table.from_batches(pending_batches))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def slice_batches(
    batches: Batches, by: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of column ``by``, over by under one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy().astype(np.int64)
        _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
        for start, stop in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, stop - start)


def concat_columns(chunks: Sequence[Columns]) -> Columns:
    """Concatenate dicts of NumPy columns row-wise."""
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    In a pipeline that materializes every step, this limits shuffle disk usage to a single step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _find_group_starts(table: pa.Table, keys: Sequence[str]) -> list[int]:
    key_values = np.column_stack([table[key].to_numpy() for key in keys])
    return [
        0,
        *(np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1).tolist(),
    ]


def _ship_modules(spark: SparkSession) -> None:
    """Distribute the package to the executors once, so it does not have to be installed there."""
    package_dir = Path(demandlake.__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_MODULES_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'modules', scoped=False)}/{_MODULES_ARCHIVE}"
    paths.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(paths.absolute(spark, path))
