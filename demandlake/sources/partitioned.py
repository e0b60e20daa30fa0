"""Merge-on-read upserts into partitioned Parquet that write only the changed rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    day,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    rank,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from demandlake.functions.clock import year_month
from demandlake.operators.layout import estimate_num_partitions
from demandlake.sources import paths
from demandlake.sources.scratch import cached
from demandlake.sources.tables import create_empty_df

# ``by_month`` or ``by_day``. Opening an existing table with a different layout raises an error.
TimeLayout = Callable[[str], dict[str, Column]]

AREA_BUCKETS = 8

# Sorting files by these columns greatly improves compression and enables data skipping by area.
_FILE_SORT_COLUMNS = ("area_id", "ts", "date")

# Once a partition has accumulated this many writes, the next write compacts it.
MAX_WRITES = 6
_NUM_SLOTS = MAX_WRITES + 1

# A scope with more keys than this is widened to whole areas within its partitions.
MOST_EXACT_KEYS = 100_000
_MAX_BROADCAST_KEYS = 1_000_000


def by_month(column: str) -> dict[str, Column]:
    """Partition by the calendar month of a date or timestamp, nested in one folder per year."""
    return {"year": year(column), "year_month": year_month(column)}


def by_day(column: str) -> dict[str, Column]:
    """Partition by date, for tables too large to rewrite a whole month for one late hour."""
    return {
        **by_month(column),
        "year_month_day": year_month(column) * 100 + day(column),
    }


def partition_by_area(buckets: int = AREA_BUCKETS) -> dict[str, Column]:
    """Partition by a hash of ``area_id``. The bucket count is fixed for a table's lifetime."""
    return {f"area_bucket_of_{buckets}": pmod(xxhash64("area_id"), buckets).cast("int")}


@dataclass(frozen=True, eq=False)
class BatchScope:
    """The distinct keys affected by a batch. Reusable across tables with the same partitioning."""

    keys: DataFrame
    partition_column: str

    @property
    def partitions(self) -> list[int]:
        """The affected partitions, bounded by the calendar or bucket count for any batch size."""
        return [partition for partition, _, _ in self._sizes]

    @property
    def is_small(self) -> bool:
        return sum(key_count for _, key_count, _ in self._sizes) <= MOST_EXACT_KEYS

    def covering_keys(self) -> DataFrame:
        """Return the keys, or (area, partition) pairs for a large scope, broadcast if they fit."""
        if self.is_small:
            return broadcast(self.keys)
        area_keys_df = self.keys.select("area_id", self.partition_column).distinct()
        can_broadcast = (
            sum(area_count for _, _, area_count in self._sizes) <= _MAX_BROADCAST_KEYS
        )
        return broadcast(area_keys_df) if can_broadcast else area_keys_df

    @cached_property
    def _sizes(self) -> list[Row]:
        by_partition = self.keys.groupBy(self.partition_column)
        return by_partition.agg(
            count("*"), approx_count_distinct("area_id", 0.2)
        ).collect()


class _TableState(NamedTuple):
    """A table's write count and active slots per partition. Unlisted partitions use only slot 0."""

    write_no: int
    slots: dict[int, list[int]]


class PartitionedTable:
    """A Parquet table in ``<folder>/data`` where later rows replace those with the same ``key``.

    Each partition has a few ``slot`` folders. A write fills a free slot in each affected partition,
    then commits by recording the active slots in a small state file. A write that fails at any
    point therefore leaves the table unchanged, and no row is rewritten until its partition is
    compacted. A freed slot keeps its files until it is reused. Concurrent writers are unsupported.

    ``partitioning`` maps integer partition columns, coarsest first, to their expressions. All rows
    with the same key must belong to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partitioning: Mapping[str, Column],
        key: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._schema = StructType.fromDDL(schema)
        self._partitioning = dict(partitioning)
        self._finest = [*partitioning][-1]
        self._stored_schema = ", ".join(
            [
                schema,
                "write_no BIGINT",
                *(f"{name} INT" for name in [*partitioning, "slot"]),
            ]
        )
        if paths.exists(spark, f"{folder}/data") and not paths.exists(
            spark, self._state_path(0)
        ):
            raise ValueError(
                f"{folder} holds data that this kind of table did not write"
            )
        self._state()

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return self._state().write_no > 0

    def read(self) -> DataFrame:
        """Read the whole table, which is empty until the first write."""
        return self._current(lambda rows: rows, self._overlaid)

    @contextmanager
    def touched_by(self, rows: DataFrame, on: Sequence[str]) -> Iterator[BatchScope]:
        """Yield a ``BatchScope`` with the distinct values of the ``on`` columns in ``rows``.

        Those columns must either include a partition column or determine the finest one.
        """
        partition_col = next(
            (name for name in on if name in self._partitioning), self._finest
        )
        if partition_col not in rows.columns:
            rows = rows.withColumn(partition_col, self._partitioning[partition_col])
        with cached(
            rows.select(*dict.fromkeys([*on, partition_col])).distinct()
        ) as keys_df:
            yield BatchScope(keys_df, partition_col)

    def lookup(self, scope: BatchScope) -> DataFrame:
        """Return the latest rows matching the scope's keys, scanning only their partitions."""

        def filter_to_keys(rows: DataFrame) -> DataFrame:
            candidates_df = _filter_to_scope(rows, scope)
            if scope.is_small:
                return candidates_df
            return candidates_df.join(scope.keys, scope.keys.columns, "left_semi")

        return self._current(filter_to_keys)

    def versions(self, scope: BatchScope) -> DataFrame:
        """Return rows matching the scope's ``covering_keys``, including stored superseded versions.

        This avoids the shuffles of ``lookup`` for callers that rank each key's versions anyway.
        """
        return self._current(
            lambda rows: _filter_to_scope(rows, scope), lambda df, _: df
        )

    def upsert(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Write ``rows``, replacing all rows with the same keys. Empty input changes no data files.

        Set ``clustered`` to skip the shuffle when each task's rows span only a few partitions.
        """
        write_no, slots = self._state()
        if not write_no:
            self._write(rows, partitions=(), clustered=clustered)
            return
        with cached(rows):
            partitions = self._partitions_of(rows)
            if to_compact := [
                part for part in partitions if len(slots.get(part, ())) >= MAX_WRITES
            ]:
                existing_df = self._current(
                    lambda df: df.where(_isin_numbers(self._finest, to_compact))
                )
                unchanged_df = existing_df.join(rows, self._key, "left_anti")
                self._write(
                    unchanged_df.unionByName(rows.to(self._schema)),
                    partitions,
                    cleared=to_compact,
                )
            elif partitions:
                self._write(rows, partitions, clustered=clustered)

    def replace_coarsest(self, rows: DataFrame, value: int) -> None:
        """Overwrite one top-level partition, such as a year, with the ``rows`` that belong to it.

        Subpartitions without new rows are emptied.
        """
        name, expression = next(iter(self._partitioning.items()))
        old_partitions = self._partitions_of(
            self._current(lambda df: df.where(col(name) == value))
        )
        with cached(rows.where(expression == value)) as new_df:
            self._write(new_df, self._partitions_of(new_df), cleared=old_partitions)

    def _current(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        merge_fn: Callable[[DataFrame, Column], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest rows for the keys that ``filter_fn`` selects.

        Compacted partitions need no shuffle. ``merge_fn`` receives the rows of the uncompacted
        partitions and a predicate that matches each partition's oldest write.
        """
        write_no, slots = self._state()
        if not write_no:
            return create_empty_df(self._spark, self._schema)
        stored_df = self._spark.read.schema(self._stored_schema).parquet(
            f"{self._folder}/data"
        )

        def in_active_slots(
            partitions: Iterable[int], max_slots: int = _NUM_SLOTS
        ) -> Column:
            slot_ids = (
                part * _NUM_SLOTS + slot
                for part in partitions
                for slot in slots[part][:max_slots]
            )
            return _isin_numbers(f"{self._finest} * {_NUM_SLOTS} + slot", slot_ids)

        uncompacted = {part for part in slots if len(slots[part]) > 1}
        in_default_slot = (col("slot") == 0) & ~_isin_numbers(self._finest, slots)
        rows = filter_fn(
            stored_df.where(
                in_default_slot | in_active_slots(slots.keys() - uncompacted)
            )
        )
        if uncompacted:
            versions_df = filter_fn(stored_df.where(in_active_slots(uncompacted)))
            latest_df = (
                merge_fn(versions_df, in_active_slots(uncompacted, 1))
                if merge_fn
                else self._latest(versions_df)
            )
            rows = rows.unionByName(latest_df)
        return rows.select(*self._schema.names)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("write_no"))
        )
        return versions_df.withColumn("write_no", version_rank).where("write_no = 1")

    def _overlaid(self, versions_df: DataFrame, in_oldest_write: Column) -> DataFrame:
        """Merge like ``_latest``, without ranking the oldest write (usually most of the table).

        This allows filter pushdown to that base scan, and avoids shuffling it if the delta is small.
        """
        # A join would not match null keys, so those rows are ranked with the delta.
        is_base = reduce(and_, map(isnotnull, self._key), in_oldest_write)
        base_df, delta_df = versions_df.where(is_base), versions_df.where(~is_base)
        if delta_df.count() <= MOST_EXACT_KEYS:
            delta_keys_df = broadcast(delta_df.select(*self._key))
        else:
            num_partitions = estimate_num_partitions(versions_df)
            base_df, delta_df = (
                df.repartition(num_partitions, *self._key) for df in (base_df, delta_df)
            )
            delta_keys_df = delta_df.select(*self._key).hint("merge")
        return base_df.join(delta_keys_df, self._key, "left_anti").unionByName(
            self._latest(delta_df)
        )

    def _write(
        self,
        rows: DataFrame,
        partitions: Sequence[int],
        cleared: Sequence[int] = (),
        clustered: bool = False,
    ) -> None:
        """Write rows to a free slot per partition and free the old slots of ``cleared`` partitions.

        The first write need not list its partitions: those missing from the state use slot 0.
        """
        state = self._state()
        if not state.write_no:
            self._save(state)
        write_no, slots = state.write_no + 1, state.slots
        free_slots = {
            part: min({*range(_NUM_SLOTS)} - {*slots.get(part, [0])})
            for part in partitions
        }
        slot_expr = lit(0)
        for slot_no in set(free_slots.values()):
            slot_partitions = (
                part for part in free_slots if free_slots[part] == slot_no
            )
            slot_expr = when(
                _isin_numbers(self._finest, slot_partitions), slot_no
            ).otherwise(slot_expr)

        partition_cols = [*self._partitioning, "slot"]
        sort_cols = [name for name in _FILE_SORT_COLUMNS if name in self._schema.names]
        output_df = rows.to(self._schema).withColumns(self._partitioning)
        if not clustered:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            output_df = output_df.hint("rebalance", *self._partitioning)
        (
            output_df.withColumns(
                {"write_no": lit(write_no).cast("long"), "slot": slot_expr}
            )
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .write.option(
                "partitionOverwriteMode", "dynamic" if write_no > 1 else "static"
            )
            .parquet(
                f"{self._folder}/data", mode="overwrite", partitionBy=partition_cols
            )
        )

        slots |= {part: [] for part in cleared}
        slots |= {
            part: [*slots.get(part, [0]), free_slots[part]] for part in partitions
        }
        self._save(_TableState(write_no, slots))

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        partitions_df = rows.select(self._partitioning[self._finest]).distinct()
        return [partition for (partition,) in partitions_df.collect()]

    def _state(self) -> _TableState:
        """Load the latest valid state.

        Writes alternate between two state files, so an interrupted write leaves the previous
        state intact.
        """
        states = [_TableState(0, {})]
        for path in map(self._state_path, (0, 1)):
            if not paths.exists(self._spark, path):
                continue
            with suppress(json.JSONDecodeError):
                payload = json.loads(paths.read_text(self._spark, path))
                if payload["layout"] != [*self._partitioning]:
                    layout = ", ".join(payload["layout"])
                    raise ValueError(
                        f"The table in {self._folder} is partitioned by {layout}"
                    )
                states.append(_TableState(payload["write_no"], dict(payload["slots"])))
        return max(states, key=lambda state: state.write_no)

    def _save(self, state: _TableState) -> None:
        slots = [*state.slots.items()]
        payload = {
            "layout": [*self._partitioning],
            "write_no": state.write_no,
            "slots": slots,
        }
        paths.write_text(
            self._spark, self._state_path(state.write_no), json.dumps(payload)
        )

    def _state_path(self, write_no: int) -> str:
        return f"{self._folder}/state-{write_no % 2}.json"


def _filter_to_scope(rows: DataFrame, scope: BatchScope) -> DataFrame:
    keys_df = scope.covering_keys()
    pruned_df = rows.where(_isin_numbers(scope.partition_column, scope.partitions))
    return pruned_df.join(keys_df, keys_df.columns, "left_semi")


def _isin_numbers(expression: str, numbers: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the JVM call that ``isin`` makes for every value."""
    in_list = ", ".join(map(str, numbers))
    return expr(f"{expression} IN ({in_list})" if in_list else "false")
