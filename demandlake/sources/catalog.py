"""Publish tables to the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandlake.concurrency import run_concurrently
from demandlake.sources import paths
from demandlake.sources.scratch import create_scratch_folder, register_cleanup


@dataclass(frozen=True)
class Schema:
    """A target catalog schema for published tables.

    With a ``location``, tables are external and stored in ``<location>/<table>``; without one,
    they are managed tables. ``format`` may be any table format installed on the cluster.
    """

    name: str
    location: str | None = None
    format: str = "parquet"

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Create the schema if needed, overwrite the table's data and schema, and read it back."""
        self._create(df.sparkSession)
        return self._replace(df, table)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently."""
        spark = next(iter(tables.values())).sparkSession
        self._create(spark)
        writes = [partial(self._replace, df, table) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(spark, *writes)))

    def _replace(self, df: DataFrame, table: str) -> DataFrame:
        writer = (
            df.write.format(self.format)
            .mode("overwrite")
            .option("overwriteSchema", True)
        )
        if self.location:
            writer = writer.option("path", f"{self._folder(df.sparkSession)}/{table}")
        writer.saveAsTable(self.qualified(table))
        return df.sparkSession.table(self.qualified(table))

    def _create(self, spark: SparkSession) -> None:
        create_sql = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER({name})"
        if self.location:
            spark.sql(
                create_sql + " LOCATION {location}",
                name=self.name,
                location=self._folder(spark),
            )
        else:
            spark.sql(create_sql, name=self.name)

    def _folder(self, spark: SparkSession) -> str:
        """Return the absolute location, as the catalog resolves relative paths in the warehouse."""
        return paths.absolute(spark, self.location)


def create_temp_schema(spark: SparkSession, label: str) -> Schema:
    """Return a uniquely named schema that is stored in a new scratch folder and dropped with it.

    Dropping it requires an active session. With a persistent catalog, use a ``working_scope``.
    """
    schema = Schema(
        f"demandlake_{label}_{uuid.uuid4().hex}", create_scratch_folder(spark, label)
    )

    def drop_schema() -> None:
        if SparkSession.getActiveSession() is not None:
            spark.sql(
                "DROP SCHEMA IF EXISTS IDENTIFIER({name}) CASCADE", name=schema.name
            )

    register_cleanup(drop_schema)
    return schema
