"""Working storage that survives the loss of executors."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from demandlake.sources import paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("working_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then works inside its warehouse folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = _generate_unique_path(
            spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"
        )
        paths.make_temporary_folder(spark, folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(
    spark: SparkSession, label: str, *, scoped: bool = True
) -> str:
    """A new folder inside the shared one.

    It goes when the enclosing ``working_scope`` ends. Outside any, or if not ``scoped``, it lasts
    until the application exits.
    """
    folder = _generate_unique_path(get_scratch_root(spark), label)
    remove = paths.make_temporary_folder(spark, folder)
    if scoped and (scope := _current_scope.get()) is not None:
        scope.callback(remove)
    return folder


def register_cleanup(action: Callable[[], None]) -> None:
    """Run an action when the enclosing ``working_scope`` ends or, outside any, at exit."""
    scope = _current_scope.get()
    (atexit.register if scope is None else scope.callback)(action)


@contextmanager
def working_scope() -> Iterator[None]:
    """Remove the working tables made inside a block when it ends. Scopes may be nested."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def releases_working_tables(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job store its result and then remove the working tables that led to it.

    The job's first argument must be a DataFrame or the session.
    """

    @wraps(job)
    def run(first: DataFrame | SparkSession, *args, **kwargs) -> DataFrame:
        spark = first.sparkSession if isinstance(first, DataFrame) else first
        folder = create_scratch_folder(spark, job.__name__.strip("_"))
        with working_scope():
            return _store(job(first, *args, **kwargs), folder)

    return run


def materialize(
    rows: DataFrame, label: str, *partition_by: str, **options: int | str
) -> DataFrame:
    """Compute rows once, into a Parquet table in the shared folder, and read that back.

    Like ``checkpoint()`` this cuts the lineage. It also lets later steps prune columns, and gives
    the planner the table's true size, so that it is broadcast only if it really is small.
    """
    return _store(
        rows, create_scratch_folder(rows.sparkSession, label), *partition_by, **options
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows in executor storage for the length of a block. Lost parts are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _store(
    rows: DataFrame, folder: str, *partition_by: str, **options: int | str
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _generate_unique_path(parent: str, label: str) -> str:
    return f"{parent.rstrip('/')}/demandlake-{label}-{uuid.uuid4().hex}"
