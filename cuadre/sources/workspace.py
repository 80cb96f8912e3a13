"""Manage job output folders and intermediate tables.

Intermediate tables are written to the shared folder set by `spark.checkpoint.dir`, so they survive
executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cuadre.session import temporary_settings
from cuadre.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.cuadre.output"

_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="cuadre-")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return _get_local_temp_folder()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/cuadre/{purpose}-{uuid4().hex}"


def resolve_job_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return a job's folder under `output` or the configured output, falling back to a new scratch path."""
    root = output or spark.conf.get(OUTPUT_SETTING, None)
    return f"{str(root).rstrip('/')}/{job}" if root else new_scratch_path(spark, job)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that `materialize` wrote inside the `with` block.

    Lazy DataFrames may still depend on those tables, so write or show them within the block. Yields
    a function that retains a table by transferring its ownership to the enclosing scope.
    """
    scope_paths: list[str] = []
    parent_paths = _scoped_scratch_paths.get([])
    token = _scoped_scratch_paths.set(scope_paths)

    def retain(df: DataFrame) -> DataFrame:
        scope_paths.remove(_scratch_paths[df])
        parent_paths.append(_scratch_paths[df])
        return df

    try:
        yield retain
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scope_paths:
            files.remove_owned_folder(spark, path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as soon as each action completes."""
    return temporary_settings(spark, _LOW_DISK_SETTINGS)


def materialize(
    rows: DataFrame, purpose: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a scratch table to truncate lineage, then read it back, using `read_session` if given."""
    spark = read_session or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    files.register_owned_folder(path)
    _scoped_scratch_paths.get([]).append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Each DataFrame must come directly from `materialize`."""
    for df in dfs:
        files.remove_owned_folder(df.sparkSession, _scratch_paths.pop(df))


def materialize_and_measure(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, purpose), observation.get
