"""Intermediate results that outlive a lost executor, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import FarehouseError
from farehouse.sources import filesystem
from farehouse.sources.parquet import microsecond_timestamps

Materializer = Callable[[DataFrame], DataFrame]

# Spark local property holding the folder of the innermost active scope. Jobs submitted in parallel inherit it.
_SCOPE_KEY = "farehouse.scratch.scope"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise FarehouseError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="farehouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted with the active :func:`scratch_scope` or, if none, at application exit."""
    if scope_folder := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        return filesystem.create_unique_folder(spark, scope_folder, prefix)
    return filesystem.create_session_folder(spark, get_checkpoint_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block, to limit storage use in long sessions.

    DataFrames built in the block may depend on those tables, so write or collect them before it exits.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with temporary_folder(spark) as folder:
        sc.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty shared folder and deletes it on exit."""
    return filesystem.work_folder(spark, get_checkpoint_folder(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet scratch table and read it back, to avoid recomputation.

    Unlike a checkpoint, the table has size statistics and supports column pruning, so downstream
    joins broadcast it when it is small and shuffle it otherwise.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


def make_iteration_materializer(spark: SparkSession) -> Materializer:
    """Return a :func:`materialize` variant for iterative algorithms that retains only the latest two results."""
    folder = create_scratch_folder(spark, "loop")
    subfolders = cycle(["even", "odd"])
    return lambda rows: _materialize_to_parquet(rows, f"{folder}/{next(subfolders)}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant whose tables are deleted when the block exits."""
    with temporary_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with microsecond_timestamps(rows.sparkSession):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
