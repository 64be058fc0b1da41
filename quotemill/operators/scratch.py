"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet and reading it back. That survives the loss of any executor, and
it gives the optimizer the result's true size, on which the choice of join then rests.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quotemill.sources.files import ManagedFolder

_application_folders: dict[str, ManagedFolder] = {}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_lock = threading.Lock()


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the underlying files. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``rows`` to scratch storage, collecting the aggregate ``metrics`` in the same pass."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.parquet(folder.path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return Snapshot(materialized, observation.get if metrics else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so a plan can reuse them without recomputation."""
    return snapshot(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder shared by all executors. Any enclosing scratch scope removes it on exit."""
    root = _shared_root(spark)
    app_folder = _application_folders.setdefault(
        root, ManagedFolder(spark, root, "quotemill")
    )
    folder = ManagedFolder(spark, app_folder.path, label)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders this thread creates within the context and remove them on exit."""
    scope_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def clear_scratch() -> None:
    """Remove this process's scratch folders. Call only after all results have been consumed."""
    while _application_folders:
        _application_folders.popitem()[1].remove()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _lock:
        return f"file://{_local_temp_root().name}"


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quotemill-", ignore_cleanup_errors=True)
