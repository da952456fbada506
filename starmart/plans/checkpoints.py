"""Intermediate results, stored as Parquet in the cluster's shared checkpoint directory.

A written table survives executor loss, and unlike a cached plan it has accurate size statistics,
so Spark broadcasts it only when it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.sources.folders import OwnedFolder

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_application_lock = threading.Lock()
_scratch_scope: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    with _application_lock:
        parent = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _application_folders:
            folder = OwnedFolder(spark, f"{parent}/starmart-{uuid.uuid4().hex}")
            folder.remove_at_exit()
            _application_folders[key] = folder
        return _application_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up with the enclosing scope, or else the application."""
    parent = _scratch_scope.get() or _get_application_folder(spark)
    return f"{parent.path}/{prefix}_{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate results written inside the block when it exits."""
    folder = OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def _write_and_reopen(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Eagerly write `df` and read it back to truncate its lineage. `options` are passed to the writer."""
    return _write_and_reopen(df, scratch_path(df.sparkSession, "rows"), **options)


class Checkpoint:
    """A materialized DataFrame with a few aggregate measures, such as a loop's convergence criterion.

    `advance` deletes the previous checkpoint, so a loop of any length stores at most two.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        spark = df.sparkSession
        self._measures = measures
        self._folder = OwnedFolder(spark, scratch_path(spark, "step"))
        self.rows = _write_and_reopen(df, f"{self._folder.path}/rows")
        self._measured = dict(
            zip(measures, self.rows.agg(*measures.values()).collect()[0])
        )

    def __getitem__(self, measure: str) -> Any:
        return self._measured[measure]

    def advance(self, df: DataFrame) -> "Checkpoint":
        """Checkpoint the next iteration with the same measures. This checkpoint can't be read afterwards."""
        next_checkpoint = Checkpoint(df, **self._measures)
        self._folder.remove()
        return next_checkpoint
