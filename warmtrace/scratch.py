"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from warmtrace.concurrency import run_concurrently
from warmtrace.session import default_settings
from warmtrace.sources.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_paths: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir`` and ensure checkpointing is enabled.

    A checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="warmtrace-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, deleted when its ``scratch_scope`` or the application exits."""
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    folder = SharedPath(spark, path)
    folder.make_temporary_folder()
    _scope_paths.get([]).append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this scope. Plans that read them cannot run afterwards."""
    created_paths: list[SharedPath] = []
    token = _scope_paths.set(created_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for folder in created_paths:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that multiple jobs can reuse the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to get column pruning and accurate size statistics for joins."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "table"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files on query completion instead of garbage collection, unless the session overrides this."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables and shuffle files."""
    folder = scratch_folder(spark, "table")
    with scratch_scope(), shuffle_cleanup(spark):
        return _write_and_reload(compute(), folder)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
