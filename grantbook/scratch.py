"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materialized data survives executor loss and truncates the lineage of iterative jobs. Parquet also gives
Spark accurate size statistics, which avoids shuffling the fact tables when joining them to a small table.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It is required except in local mode, which defaults to the temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path, cleaned up when the enclosing :func:`scratch_scope` (or else the application) exits."""
    return _application_folder(spark, checkpoint_folder(spark)).reserve(_scope.get())


@lru_cache(maxsize=8)
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Intended for streaming jobs, which never exit."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    ``path`` must not already exist. It defaults to a scratch directory.
    """
    spark = df.sparkSession
    if path:
        df.write.parquet(path)
    else:
        path = write_without_success_marker(df, scratch_path(spark))
    return spark.read.schema(df.schema).parquet(path)


def write_without_success_marker(df: DataFrame, path: str) -> str:
    """Write Parquet without the ``_SUCCESS`` marker and return ``path``. Use for output that no other job waits for."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return path
