"""An isolated Spark session for corpus operators, so they never modify the caller's configuration."""

from __future__ import annotations

from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Defaults, each applied only if the caller has not set it.
_SETTINGS = {
    # The JVM and Python both retain their largest buffers, so large batches cause executor memory pressure.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Otherwise shuffle files remain until garbage collection, and a job needs disk space for all its steps at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def with_tuned_session(df: DataFrame) -> DataFrame:
    """Return ``df`` in a session with its current configuration plus defaults tuned for large texts."""
    spark = df.sparkSession
    caller_conf = df.sparkSession.conf.getAll
    if caller_conf.keys() >= _SETTINGS.keys():
        return df
    tuned_session = _create_session(spark, frozenset((_SETTINGS | caller_conf).items()))
    view_name = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return tuned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=8)
def _create_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
