"""Read incoming files as a stream, and apply each micro-batch to stored tables exactly once.

Snapshots and requests can arrive weeks late and must not be dropped, so no stream here uses a watermark. The
state store is kept small by holding only aggregates; anything larger is stored in the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grantbook.scratch import scratch_path, scratch_scope, write_without_success_marker
from grantbook.sources.schemas import INPUT_TABLES
from grantbook.sources.store import TableStore

# Stages the changes for one micro-batch and returns the segment lists to commit.
BatchStep = Callable[[DataFrame], dict[str, list[str]]]


@dataclass(frozen=True)
class StreamConfig:
    """Runtime settings for a streaming query.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes the available data and stops.
    ``state_partitions`` overrides the session's shuffle partition count for the stream's state; it cannot
    be changed after the first start.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, config: StreamConfig
) -> DataFrame:
    """Stream an input table's Parquet files from ``inbox`` and its subfolders."""
    # By default Spark ignores files more than a week older than the latest one it has seen.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if config.files_per_batch:
        options["maxFilesPerTrigger"] = str(config.files_per_batch)
    return (
        spark.readStream.schema(INPUT_TABLES[table]).options(**options).parquet(inbox)
    )


def start(
    stream_df: DataFrame,
    store: TableStore,
    stage_batch: BatchStep,
    config: StreamConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``stage_batch`` and commits the result.

    The batch id is committed with the tables, so a batch that Spark replays after a restart is not applied
    twice. The checkpoint is kept in the store's folder, since neither is valid without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a replayed batch must be fully consumed, or Spark would not save its state. Reading it back
            # moves processing out of the stream's own session, where adaptive query execution may be disabled.
            path = write_without_success_marker(batch_df, scratch_path(store.spark))
            if batch_id > store.marks.get("stream batch", -1):
                staged = stage_batch(
                    store.spark.read.schema(batch_df.schema).parquet(path)
                )
                store.commit(staged, {"stream batch": batch_id})

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(store.spark, config.state_partitions):
        return writer.start(checkpointLocation=f"{store.folder}/checkpoint")


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A stream copies the session config when it starts, so the original value can be restored immediately.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, partitions or original_value)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
