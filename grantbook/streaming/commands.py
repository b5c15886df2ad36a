"""Path-based entry points for the streaming jobs. Each runs until it is stopped or has caught up.

An inbox is the landing folder for one table's Parquet files. ``store_dir`` holds the stream's output
tables and checkpoint. Pass a trigger ``interval`` such as ``"1 minute"`` to keep running; without one the stream
processes the available files and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.sources.tables import DataDir, History
from grantbook.streaming import requests, snapshots
from grantbook.streaming.runner import StreamConfig


def stream_current_snapshots(
    spark: SparkSession, header_inbox: str, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Track the latest snapshot of each database as headers arrive."""
    store = snapshots.open_current_snapshots(spark, store_dir)
    snapshots.track_current_snapshots(
        store, header_inbox, StreamConfig(interval)
    ).awaitTermination()
    return store.read("current_snapshots")


def stream_membership_sightings(
    spark: SparkSession,
    membership_inbox: str,
    data_dir: DataDir,
    store_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Track when each role membership was first and last captured."""
    store = snapshots.open_membership_sightings(spark, store_dir)
    snapshots.track_membership_sightings(
        store,
        membership_inbox,
        lambda: History.read(spark, data_dir),
        StreamConfig(interval),
    ).awaitTermination()
    return store.read("sightings")


def stream_apply_plans(
    spark: SparkSession,
    request_inbox: str,
    data_dir: DataDir,
    store_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Write the executable statements for each apply request as it arrives."""
    store = requests.open_apply_plans(spark, store_dir)
    requests.process_apply_requests(
        store,
        request_inbox,
        lambda: History.read(spark, data_dir),
        StreamConfig(interval),
    ).awaitTermination()
    return store.read("plans")


def stream_request_bursts(
    spark: SparkSession, request_inbox: str, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Detect bursts of requests on a server, such as retries or bulk removals."""
    store = requests.open_request_bursts(spark, store_dir)
    requests.detect_request_bursts(
        store, request_inbox, StreamConfig(interval)
    ).awaitTermination()
    return store.read("bursts")


def stream_request_confirmations(
    spark: SparkSession,
    request_inbox: str,
    header_inbox: str,
    store_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Match each request that changes a database with the next snapshot of that database."""
    store = requests.open_request_confirmations(spark, store_dir)
    requests.confirm_requests(
        store, request_inbox, header_inbox, StreamConfig(interval)
    ).awaitTermination()
    return store.read("confirmations")
