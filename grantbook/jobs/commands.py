"""Commands for initializing and maintaining the data directories used by the jobs."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from grantbook.jobs import deliveries, ingest
from grantbook.jobs.history import REPORT_TABLE, HistoryStore
from grantbook.plans.scripts import read_script
from grantbook.sources.store import TableStore
from grantbook.sources.tables import History


def load_catalog_exports(
    spark: SparkSession,
    export_dir: str,
    catalog_dir: str,
    quarantine_dir: str,
    text_format: str = "json",
) -> DataFrame:
    """Load the servers' JSON or CSV exports into typed tables and quarantine invalid rows."""
    return ingest.load_catalog_exports(
        spark, export_dir, catalog_dir, quarantine_dir, text_format
    )


def import_history(spark: SparkSession, seed_dir: str, history_dir: str) -> DataFrame:
    """Initialize a history store from the six Parquet tables in ``seed_dir`` and return its snapshot headers."""
    store = HistoryStore(spark, history_dir)
    store.take_over(History.read(spark, seed_dir))
    return store.history().headers


def import_server_histories(
    spark: SparkSession, delivery_dir: str, delivery: int, history_dir: str
) -> DataFrame:
    """Import a numbered delivery of per-server histories into the fleet history and return all imported snapshots."""
    store = HistoryStore(spark, history_dir)
    deliveries.import_delivery(store, delivery_dir, delivery)
    return deliveries.get_imported_snapshots(store)


def published_report(spark: SparkSession, history_dir: str) -> DataFrame:
    """Return the access report published by the latest nightly run."""
    return HistoryStore(spark, history_dir).read(REPORT_TABLE)


def print_script(spark: SparkSession, scripts_dir: str, request_id: int) -> None:
    """Print one request's script from the output of ``apply_script``."""
    sys.stdout.writelines(read_script(spark, scripts_dir, request_id))


def unused_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the unreferenced segment directories in a history or other store, for manual cleanup."""
    paths = TableStore(spark, store_dir, {}).unused_segments()
    return spark.createDataFrame([(path,) for path in paths], "path string")
