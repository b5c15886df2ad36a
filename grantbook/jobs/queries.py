"""Batch job entry points that take directory paths.

``data_dir`` contains the catalog export and the requests. ``history_dir`` is the history that a job
modifies; see :class:`HistoryStore` for how to create one. Without it the job is a dry run on a scratch
copy of the history in ``data_dir``, and only its summary is useful. ``data_dir`` is never written to.

A job that modifies a history requires a ``run_time``, which distinguishes a new run from a retry.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantbook.defaults import DAYS_TO_KEEP, RUN_TIME
from grantbook.jobs import (
    answer,
    current_grants,
    nightly,
    retention,
    snapshot,
    validation,
)
from grantbook.jobs.history import HistoryStore
from grantbook.jobs.snapshot import DATABASE_COUNTS, SERVER_COUNTS, count_facts
from grantbook.scratch import materialize, scratch_path
from grantbook.sources.tables import Catalog, DataDir, History, read_requests

log = logging.getLogger(__name__)


def snapshot_database(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None = None,
    run_time: datetime | None = None,
    unmatched_dir: str | None = None,
) -> DataFrame:
    """Capture the requested databases. Requests for unknown databases are written to ``unmatched_dir``."""
    catalog = Catalog.read(spark, data_dir)
    requests = read_requests(spark, data_dir)
    store, run_time = _init_run(spark, data_dir, history_dir, run_time)
    new_snapshots = snapshot.snapshot_database(store, catalog, requests, run_time)
    if n_unmatched := materialize(
        snapshot.get_unmatched_requests(catalog, requests), unmatched_dir
    ).count():
        log.warning("%d snapshot requests name no known database", n_unmatched)
    return count_facts(new_snapshots, DATABASE_COUNTS)


def snapshot_all_databases(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None = None,
    run_time: datetime | None = None,
    include_system: bool = True,
) -> DataFrame:
    """Capture every online database, and count each new snapshot's facts."""
    store, run_time = _init_run(spark, data_dir, history_dir, run_time)
    new_snapshots = snapshot.snapshot_all_databases(
        store, Catalog.read(spark, data_dir), run_time, include_system
    )
    return count_facts(new_snapshots, DATABASE_COUNTS)


def snapshot_server(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Capture every server's role members and grants, and count each new snapshot's facts."""
    store, run_time = _init_run(spark, data_dir, history_dir, run_time)
    new_snapshots = snapshot.snapshot_server(
        store, Catalog.read(spark, data_dir), run_time
    )
    return count_facts(new_snapshots, SERVER_COUNTS)


def snapshot_everything(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Capture every server and online database in one run, and count each new snapshot's facts."""
    store, run_time = _init_run(spark, data_dir, history_dir, run_time)
    new_snapshots = snapshot.snapshot_everything(
        store, Catalog.read(spark, data_dir), run_time
    )
    return count_facts(
        new_snapshots,
        {**DATABASE_COUNTS, "n_server_facts": ("snapshot_server_permissions", "true")},
    )


def purge_snapshots(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None = None,
    run_time: datetime | None = None,
    days_to_keep: int = DAYS_TO_KEEP,
) -> DataFrame:
    """Delete snapshots older than ``days_to_keep``, and count the rows deleted from each table."""
    store, run_time = _init_run(spark, data_dir, history_dir, run_time)
    before = store.history()
    retention.purge_snapshots(store, run_time, days_to_keep)
    return retention.summarize_purge(before, store.history())


def nightly_run(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None = None,
    run_time: datetime | None = None,
    days_to_keep: int = DAYS_TO_KEEP,
) -> DataFrame:
    """Capture the fleet, purge expired snapshots and publish the access report. The job is idempotent."""
    store, run_time = _init_run(spark, data_dir, history_dir, run_time)
    return nightly.nightly_run(
        store, Catalog.read(spark, data_dir), run_time, days_to_keep
    )


def answer_requests(
    spark: SparkSession, data_dir: DataDir, answers_dir: str | None = None
) -> DataFrame:
    """Plan requests of all types, upsert the plans into ``answers_dir`` and return each request's outcome."""
    store = answer.open_answer_store(spark, answers_dir or scratch_path(spark))
    catalog = Catalog.read(spark, data_dir)
    history = History.read(spark, data_dir)
    return answer.answer_requests(
        store, catalog, history, read_requests(spark, data_dir)
    )


def merge_current_grants(
    spark: SparkSession,
    data_dir: DataDir,
    grants_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge the snapshots in ``data_dir`` into the current grants table in ``grants_dir``, and return that table."""
    store = current_grants.open_current_grants(spark, grants_dir or scratch_path(spark))
    return current_grants.backfill(store, History.read(spark, data_dir), batches)


def validate_history(
    spark: SparkSession, data_dir: DataDir, quarantine_dir: str | None = None
) -> DataFrame:
    """Count the history's invalid rows, and copy them to ``quarantine_dir``."""
    return validation.validate_history(History.read(spark, data_dir), quarantine_dir)


def _init_run(
    spark: SparkSession,
    data_dir: DataDir,
    history_dir: str | None,
    run_time: datetime | None,
) -> tuple[HistoryStore, datetime]:
    if not history_dir:
        log.info("no history folder was given, so this is a dry run on a scratch copy")
        return (
            HistoryStore(spark, scratch_path(spark), seed=data_dir),
            run_time or RUN_TIME,
        )
    if not run_time:
        raise ValueError(f"a job on the history in {history_dir} needs a run_time")
    return HistoryStore(spark, history_dir), run_time
