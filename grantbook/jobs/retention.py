"""Purge expired snapshots from the history."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, text_literal, union_all
from grantbook.jobs.history import PURGED_HEADERS_TABLE, HistoryStore
from grantbook.operators.snapshots import find_expired_snapshots, retention_cutoff
from grantbook.session import map_concurrently
from grantbook.sources.schemas import HISTORY_TABLES
from grantbook.sources.tables import History

log = logging.getLogger(__name__)


def purge_snapshots(store: HistoryStore, run_time: datetime, days_to_keep: int) -> None:
    """Delete expired snapshots from all six tables in a single commit.

    Fully expired segments are dropped without being read, and newer ones are skipped. Only segments that mix expired
    and retained snapshots are rewritten. Replaced files remain until ``store.unused_segments()`` are deleted separately.
    """
    expired_segment = store.stage(
        PURGED_HEADERS_TABLE,
        find_expired_snapshots(store.history().headers, run_time, days_to_keep),
    )
    expired_ids = store.read(PURGED_HEADERS_TABLE, [expired_segment]).selectExpr(
        "snapshot_id"
    )
    tables = [] if expired_ids.isEmpty() else HISTORY_TABLES
    retained_segments = map_concurrently(
        store.spark, lambda table: store.stage_without(table, expired_ids), tables
    )
    store.commit(
        {**retained_segments, PURGED_HEADERS_TABLE: [expired_segment]},
        {"purge": _build_purge_marker(store, run_time, days_to_keep)},
    )
    log.info("purged the snapshots captured before %s", store.marks["purge"]["cutoff"])


def is_purge_complete(
    store: HistoryStore, run_time: datetime, days_to_keep: int
) -> bool:
    """Return whether the last completed purge used the same cutoff and nothing has been captured since."""
    return store.marks.get("purge") == _build_purge_marker(
        store, run_time, days_to_keep
    )


def _build_purge_marker(
    store: HistoryStore, run_time: datetime, days_to_keep: int
) -> dict:
    cutoff = retention_cutoff(run_time, days_to_keep)
    return {"cutoff": cutoff.isoformat(), "highest id": store.marks.get("highest id")}


def summarize_purge(before: History, after: History) -> DataFrame:
    """Return each history table's row counts before and after a purge."""
    # Add an uncounted placeholder row per table so that empty tables still appear in the summary.
    table_names = ", ".join(map(text_literal, HISTORY_TABLES))
    dfs = [
        before.headers.sparkSession.sql(
            f"SELECT explode(array({table_names})) AS table_name"
        )
    ]
    for table in HISTORY_TABLES:
        dfs.append(
            before.table(table).selectExpr(f"'{table}' AS table_name", "true AS before")
        )
        dfs.append(
            after.table(table).selectExpr(f"'{table}' AS table_name", "true AS after")
        )
    return aggregate(
        union_all(dfs),
        ["table_name"],
        rows_before="count(before)",
        rows_deleted="count(before) - count(after)",
        rows_after="count(after)",
    )
