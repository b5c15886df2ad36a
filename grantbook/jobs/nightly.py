"""Scheduled nightly job: capture the fleet, apply retention and publish the access report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import join_on
from grantbook.jobs.history import (
    PURGED_HEADERS_TABLE,
    REPORT_TABLE,
    REPORTED_HEADERS_TABLE,
    HistoryStore,
)
from grantbook.jobs.retention import is_purge_complete, purge_snapshots
from grantbook.jobs.snapshot import snapshot_everything
from grantbook.operators.reports import current_permissions
from grantbook.operators.snapshots import current_snapshots, fetch_snapshots
from grantbook.sources.tables import Catalog


def nightly_run(
    store: HistoryStore, catalog: Catalog, run_time: datetime, days_to_keep: int
) -> DataFrame:
    """Run the three stages and return per-server counts of snapshots added, purged and stored.

    Each stage commits its result together with a progress marker. After an interruption, the same call resumes
    at the first unfinished stage. Old snapshots are never purged before the new ones are committed.
    """
    new_snapshots = snapshot_everything(store, catalog, run_time)
    if not is_purge_complete(store, run_time, days_to_keep):
        purge_snapshots(store, run_time, days_to_keep)
    if store.marks.get("report after purge") != store.marks["purge"]:
        store.commit(_stage_report(store), {"report after purge": store.marks["purge"]})

    metric_sources = {
        "n_added": new_snapshots.headers,
        "n_purged": store.read(PURGED_HEADERS_TABLE),
        "n_stored": store.history().headers,
        "n_report_rows": store.read(REPORT_TABLE),
    }
    tagged_df = union_all(
        df.selectExpr("server_name", f"'{name}' AS counter")
        for name, df in metric_sources.items()
    )
    return aggregate(
        tagged_df,
        ["server_name"],
        **{name: f"count_if(counter = '{name}')" for name in metric_sources},
    )


def _stage_report(store: HistoryStore) -> dict[str, list[str]]:
    """Build the access report incrementally and return its staged segments.

    Snapshots are immutable, so rows for those that are still current are reused from the previous report.
    Only unreported snapshots are read from the history, which is usually just that night's capture.
    """
    history = store.history()
    header_segment = store.stage(
        REPORTED_HEADERS_TABLE, current_snapshots(history.headers)
    )
    latest_headers = store.read(REPORTED_HEADERS_TABLE, [header_segment])
    unreported = fetch_snapshots(
        history,
        join_on(
            latest_headers, store.read(REPORTED_HEADERS_TABLE), ["snapshot_id"], "anti"
        ),
    )
    reused_df = join_on(
        store.read(REPORT_TABLE), latest_headers, ["snapshot_id"], "semi"
    )
    return {
        REPORTED_HEADERS_TABLE: [header_segment],
        REPORT_TABLE: [
            store.stage(REPORT_TABLE, reused_df.union(current_permissions(unreported)))
        ],
    }
