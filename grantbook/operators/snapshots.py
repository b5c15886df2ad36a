"""Select snapshots by their headers.

Ids are assigned in arrival order and a snapshot can arrive late, so recency is always based on
``capture_date``; the id only breaks ties.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from grantbook import limits
from grantbook.functions.expressions import aggregate, timestamp_literal, union_all
from grantbook.functions.joins import LookupTable, flag_matches, join_on, lookup_join
from grantbook.functions.numbering import number_rows
from grantbook.operators import capture
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, HEADER_COLUMNS, SERVER_SNAPSHOT
from grantbook.sources.tables import Catalog, History

LATEST_SNAPSHOT_ID_EXPR = "max(struct(capture_date, snapshot_id)).snapshot_id"


def current_snapshots(headers: DataFrame) -> DataFrame:
    """Return the latest header for each database and the latest server-level header for each server."""
    latest_headers = aggregate(
        headers,
        DATABASE,
        snapshot_id=LATEST_SNAPSHOT_ID_EXPR,
        capture_date="max(capture_date)",
    )
    return latest_headers.selectExpr(*HEADER_COLUMNS)


def filter_history_by_headers(history: History, headers: DataFrame) -> History:
    """Filter the history to the snapshots in ``headers``.

    Segments with no matching id are pruned, and rows from other snapshots are filtered out during the scan.
    """
    headers = materialize(headers)
    return _filter_by_snapshot_ids(
        history, headers.selectExpr("snapshot_id")
    ).with_headers(headers)


def drop_failed_captures(history: History) -> History:
    """Drop the headers of failed captures, which would look as if every grant had been revoked."""
    return history.with_headers(
        join_on(history.headers, history.permissions, ["snapshot_id"], "semi")
    )


def get_latest_history(history: History) -> History:
    """Filter the history to the latest snapshot of each database."""
    return filter_history_by_headers(history, current_snapshots(history.headers))


def fetch_snapshots(history: History, requested: DataFrame) -> History:
    """Read only the snapshots whose ``snapshot_id`` appears in the materialized table ``requested``.

    A join alone would scan the whole history for a handful of snapshots. Instead, segments are pruned and the ids
    are pushed down to Parquet to skip row groups: as an IN list if there are few, otherwise as a range.
    """
    ids = requested.selectExpr("snapshot_id").distinct()
    max_in_list_size = limits.MAX_LISTED_SNAPSHOTS.for_session_of(requested)
    id_literals = [str(row.snapshot_id) for row in ids.take(max_in_list_size + 1)]
    if len(id_literals) > max_in_list_size:
        return _filter_by_snapshot_ids(history, ids)
    return history.near(ids).where(
        f"snapshot_id IN ({', '.join(id_literals) or 'NULL'})"
    )


def _filter_by_snapshot_ids(history: History, ids: DataFrame) -> History:
    count, min_id, max_id = ids.selectExpr(
        "count(*)", "min(snapshot_id)", "max(snapshot_id)"
    ).first()
    lookup = LookupTable(ids, n_bytes=16 * count)
    in_range = history.near(ids).where(
        f"snapshot_id BETWEEN {min_id} AND {max_id}" if count else "false"
    )
    return in_range.changed(lambda _, rows: lookup.join(rows, ["snapshot_id"], "semi"))


def with_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Join ``rows`` to the materialized table ``headers`` on ``snapshot_id``, dropping unmatched rows."""
    return lookup_join(rows, headers, ["snapshot_id"])


def build_timeline(headers: DataFrame) -> DataFrame:
    """Materialize ``headers`` with ``position``, a 1-based row number per database, oldest snapshot first."""
    return materialize(
        number_rows(headers, DATABASE, ["capture_date", "snapshot_id"], "position")
    )


def retention_cutoff(now: datetime, days_to_keep: int) -> datetime:
    """Return the earliest capture time within the retention period."""
    if days_to_keep < 0:
        raise ValueError(f"days_to_keep must not be negative, got {days_to_keep}")
    return now - timedelta(days=days_to_keep)


def find_expired_snapshots(
    headers: DataFrame, now: datetime, days_to_keep: int
) -> DataFrame:
    """Return the headers that a purge would delete. A database's last snapshot is not exempt."""
    return headers.where(
        f"capture_date < {timestamp_literal(retention_cutoff(now, days_to_keep))}"
    )


def check_snapshot_coverage(
    catalog: Catalog,
    history: History,
    now: datetime,
    days_to_keep: int,
    cadence: timedelta = timedelta(days=1),
) -> DataFrame:
    """Check whether each live or previously captured database could be restored from a recent snapshot.

    ``status`` is the most severe finding: ``never_captured``, ``expiring`` (the next purge deletes its last
    snapshot), ``not_live``, ``empty`` (the latest snapshot has no grants), ``stale`` (older than
    ``cadence``) or ``ok``.
    """
    live_databases = capture.select_databases(catalog).selectExpr(
        *DATABASE, "true AS is_live"
    )
    databases = aggregate(
        union_all([history.headers, live_databases]).where(
            f"database_name <> '{SERVER_SNAPSHOT}'"
        ),
        DATABASE,
        n_snapshots="count(snapshot_id)",
        last_capture="max(capture_date)",
        snapshot_id=LATEST_SNAPSHOT_ID_EXPR,
        is_live="count(is_live) > 0",
    )
    return flag_matches(
        databases, history.permissions, ["snapshot_id"], "has_grants"
    ).selectExpr(
        *DATABASE,
        "n_snapshots",
        "last_capture",
        f"""CASE WHEN n_snapshots = 0 THEN 'never_captured'
                 WHEN last_capture < {timestamp_literal(retention_cutoff(now, days_to_keep))} THEN 'expiring'
                 WHEN NOT is_live THEN 'not_live'
                 WHEN NOT has_grants THEN 'empty'
                 WHEN last_capture < {timestamp_literal(now - cadence)} THEN 'stale'
                 ELSE 'ok' END AS status""",
    )
