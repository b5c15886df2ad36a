"""Incrementally update the current grants table from snapshot batches, without rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.joins import join_on
from grantbook.operators.reports import get_distinct_grants
from grantbook.operators.snapshots import current_snapshots, fetch_snapshots
from grantbook.scratch import materialize
from grantbook.session import run_concurrently
from grantbook.sources.batches import build_range_predicates
from grantbook.sources.keyed import KeyedStore
from grantbook.sources.schemas import DATABASE, HEADER_SCHEMA
from grantbook.sources.tables import History

_SCHEMAS = {
    # Merged snapshots are tracked separately because a database whose latest snapshot is empty has no grant rows.
    "merged_snapshots": HEADER_SCHEMA,
    "grants": f"""{HEADER_SCHEMA}, user_name string, class_desc string, state string, permission_name string,
        schema_name string, object_name string, column_name string""",
}


def open_current_grants(spark: SparkSession, store_dir: str) -> KeyedStore:
    """Open the store for the ``grants`` and ``merged_snapshots`` tables."""
    return KeyedStore(
        spark,
        store_dir,
        _SCHEMAS,
        dict.fromkeys(_SCHEMAS, DATABASE),
        placed_by=DATABASE,
    )


def merge_snapshots(store: KeyedStore, batch: History) -> None:
    """Replace the grants of each database whose latest snapshot in ``batch`` is newer than the last one merged.

    The merge is idempotent: late-arriving snapshots and replayed batches have no effect.
    """
    merged_headers = store.look_up(
        "merged_snapshots", batch.headers.selectExpr(*DATABASE)
    )
    merged_headers = merged_headers.selectExpr(
        *DATABASE, "struct(capture_date, snapshot_id) AS merged"
    )
    newer_headers = join_on(
        current_snapshots(batch.headers), merged_headers, DATABASE, "left"
    ).where("merged IS NULL OR struct(capture_date, snapshot_id) > merged")
    headers_to_merge = materialize(newer_headers.drop("merged"))
    if headers_to_merge.isEmpty():
        return
    grants = get_distinct_grants(
        fetch_snapshots(batch, headers_to_merge).with_headers(headers_to_merge)
    )
    staged_headers, staged_grants = run_concurrently(
        store.spark,
        lambda: store.stage_changes("merged_snapshots", headers_to_merge),
        lambda: store.stage_changes("grants", grants, removed=headers_to_merge),
    )
    store.commit(staged_headers | staged_grants)


def backfill(store: KeyedStore, history: History, n_batches: int) -> DataFrame:
    """Merge the full history in arrival order, split into ``n_batches`` batches, and return the grants table."""
    for predicate in build_range_predicates(history.headers, "snapshot_id", n_batches):
        merge_snapshots(store, history.where(predicate))
    return store.read("grants")
