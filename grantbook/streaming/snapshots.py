"""Streaming queries over incoming snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import join_on
from grantbook.operators.snapshots import LATEST_SNAPSHOT_ID_EXPR, with_header
from grantbook.sources.keyed import KeyedStore
from grantbook.sources.schemas import DATABASE
from grantbook.sources.tables import History
from grantbook.streaming.runner import StreamConfig, read_input_stream, start

_MEMBERSHIP_KEYS = (*DATABASE, "role_name", "user_name")


def open_current_snapshots(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store for the ``current_snapshots`` table."""
    schema = """server_name string, database_name string, snapshot_id bigint, capture_date timestamp_ntz,
                n_snapshots bigint"""
    return KeyedStore(
        spark,
        folder,
        {"current_snapshots": schema},
        {"current_snapshots": DATABASE},
        placed_by=DATABASE,
    )


def track_current_snapshots(
    store: KeyedStore, header_inbox: str, config: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Maintain one row per database with its latest snapshot and the total number of snapshots received."""
    latest_snapshots = aggregate(
        read_input_stream(store.spark, header_inbox, "snapshot_headers", config),
        DATABASE,
        snapshot_id=LATEST_SNAPSHOT_ID_EXPR,
        capture_date="max(capture_date)",
        n_snapshots="count(*)",
    )

    def upsert(updates: DataFrame) -> dict[str, list[str]]:
        return store.stage_changes("current_snapshots", updates)

    return start(latest_snapshots, store, upsert, config)


def open_membership_sightings(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store for the ``sightings`` table."""
    schema = """server_name string, database_name string, role_name string, user_name string,
                first_seen timestamp_ntz, last_seen timestamp_ntz, is_gained boolean"""
    return KeyedStore(
        spark,
        folder,
        {"sightings": schema},
        {"sightings": _MEMBERSHIP_KEYS},
        placed_by=DATABASE,
    )


def track_membership_sightings(
    store: KeyedStore,
    membership_inbox: str,
    read_history: Callable[[], History],
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Maintain one row per role membership with its first and last capture times.

    ``is_gained`` flags memberships absent from the database's first snapshot. The history is reloaded
    for every batch to pick up headers added since startup; rows without a header are ignored. The output
    table serves as the state, since a second copy of every membership in the state store would be redundant.
    """

    def upsert(memberships: DataFrame) -> dict[str, list[str]]:
        headers = read_history().headers
        incoming = with_header(memberships, headers).selectExpr(
            *_MEMBERSHIP_KEYS, "capture_date AS first_seen", "capture_date AS last_seen"
        )
        existing = store.look_up("sightings", incoming.selectExpr(*_MEMBERSHIP_KEYS))
        merged = aggregate(
            union_all([incoming, existing]),
            _MEMBERSHIP_KEYS,
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
        first_capture_dates = aggregate(
            headers, DATABASE, beginning="min(capture_date)"
        )
        updates = join_on(merged, first_capture_dates, DATABASE).selectExpr(
            "*", "first_seen > beginning AS is_gained"
        )
        return store.stage_changes("sightings", updates)

    return start(
        read_input_stream(
            store.spark, membership_inbox, "snapshot_memberships", config
        ),
        store,
        upsert,
        config,
    )
