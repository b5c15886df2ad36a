"""Capture snapshots from a catalog export and append them to the history.

A capture covers a table of *targets*: a ``server_name`` with a ``database_name``, which is null for
server-level targets. It has two phases. :func:`stage_capture` writes the facts and marks them as pending;
:func:`publish_capture` adds the headers and makes everything visible atomically. The next capture publishes
any pending one, and no target is captured twice for the same run time, so an interrupted job can safely be
rerun. Captured targets are tracked through their headers, so this holds for as long as those are retained.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, timestamp_literal, union_all
from grantbook.functions.joins import join_on
from grantbook.functions.numbering import number_rows
from grantbook.jobs.history import CAPTURE_TARGETS_TABLE, HistoryStore
from grantbook.operators import capture
from grantbook.operators.snapshots import fetch_snapshots
from grantbook.plans.requests import DATABASE_KEY_EXPR, filter_by_request_type
from grantbook.scratch import materialize
from grantbook.session import map_concurrently
from grantbook.sources.schemas import (
    DATABASE,
    FACT_TABLES,
    HEADER_COLUMNS,
    SERVER_SNAPSHOT,
)
from grantbook.sources.segments import SegmentStats
from grantbook.sources.tables import Catalog, History

log = logging.getLogger(__name__)

# Maps each count column in a capture summary to its source table and filter condition.
DATABASE_COUNTS = {
    "n_users": ("snapshot_users", "true"),
    "n_roles": ("snapshot_roles", "true"),
    "n_memberships": ("snapshot_memberships", "true"),
    "n_object_permissions": ("snapshot_permissions", "class_desc = 'OBJECT_OR_COLUMN'"),
    "n_schema_permissions": ("snapshot_permissions", "class_desc = 'SCHEMA'"),
    "n_database_permissions": ("snapshot_permissions", "class_desc = 'DATABASE'"),
}
SERVER_COUNTS = {
    "n_role_members": (
        "snapshot_server_permissions",
        "permission_type_desc <> 'SERVER_PERMISSION'",
    ),
    "n_permissions": (
        "snapshot_server_permissions",
        "permission_type_desc = 'SERVER_PERMISSION'",
    ),
}

_FACT_EXTRACTORS = {
    "snapshot_users": capture.users,
    "snapshot_roles": capture.roles,
    "snapshot_memberships": capture.role_memberships,
    "snapshot_permissions": capture.permissions,
    "snapshot_server_permissions": capture.server_facts,
}
# Staging tables that hold a capture's facts until it is published.
_PENDING_TABLES = {table: f"pending_{table}" for table in FACT_TABLES}
_DATABASE_JOIN_KEYS = ("server_name", "database_key")


def get_server_targets(catalog: Catalog) -> DataFrame:
    """Return a server-level target for every server in the export."""
    servers = catalog.databases.selectExpr("server_name").union(
        catalog.principals.selectExpr("server_name")
    )
    return servers.distinct().selectExpr("server_name", "string(NULL) AS database_name")


def get_database_targets(catalog: Catalog, include_system: bool = True) -> DataFrame:
    """Return a target for every online database."""
    return capture.select_databases(catalog, include_system).drop("is_system")


def get_fleet_targets(catalog: Catalog) -> DataFrame:
    """Return a target for every server and every online database."""
    return get_server_targets(catalog).union(get_database_targets(catalog))


def get_requested_targets(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the databases named in snapshot requests, regardless of database state."""
    databases = catalog.databases.selectExpr(*DATABASE, DATABASE_KEY_EXPR)
    return (
        join_on(
            databases, _get_snapshot_requests(requests), _DATABASE_JOIN_KEYS, "semi"
        )
        .drop("database_key")
        .distinct()
    )


def get_unmatched_requests(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the snapshot requests that match no database in the export."""
    databases = catalog.databases.selectExpr("server_name", DATABASE_KEY_EXPR)
    return join_on(
        _get_snapshot_requests(requests), databases, _DATABASE_JOIN_KEYS, "anti"
    ).drop("database_key")


def snapshot_database(
    store: HistoryStore, catalog: Catalog, requests: DataFrame, run_time: datetime
) -> History:
    """Capture each requested database once and return the new snapshots."""
    filtered_catalog = capture.filter_catalog_by_databases(
        catalog, filter_by_request_type(requests, "snapshot")
    )
    return take_snapshots(
        store, filtered_catalog, get_requested_targets(catalog, requests), run_time
    )


def snapshot_all_databases(
    store: HistoryStore,
    catalog: Catalog,
    run_time: datetime,
    include_system: bool = True,
) -> History:
    """Capture every online database and return the new snapshots."""
    return take_snapshots(
        store, catalog, get_database_targets(catalog, include_system), run_time
    )


def snapshot_server(
    store: HistoryStore, catalog: Catalog, run_time: datetime
) -> History:
    """Capture every server's roles and grants and return the new snapshots."""
    return take_snapshots(store, catalog, get_server_targets(catalog), run_time)


def snapshot_everything(
    store: HistoryStore, catalog: Catalog, run_time: datetime
) -> History:
    """Capture every server and every online database in one run and return the new snapshots."""
    return take_snapshots(store, catalog, get_fleet_targets(catalog), run_time)


def take_snapshots(
    store: HistoryStore, catalog: Catalog, targets: DataFrame, run_time: datetime
) -> History:
    """Capture the ``targets`` that no job has captured at this ``run_time`` yet.

    Return the snapshots of all the targets at that time, read back from the history.
    """
    publish_capture(store)
    if (
        "highest id" not in store.marks
        or _get_captured_targets(store, run_time).isEmpty()
    ):
        id_range = stage_capture(store, catalog, targets, run_time)
        publish_capture(store)
        return store.newest_segments(id_range)

    missing_targets = join_on(
        targets, _get_captured_targets(store, run_time), DATABASE, "anti"
    )
    if missing_targets.isEmpty():
        log.info("all targets were captured at %s already", run_time)
    else:
        stage_capture(store, catalog, missing_targets, run_time)
        publish_capture(store)
    target_headers = join_on(
        _get_captured_targets(store, run_time), targets, DATABASE, "semi"
    )
    return fetch_snapshots(store.history(), materialize(target_headers))


def stage_capture(
    store: HistoryStore, catalog: Catalog, targets: DataFrame, run_time: datetime
) -> SegmentStats:
    """Assign snapshot ids to the targets and stage their facts without making them visible to readers.

    Server-level targets get the lower ids, and each level is ordered by name. Return the assigned id range.
    """
    base_id = store.highest_id()
    targets = targets.selectExpr(*DATABASE, "database_name IS NOT NULL AS is_database")
    numbered_targets = number_rows(
        targets, [], ["is_database", *DATABASE], "nth"
    ).selectExpr(
        f"{base_id}L + nth AS snapshot_id",
        *DATABASE,
        f"{timestamp_literal(run_time)} AS capture_date",
    )
    target_segment = store.stage(CAPTURE_TARGETS_TABLE, numbered_targets)
    staged_targets = store.read(CAPTURE_TARGETS_TABLE, [target_segment])
    n_targets, n_databases = staged_targets.selectExpr(
        "count(*)", "count(database_name)"
    ).first()
    id_range = SegmentStats(base_id + 1, base_id + n_targets)
    # Skip the server-level or database-level fact tables if that level has no targets.
    tables = [
        table
        for table in FACT_TABLES
        if (
            n_targets - n_databases
            if table == "snapshot_server_permissions"
            else n_databases
        )
    ]

    def stage_facts(table: str) -> str:
        # Cluster rows by snapshot_id so that reading a few snapshots can skip most files.
        df = join_on(_FACT_EXTRACTORS[table](catalog), staged_targets, DATABASE)
        return store.stage(
            table,
            df.hint("rebalance", "snapshot_id").sortWithinPartitions("snapshot_id"),
            id_range,
        )

    fact_segments = map_concurrently(store.spark, stage_facts, tables)
    store.commit(
        {
            CAPTURE_TARGETS_TABLE: [target_segment],
            **{_PENDING_TABLES[table]: [path] for table, path in fact_segments.items()},
        },
        {
            "pending capture": {"ids": [id_range.low, id_range.high]},
            "first captured id": store.marks.get("first captured id", id_range.low),
            "highest id": id_range.high,
        },
    )
    return id_range


def publish_capture(store: HistoryStore) -> None:
    """Append the headers and facts of the pending capture, if any, to the history in a single commit."""
    pending = store.marks.get("pending capture")
    if not pending:
        return
    headers = store.read(CAPTURE_TARGETS_TABLE).fillna(
        SERVER_SNAPSHOT, ["database_name"]
    )
    header_segment = store.stage(
        "snapshot_headers", headers, SegmentStats(*pending["ids"])
    )
    segments = {
        "snapshot_headers": [*store.segments("snapshot_headers"), header_segment]
    }
    for table, pending_table in _PENDING_TABLES.items():
        segments |= {
            table: store.segments(table) + store.segments(pending_table),
            pending_table: [],
        }
    store.commit(segments, {"pending capture": None})
    log.info("published snapshots %d to %d", *pending["ids"])


def count_facts(
    snapshots: History, count_specs: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return each header with the requested fact counts; see :data:`DATABASE_COUNTS` and :data:`SERVER_COUNTS`."""
    tables = dict.fromkeys(table for table, _ in count_specs.values())
    facts = union_all(
        snapshots.table(table).selectExpr("*", f"'{table}' AS source")
        for table in tables
    )
    agg_exprs = {
        name: f"count_if(source = '{table}' AND {condition})"
        for name, (table, condition) in count_specs.items()
    }
    fact_counts = join_on(
        snapshots.headers,
        aggregate(facts, ["snapshot_id"], **agg_exprs),
        ["snapshot_id"],
        "left",
    )
    return fact_counts.selectExpr(
        *HEADER_COLUMNS, *(f"coalesce({name}, 0) AS {name}" for name in count_specs)
    )


def _get_captured_targets(store: HistoryStore, run_time: datetime) -> DataFrame:
    """Return the targets captured at ``run_time`` with their ids, excluding snapshots that predate the store."""
    id_filter = f"snapshot_id >= {store.marks.get('first captured id', store.marks['highest id'] + 1)}"
    headers = store.history().headers.where(
        f"{id_filter} AND capture_date = {timestamp_literal(run_time)}"
    )
    return headers.replace(SERVER_SNAPSHOT, None, "database_name")


def _get_snapshot_requests(requests: DataFrame) -> DataFrame:
    return filter_by_request_type(requests, "snapshot").selectExpr(
        "request_id", *DATABASE, DATABASE_KEY_EXPR
    )
