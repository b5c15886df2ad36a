"""Merge per-server snapshot histories into the fleet-wide history.

Each server assigns its own snapshot ids, so a *delivery* identifies a snapshot by ``server_name`` and ``local_id``.
A delivery is a directory of eight Parquet tables, with separate tables for object, schema and database permissions.
Deliveries may overlap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import LookupTable, join_on, lookup_join
from grantbook.functions.numbering import number_rows
from grantbook.jobs.history import IMPORTED_IDS_TABLE, HistoryStore
from grantbook.jobs.snapshot import count_facts
from grantbook.operators.snapshots import fetch_snapshots
from grantbook.session import map_concurrently
from grantbook.sources.schemas import FACT_TABLES, HISTORY_TABLES
from grantbook.sources.segments import SegmentStats
from grantbook.sources.tables import table_path

log = logging.getLogger(__name__)

# Maps each delivery table to its target history table.
DELIVERY_TABLES = {
    "headers": "snapshot_headers",
    "users": "snapshot_users",
    "roles": "snapshot_roles",
    "memberships": "snapshot_memberships",
    "object_permissions": "snapshot_permissions",
    "schema_permissions": "snapshot_permissions",
    "database_permissions": "snapshot_permissions",
    "server_permissions": "snapshot_server_permissions",
}
LOCAL_ID_COLUMNS = ("server_name", "local_id")


def get_delivery_schema(table: str) -> str:
    """Return the target history table's schema with ``snapshot_id`` replaced by ``server_name`` and ``local_id``."""
    columns = HISTORY_TABLES[DELIVERY_TABLES[table]].replace("server_name string,", "")
    return columns.replace("snapshot_id bigint", "server_name string, local_id bigint")


def import_delivery(
    store: HistoryStore, delivery_dir: str, delivery_number: int
) -> None:
    """Append a delivery's new snapshots in a single commit, leaving their facts unchanged.

    Snapshots get the next available ids, ordered by server and local id. The id mapping is stored with
    ``delivery_number`` and is never purged, so the import stays idempotent even after the snapshots expire.
    """

    def read_delivery_rows(history_table: str) -> DataFrame:
        sources = [
            table
            for table, target in DELIVERY_TABLES.items()
            if target == history_table
        ]
        return union_all(
            store.spark.read.schema(get_delivery_schema(t)).parquet(
                table_path(delivery_dir, t)
            )
            for t in sources
        )

    # Force a sort-merge join: sequential ids compress so well that Spark would underestimate and broadcast the mapping.
    new_headers = join_on(
        read_delivery_rows("snapshot_headers"),
        store.read(IMPORTED_IDS_TABLE),
        LOCAL_ID_COLUMNS,
        "anti",
        strategy="merge",
    )
    deduplicated_headers = aggregate(
        new_headers, LOCAL_ID_COLUMNS, header="min(struct(database_name, capture_date))"
    )
    base_id = store.highest_id()
    numbered_headers = number_rows(
        deduplicated_headers, [], LOCAL_ID_COLUMNS, "nth"
    ).selectExpr(
        f"{base_id}L + nth AS snapshot_id",
        *LOCAL_ID_COLUMNS,
        "header.*",
        f"{delivery_number} AS delivery",
    )
    id_segment = store.stage(IMPORTED_IDS_TABLE, numbered_headers)
    staged_headers = store.read(IMPORTED_IDS_TABLE, [id_segment])
    id_range = SegmentStats(base_id + 1, base_id + staged_headers.count())
    if id_range.high == base_id:
        log.info("%s holds no new snapshot", delivery_dir)
        return
    id_lookup = LookupTable(staged_headers.selectExpr(*LOCAL_ID_COLUMNS, "snapshot_id"))

    def stage_append(table: str) -> list[str]:
        df = (
            id_lookup.join(read_delivery_rows(table), LOCAL_ID_COLUMNS)
            if table in FACT_TABLES
            else staged_headers
        )
        return [
            *store.segments(table),
            store.stage(table, df.sortWithinPartitions("snapshot_id"), id_range),
        ]

    segments = map_concurrently(store.spark, stage_append, HISTORY_TABLES)
    store.commit(
        {
            **segments,
            IMPORTED_IDS_TABLE: [*store.segments(IMPORTED_IDS_TABLE), id_segment],
        },
        {"highest id": id_range.high},
    )


def get_imported_snapshots(store: HistoryStore) -> DataFrame:
    """Return each stored snapshot that was imported from a delivery, with its source and fact counts."""
    count_specs = {
        f"n_{table.removeprefix('snapshot_')}": (table, "true") for table in FACT_TABLES
    }
    id_mapping = store.read(IMPORTED_IDS_TABLE).selectExpr(
        "snapshot_id", "local_id", "delivery"
    )
    fact_counts = count_facts(fetch_snapshots(store.history(), id_mapping), count_specs)
    return lookup_join(fact_counts, id_mapping, ["snapshot_id"]).selectExpr(
        "snapshot_id",
        *LOCAL_ID_COLUMNS,
        "database_name",
        "capture_date",
        "delivery",
        *count_specs,
    )
