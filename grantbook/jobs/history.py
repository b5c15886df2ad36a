"""Table store for the snapshot history, which jobs append to and purge."""

from __future__ import annotations

from pyspark.sql import SparkSession

from grantbook.files import Folder
from grantbook.functions.expressions import union_all
from grantbook.functions.joins import LookupTable
from grantbook.session import map_concurrently
from grantbook.sources.schemas import HEADER_SCHEMA, HISTORY_TABLES
from grantbook.sources.segments import SegmentStats
from grantbook.sources.store import TableStore
from grantbook.sources.tables import (
    DataDir,
    History,
    resolve_data_folders,
    history_paths,
    table_path,
)

REPORT_TABLE = "current_permissions"
REPORTED_HEADERS_TABLE = "reported_headers"
PURGED_HEADERS_TABLE = "last_purged_headers"
CAPTURE_TARGETS_TABLE = "capture_targets"
IMPORTED_IDS_TABLE = "imported_ids"

_SCHEMAS = {
    **HISTORY_TABLES,
    REPORTED_HEADERS_TABLE: HEADER_SCHEMA,
    PURGED_HEADERS_TABLE: HEADER_SCHEMA,
    CAPTURE_TARGETS_TABLE: HEADER_SCHEMA,
    IMPORTED_IDS_TABLE: f"{HEADER_SCHEMA}, local_id bigint, delivery int",
    REPORT_TABLE: """
        snapshot_id bigint, capture_date timestamp_ntz, server_name string, database_name string,
        user_name string, perm_type string, perm string""",
}


class HistoryStore(TableStore):
    """Store for the six history tables, the access report, and metadata on imports and the last capture and purge."""

    def __init__(self, spark: SparkSession, folder: str, seed: DataDir | None = None):
        """Open or create the history store in ``folder``.

        A new store is seeded from the plain history tables in ``folder`` or, failing that, in ``seed``. With
        neither, it starts empty. Seed files are referenced without being copied or modified, and must stay in
        place. Seeding is free, but each purge rewrites all remaining seed data; :meth:`take_over` avoids this.
        """
        super().__init__(spark, folder, _SCHEMAS)
        if self.version == 0:
            source_dir = (
                folder
                if Folder(spark, table_path(folder, "snapshot_headers")).exists()
                else seed
            )
            if source_dir:
                self.commit(
                    history_paths(
                        TableStore(
                            spark,
                            resolve_data_folders(source_dir).history,
                            HISTORY_TABLES,
                        )
                    )
                )

    def history(self) -> History:
        """Return a point-in-time view of the history, unaffected by later commits."""
        return History.of_segments(
            self, {table: self.segments(table) for table in HISTORY_TABLES}
        )

    def newest_segments(self, id_range: SegmentStats) -> History:
        """Return the snapshots that were just appended with ids in ``id_range``."""
        segment_stats = {
            table: self.extents(self.segments(table)) for table in HISTORY_TABLES
        }
        return History(
            lambda table: self.read(
                table,
                [
                    s
                    for s, stats in segment_stats[table].items()
                    if stats.low >= id_range.low
                ],
            )
        )

    def highest_id(self) -> int:
        """Return the highest snapshot id in use.

        A seeded history is scanned once, including its fact tables, because some facts have no header.
        """
        if "highest id" in self.marks:
            return self.marks["highest id"]
        ids = union_all(
            self.read(table).selectExpr("snapshot_id") for table in HISTORY_TABLES
        )
        return ids.selectExpr("coalesce(max(snapshot_id), 0)").first()[0]

    def take_over(self, history: History) -> None:
        """Populate a new store with a full copy of ``history``, partitioned into one segment per capture week.

        A nightly purge then rewrites only the oldest week instead of all the copied data.
        """
        if self.version:
            raise FileExistsError(f"{self.folder} already holds a history")
        week_expr = "string(trunc(to_date(capture_date), 'week')) AS week"
        week_lookup = LookupTable(history.headers.selectExpr("snapshot_id", week_expr))

        def copy_table(table: str) -> list[str]:
            return self.stage_by(
                table,
                week_lookup.join(history.table(table), ["snapshot_id"], "left"),
                "week",
            )

        self.commit(map_concurrently(self.spark, copy_table, HISTORY_TABLES))
