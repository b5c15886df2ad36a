"""Readers for the three job inputs: the live catalog, the snapshot history and the requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Folder
from grantbook.sources.schemas import (
    HISTORY_TABLES,
    INPUT_TABLES,
    OPTIONAL_CATALOG_TABLES,
)
from grantbook.sources.segments import count_distinct_per_segment, read_segments
from grantbook.sources.store import TableStore


class DataFolders(NamedTuple):
    """Locations of inputs that are stored in separate folders."""

    catalog: str
    history: str
    requests: str


DataDir = str | DataFolders


def resolve_data_folders(data_dir: DataDir) -> DataFolders:
    return (
        data_dir
        if isinstance(data_dir, DataFolders)
        else DataFolders(*[str(data_dir)] * 3)
    )


def table_path(folder: str, table: str) -> str:
    """Return a table's path within ``folder``. It may be a single Parquet file or a folder of them."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. A missing optional table is read as empty."""
    path = table_path(folder, table)
    is_missing = table in OPTIONAL_CATALOG_TABLES and not Folder(spark, path).exists()
    return read_segments(spark, INPUT_TABLES[table], [] if is_missing else [path])


def read_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the administrators' requests."""
    return read_table(spark, resolve_data_folders(data_dir).requests, "access_requests")


def history_paths(store: TableStore) -> dict[str, list[str]]:
    """Return each history table's committed segments, or its plain Parquet path if the store has no commits."""
    if store.version:
        return {table: store.segments(table) for table in HISTORY_TABLES}
    return {table: [table_path(store.folder, table)] for table in HISTORY_TABLES}


class Tables:
    """Named tables that are loaded lazily, so a job lists only the files it reads.

    ``loader`` maps a table name to its DataFrame. Pass ``spark.table`` for tables in a metastore.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    def where(self, condition: str) -> Self:
        """Return a copy with every table filtered by ``condition``."""
        return type(self)(lambda table: self.table(table).where(condition))


class Catalog(Tables):
    """The fleet's exported system views. They may contain duplicate rows and dangling id references."""

    @classmethod
    def read(cls, spark: SparkSession, data_dir: DataDir) -> Self:
        return cls(
            lambda table: read_table(
                spark, resolve_data_folders(data_dir).catalog, table
            )
        )

    @property
    def databases(self) -> DataFrame:
        return self.table("sys_databases").withColumnRenamed("name", "database_name")

    @property
    def principals(self) -> DataFrame:
        return self.table("sys_principals")

    @property
    def database_principals(self) -> DataFrame:
        return self.principals.where("database_name IS NOT NULL")

    @property
    def server_principals(self) -> DataFrame:
        return self.principals.where("database_name IS NULL")

    @property
    def logins(self) -> DataFrame:
        return self.server_principals.where("type <> 'R'")

    @property
    def role_members(self) -> DataFrame:
        return self.table("sys_role_members")

    @property
    def permissions(self) -> DataFrame:
        return self.table("sys_permissions")

    def securables(self, kind: str) -> DataFrame:
        """Return the securables of the given ``kind``: SCHEMA, OBJECT, COLUMN or CERTIFICATE."""
        return self.table("sys_securables").where(f"kind = '{kind}'")


class History(Tables):
    """All stored snapshots. Each has a header row and a full copy of the access data in five fact tables.

    ``near(snapshot_ids)`` returns the same history, skipping files known to contain none of those ids.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        prune: Callable[[DataFrame], History] | None = None,
    ):
        super().__init__(loader)
        self.near = prune or (lambda snapshot_ids: self)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: DataDir) -> Self:
        store = TableStore(
            spark, resolve_data_folders(data_dir).history, HISTORY_TABLES
        )
        return cls.of_segments(store, history_paths(store))

    @classmethod
    def of_segments(cls, store: TableStore, segments: dict[str, list[str]]) -> Self:
        """Create a history backed by the given segments of ``store``."""

        def prune_segments(snapshot_ids: DataFrame) -> Self:
            key_counts = count_distinct_per_segment(
                snapshot_ids, "snapshot_id", store.extents(sum(segments.values(), []))
            )
            candidate_segments = {
                table: [path for path in paths if key_counts.get(path) != 0]
                for table, paths in segments.items()
            }
            return cls.of_segments(store, candidate_segments)

        return cls(lambda table: store.read(table, segments[table]), prune_segments)

    def where(self, condition: str) -> Self:
        return self.changed(lambda _, df: df.where(condition))

    def changed(self, transform: Callable[[str, DataFrame], DataFrame]) -> Self:
        """Return a copy with ``transform(table_name, df)`` applied to each table."""
        return type(self)(
            lambda table: transform(table, self.table(table)),
            lambda snapshot_ids: self.near(snapshot_ids).changed(transform),
        )

    def with_headers(self, headers: DataFrame) -> Self:
        """Return a copy with the header table replaced and the fact tables unchanged."""
        return self.changed(
            lambda table, df: headers if table == "snapshot_headers" else df
        )

    @property
    def headers(self) -> DataFrame:
        return self.table("snapshot_headers")

    @property
    def users(self) -> DataFrame:
        return self.table("snapshot_users")

    @property
    def roles(self) -> DataFrame:
        return self.table("snapshot_roles")

    @property
    def memberships(self) -> DataFrame:
        return self.table("snapshot_memberships")

    @property
    def permissions(self) -> DataFrame:
        return self.table("snapshot_permissions")

    @property
    def server_permissions(self) -> DataFrame:
        return self.table("snapshot_server_permissions")
