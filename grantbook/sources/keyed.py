"""Merge-on-read tables that support scattered upserts at a cost proportional to the batch size.

Hash-distributed keys touch nearly every segment, so rewriting the affected segments would rewrite the whole
table. Instead, each batch is appended with its batch number to a separate *changes* table. Reads merge the two,
taking each key's rows from the latest batch that contains it. Once the changes outnumber the base rows, they are
compacted into the base table, which keeps reads cheap with only constant amortized write amplification.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import join_on
from grantbook.sources.store import TableStore


class KeyedStore(TableStore):
    """A table store with upserts by ``keys``. A key may have multiple rows, which are always replaced together."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        keys: Mapping[str, Sequence[str]],
        placed_by: Sequence[str] = (),
    ):
        changes_schemas = {
            _changes_table_name(
                table
            ): f"{schemas[table]}, batch bigint, is_removal boolean"
            for table in keys
        }
        super().__init__(spark, folder, {**schemas, **changes_schemas}, placed_by)
        self._keys = keys

    def read(self, table: str, segments: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows of ``table`` with all changes applied, or the given ``segments`` without merging."""
        if segments is not None or table not in self._keys:
            return super().read(table, segments)
        return self._resolved(
            table, super().read(table), super().read(_changes_table_name(table))
        )

    def look_up(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the committed rows matching ``keys_df``, which consists of some or all of the key columns."""
        dfs = (
            self.read_near(name, keys_df)
            for name in (table, _changes_table_name(table))
        )
        return self._resolved(
            table, *(join_on(df, keys_df, keys_df.columns, "semi") for df in dfs)
        )

    def stage_changes(
        self, table: str, upserts: DataFrame, removed: DataFrame | None = None
    ) -> dict[str, list[str]]:
        """Stage ``upserts`` and deletes of ``removed`` keys, and return the segments to commit. Upserts take precedence."""
        key_columns = self._keys[table]
        changes_table = _changes_table_name(table)
        tombstones = (
            []
            if removed is None
            else [removed.selectExpr(*key_columns, "true AS is_removal")]
        )
        batch = union_all([upserts.selectExpr("*", "false AS is_removal"), *tombstones])
        new_segments = self._measured(
            changes_table,
            [
                self.stage(
                    changes_table,
                    batch.selectExpr("*", f"{self.version + 1}L AS batch"),
                )
            ],
        )
        change_segments = self.segments(changes_table) + new_segments
        base_segments = self.segments(table)
        if self._n_rows(change_segments) <= self._n_rows(base_segments):
            return {
                changes_table: self._evened(
                    changes_table, change_segments, new_segments
                )
            }
        compacted = self._resolved(
            table,
            self.read(table, base_segments),
            self.read(changes_table, change_segments),
        )
        return {
            table: self._replaced(
                table,
                base_segments + change_segments,
                base_segments + change_segments,
                compacted,
            ),
            changes_table: [],
        }

    def _resolved(
        self, table: str, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        key_columns = self._keys[table]
        latest_batches = aggregate(changes_df, key_columns, batch="max(batch)")
        latest_upserts = join_on(
            changes_df.where("NOT is_removal"),
            latest_batches,
            [*key_columns, "batch"],
            "semi",
        )
        return join_on(base_df, latest_batches, key_columns, "anti").unionByName(
            latest_upserts.drop("batch", "is_removal")
        )


def _changes_table_name(table: str) -> str:
    return f"{table}_changes"
