"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so data is never modified in place. A table is a list of *segments*,
each an immutable folder written by Spark. A write stages new segments and then publishes a small versioned
manifest listing the segments of every table. If a job stops before that, readers see no change.

Every row has a *clustering key*, and the manifest records each segment's key range (its *extent*). Lookups
and upserts therefore read only the segments that may contain their keys.

The manifest also stores *marks*: progress markers such as the last streaming batch id. They are
committed with the data, so a restarted job neither skips nor repeats work.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Folder
from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on
from grantbook.scratch import write_without_success_marker
from grantbook.session import map_concurrently
from grantbook.sources.schemas import column_names
from grantbook.sources.segments import (
    SegmentStats,
    count_distinct_per_segment,
    interval_index_expr,
    read_segments,
)

# Externally written files have no segment name, so they all map to the empty string.
_SEGMENT_NAME_PATTERN = "/tables/[^/]+/([0-9a-z=-]+)/[^/]*$"
_SEGMENT_NAME_EXPR = f"regexp_extract(file_path, '{_SEGMENT_NAME_PATTERN}')"
# Target number of segments for a large table.
_PARTS = 256


class TableStore:
    """The last committed state of the tables in ``folder``. Single writer only; a second writer's commit fails.

    ``schemas`` declares the tables; an unwritten table is empty. The clustering key is derived from the
    ``placed_by`` columns, or by default the table's first column: a single bigint is used as is, and anything
    else is hashed. Merges split their rows into segments of at least ``segment_rows``, and compact a table's
    small segments once there are more than ``max_segments`` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        placed_by: Sequence[str] = (),
        max_segments: int = 64,
        segment_rows: int = 10_000,
    ):
        self.spark = spark
        self.schemas = schemas
        self.folder = Folder(spark, folder).uri
        self._placed_by = placed_by
        self._max_segments = max_segments
        self._segment_rows = segment_rows
        self._commits = Folder(spark, f"{self.folder}/commits")
        latest_commit = self._commits.last_name("*.json")
        manifest = (
            json.loads(self._commits.read_text(latest_commit)) if latest_commit else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._segments = {
            table: list(map(self._absolute, paths))
            for table, paths in manifest.get("segments", {}).items()
        }
        self._extents = {
            self._absolute(path): SegmentStats(*stats)
            for path, stats in manifest.get("extents", {}).items()
        }

    def segments(self, table: str) -> list[str]:
        """Return the absolute paths of a table's committed segments."""
        return list(self._segments.get(table, []))

    def extents(self, segments: Sequence[str]) -> dict[str, SegmentStats]:
        """Return the available statistics for ``segments``. A segment without statistics may contain any row."""
        return {
            segment: self._extents[segment]
            for segment in segments
            if segment in self._extents
        }

    def read(self, table: str, segments: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows of ``table``, or the given segments. Later commits do not affect the result."""
        return read_segments(
            self.spark,
            self.schemas[table],
            self.segments(table) if segments is None else segments,
        )

    def read_near(
        self, table: str, keys: DataFrame, segments: Sequence[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but skip segments whose clustering key range contains none of ``keys``."""
        segments = self.segments(table) if segments is None else segments
        key_counts = self._hits(table, keys, segments)
        return self.read(
            table, [segment for segment in segments if key_counts.get(segment) != 0]
        )

    def stage(
        self, table: str, df: DataFrame, stats: SegmentStats | None = None
    ) -> str:
        """Write ``df`` as a new segment, which is not visible to readers until committed."""
        projected = df.selectExpr(*column_names(self.schemas[table]))
        segment = write_without_success_marker(
            projected, f"{self.folder}/tables/{table}/{uuid4().hex}"
        )
        if stats:
            self._extents[segment] = stats
        return segment

    def stage_by(self, table: str, df: DataFrame, partition_expr: str) -> list[str]:
        """Write ``df`` in a single pass, with one new segment per value of the low-cardinality ``partition_expr``."""
        folder = f"{self.folder}/tables/{table}"
        write_id = uuid4().hex
        with_segment = df.selectExpr(
            *column_names(self.schemas[table]),
            f"concat_ws('-', '{write_id}', {partition_expr}) AS segment",
        )
        with_segment.hint("rebalance", "segment").write.partitionBy("segment").mode(
            "append"
        ).parquet(folder)
        return self._measured(
            table, Folder(self.spark, folder).children(f"segment={write_id}*")
        )

    def stage_without(self, table: str, keys: DataFrame) -> list[str]:
        """Stage a delete of the rows matching on every column of ``keys``, and return the new segment list.

        Without being read, a segment is kept if no key is in its range, or dropped if the keys cover its whole range.
        For the rest, only the key columns are scanned, and only segments with a match are rewritten.
        """
        key_counts = self._hits(table, keys, self.segments(table))
        range_sizes = {
            segment: stats.high - stats.low + 1
            for segment, stats in self.extents(list(key_counts)).items()
        }
        fully_deleted = (
            dict(range_sizes.items() & key_counts.items())
            if keys.columns == [self._position(table)]
            else {}
        )
        segments = [
            segment for segment in self.segments(table) if segment not in fully_deleted
        ]
        matched_segments = self._with_match(
            table,
            keys,
            [segment for segment in segments if key_counts.get(segment) != 0],
        )
        retained_rows = join_on(
            self.read(table, matched_segments), keys, keys.columns, "anti"
        )
        return self._replaced(table, segments, matched_segments, retained_rows)

    def stage_merge(
        self, table: str, df: DataFrame, key_columns: Sequence[str] = ()
    ) -> list[str]:
        """Stage an upsert of ``df`` on ``key_columns`` (an insert if empty), and return the new segment list."""
        segment = self.stage(table, df)
        return self._merged(
            table,
            segment,
            (
                self.read(table, [segment]).selectExpr(*key_columns)
                if key_columns
                else None
            ),
        )

    def stage_append(self, table: str, df: DataFrame) -> list[str]:
        """Stage ``df`` for an append-only table, written once without splitting, and return the new segment list."""
        return self._evened(
            table, self.segments(table) + self._measured(table, [self.stage(table, df)])
        )

    def commit(
        self, segments: Mapping[str, list[str]], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically publish new segment lists for the given tables and new values for the given marks."""
        all_segments = {**self._segments, **segments}
        segment_stats = self.extents(
            [path for paths in all_segments.values() for path in paths]
        )
        # Record the store's own segments as relative paths, so that the folder can be moved or copied.
        manifest = {
            "version": self.version + 1,
            "segments": {
                table: list(map(self._relative, paths))
                for table, paths in all_segments.items()
            },
            "extents": {
                self._relative(path): stats for path, stats in segment_stats.items()
            },
            "marks": {**self.marks, **(marks or {})},
        }
        self._commits.publish_text(
            f"{manifest['version']:012d}.json", json.dumps(manifest, indent=1)
        )
        self.version, self._segments, self.marks = (
            manifest["version"],
            all_segments,
            manifest["marks"],
        )

    def upsert(self, staged: Mapping[str, str], replacing: DataFrame) -> None:
        """Commit one staged segment per table, deleting the existing rows that match ``replacing``.

        A large segment is committed as written, and is split only when some of its rows are first replaced.
        """

        def merge_table(table: str) -> list[str]:
            return self._evened(
                table,
                self.stage_without(table, replacing)
                + self._measured(table, [staged[table]]),
            )

        self.commit(map_concurrently(self.spark, merge_table, staged))

    def unused_segments(self) -> list[str]:
        """List replaced or uncommitted segments, including any replaced plain tables the store was initialized from.

        The store never deletes them, because an active reader may still use them. They can be removed
        once no job is running. Paths outside the store's folder are never listed.
        """
        in_use = {
            segment for segments in self._segments.values() for segment in segments
        }
        initial_segments = (
            json.loads(self._commits.read_text(f"{1:012d}.json"))["segments"]
            if self.version
            else {}
        )
        initial_paths = {
            self._absolute(path)
            for paths in initial_segments.values()
            for path in paths
        }
        root = Folder(self.spark, self.folder)
        existing_segments = [
            *filter(initial_paths.__contains__, root.children("*.parquet")),
            *root.children("tables/*/[^_.]*"),
        ]
        return [segment for segment in existing_segments if segment not in in_use]

    def _relative(self, path: str) -> str:
        return (
            f".{path.removeprefix(self.folder)}"
            if path.startswith(f"{self.folder}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.folder + path[1:] if path.startswith("./") else path

    def _placing_columns(self, table: str) -> Sequence[str]:
        return self._placed_by or column_names(self.schemas[table])[:1]

    def _position(self, table: str) -> str:
        columns = ", ".join(self._placing_columns(table))
        return (
            columns
            if re.search(rf"\b{columns} bigint", self.schemas[table])
            else f"hash({columns})"
        )

    def _hits(
        self, table: str, keys: DataFrame, segments: Sequence[str]
    ) -> dict[str, int]:
        has_clustering_columns = set(self._placing_columns(table)) <= set(keys.columns)
        return (
            count_distinct_per_segment(
                keys, self._position(table), self.extents(segments)
            )
            if has_clustering_columns
            else {}
        )

    def _with_match(
        self, table: str, keys: DataFrame, segments: list[str]
    ) -> list[str]:
        if not segments:
            return []
        keys_with_path = self.read(table, segments).selectExpr(
            *keys.columns, "_metadata.file_path"
        )
        matches = join_on(keys_with_path, keys, keys.columns, "semi")
        if len(segments) == 1:
            return [] if matches.isEmpty() else segments
        matched_names = (
            matches.selectExpr("file_path")
            .distinct()
            .selectExpr(f"collect_set({_SEGMENT_NAME_EXPR})")
            .first()[0]
        )
        return [
            segment
            for segment in segments
            if _parse_segment_name(segment) in matched_names
        ]

    def _measured(self, table: str, segments: list[str]) -> list[str]:
        """Compute and record statistics for new segments, and return the non-empty segments."""
        if not segments:
            return []
        key_expr = self._position(table)
        agg_exprs = {
            "low": f"min({key_expr})",
            "high": f"max({key_expr})",
            "n": "count(*)",
        }
        if len(segments) == 1:
            stats_by_name = {
                _parse_segment_name(segments[0]): aggregate(
                    self.read(table, segments), [], **agg_exprs
                ).first()
            }
        else:
            file_stats = aggregate(
                self.read(table, segments), ["_metadata.file_path"], **agg_exprs
            )
            stats_by_name = dict(
                aggregate(
                    file_stats,
                    [_SEGMENT_NAME_EXPR],
                    extent="struct(min(low), max(high), sum(n))",
                ).collect()
            )
        segment_stats = {
            segment: SegmentStats(*stats_by_name[_parse_segment_name(segment)])
            for segment in segments
        }
        non_empty_stats = {
            segment: stats for segment, stats in segment_stats.items() if stats.n_rows
        }
        self._extents.update(non_empty_stats)
        return list(non_empty_stats)

    def _n_rows(self, segments: Sequence[str]) -> int:
        return sum(stats.n_rows for stats in self.extents(segments).values())

    def _usual_rows(self, segments: Sequence[str]) -> int:
        return max(self._segment_rows, self._n_rows(segments) // _PARTS)

    def _replaced(
        self, table: str, segments: list[str], old_segments: list[str], df: DataFrame
    ) -> list[str]:
        """Return ``segments`` with ``old_segments`` replaced by ``df``, range-partitioned to the target segment size."""
        if not old_segments:
            return segments
        retained_segments = [
            segment for segment in segments if segment not in old_segments
        ]
        key_expr = self._position(table)
        n_partitions = self._n_rows(old_segments) // self._usual_rows(segments)
        if n_partitions < 2:
            return retained_segments + self._measured(table, [self.stage(table, df)])
        quantiles = ", ".join(f"{i / n_partitions}D" for i in range(1, n_partitions))
        boundaries = (
            self.read(table, old_segments)
            .selectExpr(f"percentile_approx({key_expr}, array({quantiles}))")
            .first()[0]
        )
        return retained_segments + self.stage_by(
            table, df, interval_index_expr(key_expr, sorted(set(boundaries)))
        )

    def _merged(
        self, table: str, segment: str, replacing: DataFrame | None
    ) -> list[str]:
        new_segments = self._measured(table, [segment])
        retained_segments = (
            self.segments(table)
            if replacing is None
            else self.stage_without(table, replacing)
        )
        return self._evened(table, retained_segments + new_segments, new_segments)

    def _evened(
        self, table: str, segments: list[str], new_segments: Sequence[str] = ()
    ) -> list[str]:
        """Rebalance ``segments``: split oversized ``new_segments``, and compact small ones if there are too many."""
        target_rows = self._usual_rows(segments)
        undersized = [
            segment
            for segment, stats in self.extents(segments).items()
            if 0 < 2 * stats.n_rows < target_rows
        ]
        oversized = (
            list(new_segments) if self._n_rows(new_segments) >= 2 * target_rows else []
        )
        to_rewrite = oversized + (
            undersized if len(undersized) > self._max_segments else []
        )
        return self._replaced(table, segments, to_rewrite, self.read(table, to_rewrite))


def _parse_segment_name(segment: str) -> str:
    return "".join(re.findall(_SEGMENT_NAME_PATTERN, f"{segment}/"))
