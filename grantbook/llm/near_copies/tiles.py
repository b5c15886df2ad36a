"""Link items that share a hash bucket, without materializing their pairs or sending a whole bucket to one task.

Each bucket is split into blocks of bounded size. A *tile* compares one block with itself or with another block,
and the tiles of a large bucket are distributed across tasks. A tile emits one row per linked item, with its link
count and the minimum node of its connected component within the tile.

The number of tiles is quadratic in bucket size, so hot buckets are first searched for *cores*: sets of items
known to be connected without comparing every pair. A core only needs to be compared with items outside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate
from grantbook.functions.graphs import connected_components
from grantbook.functions.joins import join_on
from grantbook.llm.arrays import find_runs
from grantbook.llm.frames import look_up, materialize

# Takes a batch of items and returns a function that computes the boolean match matrix for two slices of it.
Matcher = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]

_NO_NODE = np.iinfo(np.int64).max
# A bucket with more blocks than this is considered hot.
_HOT_BUCKET_BLOCKS = 2


class HashBuckets:
    """The hash buckets of ``items``, each of which has a ``node`` and an array of ``buckets``."""

    def __init__(
        self, items: DataFrame, block_rows: int, counts: DataFrame | None = None
    ):
        """Pass precomputed ``counts`` to avoid a recount. Their ``n`` must sum to the size of each ``bucket``."""
        self._items, self._block_rows = items, block_rows
        sizes = aggregate(
            _emit_bucket_counts(items, 1) if counts is None else counts,
            ["bucket"],
            size="sum(n)",
        )
        self._sizes = materialize(sizes.where("size > 1"))

    def replacing(self, removed: DataFrame, added: DataFrame) -> HashBuckets:
        """Return new buckets with the ``removed`` items replaced by ``added``, updating sizes incrementally."""
        items = materialize(
            join_on(self._items, removed, ["node"], "anti").unionByName(added)
        )
        return HashBuckets(
            items,
            self._block_rows,
            _emit_bucket_counts(removed, -1)
            .union(_emit_bucket_counts(added, 1))
            .union(self._sizes),
        )

    def crowded_members(self) -> DataFrame | None:
        """Return the members of hot buckets, each with its ``bucket``, or None if no bucket is hot."""
        hot_buckets = self._sizes.where(
            f"size > {_HOT_BUCKET_BLOCKS * self._block_rows}"
        )
        return (
            None
            if hot_buckets.isEmpty()
            else join_on(_explode_buckets(self._items), hot_buckets, ["bucket"], "semi")
        )

    def cores(self, find_cores: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``find_cores`` to the members of hot buckets, returning each core ``node`` with its core's ``root``."""
        members = self.crowded_members()
        return self._no_cores() if members is None else find_cores(members)

    def tiles(self, cores: DataFrame | None = None) -> DataFrame:
        """Replicate each member of a ``bucket``, with its ``core``, to every ``tile`` it belongs to.

        The bucket's largest core fills the *inner* blocks and the remaining items fill the *outer* blocks. Inner
        blocks are compared only with outer blocks. A bucket holding just one item or one core has no tiles.
        """
        cores = self._no_cores() if cores is None else cores
        members = _explode_buckets(
            look_up(self._items, cores.selectExpr("node", "root AS core"), "node")
        )
        core_sizes = aggregate(
            members.where("core IS NOT NULL"), ["bucket", "core"], n="count(*)"
        )
        largest_cores = aggregate(
            core_sizes, ["bucket"], largest="max(struct(n, core))"
        )
        layout = look_up(self._sizes, largest_cores, "bucket").selectExpr(
            "bucket",
            "largest.core AS inner_core",
            f"ceil(coalesce(largest.n, 0) / {self._block_rows}) AS n_inner",
            f"ceil((size - coalesce(largest.n, 0)) / {self._block_rows}) AS n_outer",
        )
        blocks = join_on(members, layout.where("n_outer > 0"), ["bucket"]).selectExpr(
            "*",
            "if(core = inner_core, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS block",
            "explode(sequence(0L, n_outer + if(core = inner_core, 0, n_inner) - 1)) AS other",
        )
        return blocks.selectExpr(
            *members.columns,
            "least(block, other) * (n_outer + n_inner) + greatest(block, other) AS tile",
            "block = other AS is_diagonal",
            "block > other AS is_second",
        )

    def _no_cores(self) -> DataFrame:
        return self._items.selectExpr("node", "node AS root").limit(0)


def link_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each tile's linked nodes with their ``root`` and ``n_links``. Nodes are weighted by ``n_rows``."""
    sorted_tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "is_second"
    )
    return _link_sorted_tiles(sorted_tiles, matcher)


def link_neighbours(members: DataFrame, block_rows: int, matcher: Matcher) -> DataFrame:
    """Find a subset of the :func:`link_tiles` links in linear time, comparing within blocks of consecutive nodes."""
    sorted_members = members.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket", "node"
    )
    tile = f"monotonically_increasing_id() div {block_rows} AS tile"
    return _link_sorted_tiles(
        sorted_members.selectExpr(
            "*", tile, "true AS is_diagonal", "false AS is_second"
        ),
        matcher,
    )


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``root`` of each node's connected component, and its minimum ``least_id`` as ``component_id``."""
    roots = connected_components(links.selectExpr("node AS a", "root AS b"))
    with_roots = look_up(nodes, roots, "node").selectExpr(
        "* EXCEPT (root)", "coalesce(root, node) AS root"
    )
    return join_on(
        with_roots,
        aggregate(with_roots, ["root"], component_id="min(least_id)"),
        ["root"],
    )


def _explode_buckets(items: DataFrame) -> DataFrame:
    """Explode each item into one row per ``bucket``, with the bucket's array index as ``pos``."""
    return items.selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (pos, bucket)"
    )


def _emit_bucket_counts(items: DataFrame, n: int) -> DataFrame:
    return items.selectExpr("explode(buckets) AS bucket", f"{n}L AS n")


def _link_sorted_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    return materialize(
        tiles.mapInArrow(
            partial(_link_batches, matcher), "node long, root long, n_links long"
        )
    )


def _link_batches(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in _rebatch_by_tile(batches):
        match_blocks = matcher(items)
        nodes = items["node"].to_numpy()
        weights = items["n_rows"].to_numpy()
        is_second = items["is_second"].to_numpy(zero_copy_only=False)
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), dtype=np.int64)
        starts, sizes = _find_tile_runs(items)
        ends = starts + sizes
        for start, middle, end in zip(
            starts, ends - np.add.reduceat(is_second, starts), ends
        ):
            first = slice(start, middle)
            second = (
                first if items["is_diagonal"][start].as_py() else slice(middle, end)
            )
            linked = match_blocks(first, second)
            if first == second:
                linked = np.triu(linked, 1)
            if linked.any():
                n_links[first] += linked @ weights[second]
                n_links[second] += weights[first] @ linked
                _propagate_min_labels(roots[first], roots[second], linked)
        yield pa.record_batch(
            {"node": nodes, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)


def _propagate_min_labels(
    first: np.ndarray, second: np.ndarray, linked: np.ndarray
) -> None:
    """Propagate minimum labels across both sides in place, until linked items share a label."""
    while (linked & (first[:, None] != second)).any():
        np.minimum(first, np.where(linked, second, _NO_NODE).min(axis=1), out=first)
        np.minimum(
            second, np.where(linked, first[:, None], _NO_NODE).min(axis=0), out=second
        )


def _find_tile_runs(items: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return find_runs(items["bucket"].to_numpy(), items["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        items = pa.concat_batches([*pending, batch])
        last_start = _find_tile_runs(items)[0][-1]
        pending = [items[last_start:]]
        if last_start:
            yield items[:last_start]
    yield from pending
