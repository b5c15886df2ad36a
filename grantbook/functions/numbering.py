"""Consecutive row numbering that scales to groups too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantbook import limits
from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on
from grantbook.scratch import materialize


class GroupRowNumberer:
    """Assigns row numbers within each ``group``, choosing a strategy from ``size_estimates``.

    A window function sorts each group in a single task, so it is used only for groups known to be small. Larger
    groups are range-partitioned across the cluster. Each row of ``size_estimates`` represents up to ``n_rows``
    rows of its group.
    """

    def __init__(self, size_estimates: DataFrame, group: Sequence[str]):
        group_sizes = aggregate(size_estimates, group, _size="sum(n_rows)")
        large_groups = group_sizes.where(
            f"_size > {limits.MAX_WINDOW_ROWS.for_session_of(size_estimates)}"
        )
        self._group = group
        self._large = None if large_groups.isEmpty() else materialize(large_groups)

    def apply(
        self, rows: DataFrame, order: Sequence[str | Column], name: str
    ) -> DataFrame:
        """Add column ``name`` with the 1-based row number within each group, sorted by ``order``."""
        group, large_groups = self._group, self._large
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*group).orderBy(*order))
            .cast("bigint")
        )
        if large_groups is None:
            return rows.withColumn(name, row_number)
        if not group:
            return _add_row_numbers_by_range(rows, group, order, name)
        large_numbered_df = _add_row_numbers_by_range(
            join_on(rows, large_groups, group, "semi"), group, order, name
        )
        return (
            join_on(rows, large_groups, group, "anti")
            .withColumn(name, row_number)
            .union(large_numbered_df)
        )


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Number rows with a :class:`GroupRowNumberer`, taking the group sizes from ``rows`` itself.

    Use this when no cheaper size estimate exists. The input is materialized so it is computed only once.
    """
    rows = materialize(rows)
    return GroupRowNumberer(rows.selectExpr(*group, "1 AS n_rows"), group).apply(
        rows, order, name
    )


def _add_row_numbers_by_range(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Number rows within sorted range partitions, then offset by the group's row count in earlier partitions.

    Range boundaries are sampled and could change if the shuffle were replanned, so the partitions are
    materialized before their sizes are used. Each window sees at most one row per shuffle partition.
    """
    sort_keys = [*group, *order]
    partitioned_df = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    offset_keys = [*group, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(group)}" if group else ""
    offsets = aggregate(
        partitioned_df, offset_keys, _last="max(_place)", _size="count(*)"
    ).selectExpr(
        *offset_keys,
        f"sum(_size) OVER ({partition_clause} ORDER BY _slice) - _last AS _offset",
    )
    return join_on(partitioned_df, offsets, offset_keys).selectExpr(
        "* EXCEPT (_slice, _place, _offset)", f"_place + _offset AS {name}"
    )
