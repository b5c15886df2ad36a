"""Data skipping: prune Parquet segments using min/max statistics on their clustering key."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.expressions import aggregate


class SegmentStats(NamedTuple):
    """Inclusive bounds on a segment's clustering key, and its row count. ``n_rows`` is 0 if not counted."""

    low: int
    high: int
    n_rows: int = 0


def read_segments(
    spark: SparkSession, schema: str, segments: Sequence[str]
) -> DataFrame:
    """Read the given Parquet paths, or return an empty DataFrame with ``schema`` if there are none."""
    if segments:
        return spark.read.schema(schema).parquet(*segments)
    return spark.sql(
        f"SELECT fields.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS fields) WHERE false"
    )


def interval_index_expr(
    value_expr: str, boundaries: Sequence[int], offset: int = 0
) -> str:
    """Build a binary-search SQL expression that counts the sorted ``boundaries`` at or below ``value_expr``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left = interval_index_expr(value_expr, boundaries[:mid], offset)
    right = interval_index_expr(value_expr, boundaries[mid + 1 :], offset + mid + 1)
    return f"if({value_expr} < {boundaries[mid]}, {left}, {right})"


def count_distinct_per_segment(
    df: DataFrame, key_expr: str, segment_stats: Mapping[str, SegmentStats]
) -> dict[str, int]:
    """Count the distinct values of ``key_expr`` in ``df`` that fall within each segment's key range.

    Runs a single aggregation, which collects at most two counts per segment.
    """
    if not segment_stats:
        return {}
    boundaries = sorted(
        {
            boundary
            for low, high, _ in segment_stats.values()
            for boundary in (low, high + 1)
        }
    )
    distinct_keys = df.selectExpr(f"{key_expr} AS position").distinct()
    counts = dict(
        aggregate(
            distinct_keys,
            [f"{interval_index_expr('position', boundaries)} AS part"],
            n="count(*)",
        ).collect()
    )
    prefix_sums = [
        0,
        *accumulate(counts.get(bucket, 0) for bucket in range(len(boundaries))),
    ]
    return {
        segment: prefix_sums[bisect_right(boundaries, high + 1)]
        - prefix_sums[bisect_right(boundaries, low)]
        for segment, (low, high, _) in segment_stats.items()
    }
