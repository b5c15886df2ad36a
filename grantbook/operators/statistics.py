"""Summaries of the whole grant history, for capacity planning and for setting review thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, row_hash
from grantbook.operators.snapshots import with_header
from grantbook.scratch import materialize
from grantbook.sources.schemas import PERMISSION_ENTRY_COLUMNS, SNAPSHOT_USER_COLUMNS
from grantbook.sources.tables import History

# 2**14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_distinct_access(history: History) -> DataFrame:
    """Estimate distinct counts of grantees and of objects with grants, per week and overall (null week).

    The permissions table is scanned once. Only HyperLogLog sketches are shuffled, and the overall row is their union.
    """
    headers = history.headers.selectExpr(
        "snapshot_id",
        "trunc(to_date(capture_date), 'week') AS week_start",
        "xxhash64(server_name, database_name) AS database_hash",
    )
    object_hash = """if(schema_name IS NULL OR object_name IS NULL, NULL,
                        xxhash64(database_hash, schema_name, object_name))"""
    weekly_sketches = materialize(
        aggregate(
            with_header(history.permissions, headers),
            ["week_start"],
            n_rows="count(*)",
            grantees=f"hll_sketch_agg(xxhash64(user_name), {_SKETCH_BITS})",
            objects=f"hll_sketch_agg({object_hash}, {_SKETCH_BITS})",
        )
    )
    overall = weekly_sketches.selectExpr(
        "NULL",
        "coalesce(sum(n_rows), 0)",
        "hll_union_agg(grantees)",
        "hll_union_agg(objects)",
    )
    return weekly_sketches.union(overall).selectExpr(
        "week_start",
        "n_rows",
        "hll_sketch_estimate(grantees) AS n_grantees",
        "hll_sketch_estimate(objects) AS n_objects",
    )


def approx_grant_count_quantiles(
    history: History, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the grant count per grantee and snapshot, for each securable class."""
    grants = history.permissions.selectExpr(
        *SNAPSHOT_USER_COLUMNS,
        "class_desc",
        f"{row_hash(PERMISSION_ENTRY_COLUMNS)} AS entry",
    ).distinct()
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_by_class = aggregate(
        aggregate(grants, ["class_desc", *SNAPSHOT_USER_COLUMNS], n="count(*)"),
        ["class_desc"],
        n_holders="count(*)",
        quantiles=f"percentile_approx(n, array({fractions}), {_QUANTILE_ACCURACY})",
    )
    labels = ", ".join(map(str, percentiles))
    return quantiles_by_class.selectExpr(
        "*",
        f"explode(map_from_arrays(array({labels}), quantiles)) AS (percentile, n_grants)",
    ).selectExpr("class_desc", "percentile", "n_holders", "n_grants")


def find_frequent_grantees(history: History, min_share: float = 0.01) -> DataFrame:
    """Find the grantee names that appear in at least ``min_share`` of all stored grant rows.

    The counts are exact. Frequent names benefit most from map-side aggregation, so a sketch would
    save little.
    """
    counts = aggregate(history.permissions, ["user_name"], n_rows="count(*)")
    total = history.permissions.selectExpr("count(*)").scalar()
    return counts.withColumn("total_rows", total).where(
        f"n_rows >= total_rows * {min_share}"
    )
