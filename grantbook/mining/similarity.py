"""Find all pairs of users with near-identical access, without an all-pairs comparison.

The result is exact. It uses prefix filtering, as in Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008): two sets can meet the similarity threshold only if they share one of their rarest items.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, set_fingerprint, union_all
from grantbook.functions.joins import join_on, salted_join
from grantbook.functions.numbering import number_rows
from grantbook.mining.access import ITEM_KEY, get_access_items
from grantbook.operators.snapshots import get_latest_history, with_header
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, SNAPSHOT_USER_COLUMNS
from grantbook.sources.tables import History

_BUCKET_KEY = ("snapshot_id", "bucket")
_PAIR_COLUMNS = ("snapshot_id", "a", "b", "size_a", "size_b")


def similar_users(
    history: History,
    min_similarity: float = 0.8,
    min_items: int = 5,
    max_bucket: int = 256,
) -> DataFrame:
    """Return same-database user pairs whose direct roles and grants have Jaccard similarity >= ``min_similarity``.

    Users with identical access are deduplicated before the search, with the first by name as their representative.
    ``max_bucket`` is the size above which a candidate bucket is split; it does not affect the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    threshold = Fraction(str(min_similarity))
    latest = get_latest_history(history)
    items = materialize(get_access_items(latest).drop("role_name"))
    users = materialize(_with_representative(items, min_items))
    representatives = users.where("user_name = stand_in").selectExpr(
        *SNAPSHOT_USER_COLUMNS, "size"
    )

    self_pairs = representatives.selectExpr(
        "snapshot_id", "user_name", "user_name", "size", "size", "size"
    )
    pairs = _find_similar_pairs(
        join_on(items, representatives, SNAPSHOT_USER_COLUMNS),
        threshold,
        min_items,
        max_bucket,
    ).union(self_pairs)
    for side in ("a", "b"):
        members = users.selectExpr(
            "snapshot_id", f"stand_in AS {side}", f"user_name AS member_{side}"
        )
        pairs = salted_join(members, pairs, ["snapshot_id", side])
    return with_header(
        pairs.where("a <> b OR member_a < member_b"), latest.headers
    ).selectExpr(
        *DATABASE,
        "least(member_a, member_b) AS user_a",
        "greatest(member_a, member_b) AS user_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS similarity",
    )


def _with_representative(items: DataFrame, min_items: int) -> DataFrame:
    access_sets = aggregate(
        items, SNAPSHOT_USER_COLUMNS, size="count(*)", access=set_fingerprint(["item"])
    ).where(f"size >= {min_items}")
    access_key = ["snapshot_id", "access"]
    return join_on(
        access_sets,
        aggregate(access_sets, access_key, stand_in="min(user_name)"),
        access_key,
    ).drop("access")


def _find_similar_pairs(
    items: DataFrame, threshold: Fraction, min_items: int, max_bucket: int
) -> DataFrame:
    """Return the pairs of distinct sets that meet ``threshold``, with their intersection size as ``n_shared``."""
    numerator = threshold.numerator
    denominator = threshold.denominator

    def build_threshold_condition(overlap_expr: str) -> str:
        return f"{overlap_expr} * {numerator + denominator} >= (size_a + size_b) * {numerator}"

    shared_items = aggregate(items, ITEM_KEY, n_holders="count(*)").where(
        "n_holders > 1"
    )
    ranked_items = materialize(
        number_rows(
            join_on(items, shared_items, ITEM_KEY),
            SNAPSHOT_USER_COLUMNS,
            [F.desc("n_holders"), "item"],
            "rank",
        )
    )
    buckets = _assign_buckets(
        ranked_items, threshold, ceil(threshold * min_items), max_bucket
    )
    left, right = (
        buckets.selectExpr(
            *_BUCKET_KEY,
            f"user_name AS {side}",
            f"size AS size_{side}",
            f"reach AS reach_{side}",
        )
        for side in ("a", "b")
    )
    candidates = salted_join(left, right, _BUCKET_KEY).where(
        f"a < b AND {build_threshold_condition('least(reach_a, reach_b)')}"
    )
    candidates = candidates.selectExpr(*_PAIR_COLUMNS).distinct()

    left_items = join_on(
        candidates,
        ranked_items.selectExpr(*ITEM_KEY, "user_name AS a"),
        ["snapshot_id", "a"],
    )
    matched_items = join_on(
        left_items,
        ranked_items.selectExpr(*ITEM_KEY, "user_name AS b"),
        [*ITEM_KEY, "b"],
    )
    return aggregate(matched_items, _PAIR_COLUMNS, n_shared="count(*)").where(
        build_threshold_condition("n_shared")
    )


def _assign_buckets(
    ranked_items: DataFrame, threshold: Fraction, min_overlap: int, max_bucket: int
) -> DataFrame:
    """Assign each set to buckets so that any two sets that meet ``threshold`` share at least one bucket.

    Items are ranked by descending frequency, so the rank of the rarest item that two sets share is an upper bound
    on their overlap (``reach``). A set is assigned to the bucket of each item whose bound can meet the threshold.

    Buckets become skewed when all sets are drawn from a few common items. Oversized buckets are split by the next
    rarest shared item, which similar sets must also have, as long as each split at least halves the candidate pairs.
    """
    prefix_condition = (
        f"reach * {threshold.denominator} >= size * {threshold.numerator}"
    )
    assignments = ranked_items.selectExpr(
        *SNAPSHOT_USER_COLUMNS, "size", "item AS bucket", "rank AS reach"
    ).where(prefix_condition)
    final_assignments = []
    for depth in range(1, min_overlap):
        oversized_buckets = aggregate(
            assignments, _BUCKET_KEY, n_sets="count(*)"
        ).where(f"n_sets > {max_bucket}")
        n_pairs = _count_pairs(oversized_buckets)
        if not n_pairs:
            break
        required_overlap_expr = (
            f"ceil(size * {threshold.numerator} / {threshold.denominator})"
        )
        next_item_ranks = join_on(
            assignments, oversized_buckets, _BUCKET_KEY, "semi"
        ).selectExpr(
            *SNAPSHOT_USER_COLUMNS,
            "size",
            "bucket",
            f"explode(sequence({required_overlap_expr} - {depth}, reach - {depth})) AS rank",
        )
        split_assignments = materialize(
            join_on(
                next_item_ranks,
                ranked_items.drop("size"),
                [*SNAPSHOT_USER_COLUMNS, "rank"],
            ).selectExpr(
                *SNAPSHOT_USER_COLUMNS,
                "size",
                "xxhash64(bucket, item) AS bucket",
                f"rank + {depth} AS reach",
            )
        )
        if (
            2
            * _count_pairs(aggregate(split_assignments, _BUCKET_KEY, n_sets="count(*)"))
            > n_pairs
        ):
            break
        final_assignments.append(
            join_on(assignments, oversized_buckets, _BUCKET_KEY, "anti")
        )
        assignments = split_assignments
    return union_all([*final_assignments, assignments])


def _count_pairs(bucket_sizes: DataFrame) -> float:
    return bucket_sizes.selectExpr(
        "coalesce(sum(n_sets * (n_sets - 1D) / 2), 0)"
    ).first()[0]
