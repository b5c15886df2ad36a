"""Recommend the roles that a user is likely to request next.

Uses MinHash collaborative filtering (Das et al., "Google News Personalization", 2007). Each of several hash
functions assigns every user to one peer group (``circle``), and two users share a group with probability equal
to the Jaccard similarity of their access. Cost scales with the number of memberships, not with user or grant pairs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, timestamp_literal, union_all
from grantbook.functions.joins import join_on
from grantbook.functions.numbering import number_rows
from grantbook.mining.access import get_access_items
from grantbook.operators.snapshots import (
    current_snapshots,
    with_header,
    filter_history_by_headers,
)
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, SNAPSHOT_USER_COLUMNS
from grantbook.sources.tables import History

_ROLE_KEY = ("snapshot_id", "role_name")
_PEER_GROUP_KEY = ("snapshot_id", "circle")


def recommend_roles(
    history: History,
    cutoff: datetime,
    top_k: int = 2,
    n_hashes: int = 12,
    min_share: float = 0.1,
) -> DataFrame:
    """Return the ``top_k`` new roles for each user, based on each database's last snapshot before ``cutoff``.

    A peer group's vote for a role is the fraction of its members that hold it, if that is at least ``min_share``.
    The ``score``, from 0 to 1, is the mean vote of the user's peer groups and of the database as a whole.
    """
    training_history = filter_history_by_headers(
        history,
        current_snapshots(
            history.headers.where(f"capture_date < {timestamp_literal(cutoff)}")
        ),
    )
    items = materialize(get_access_items(training_history))
    user_roles = items.where("role_name IS NOT NULL").selectExpr(
        *SNAPSHOT_USER_COLUMNS, "role_name"
    )
    minhash_exprs = ", ".join(
        f"min(xxhash64({seed}, item)) FILTER (WHERE item IS NOT NULL)"
        for seed in range(n_hashes)
    )
    users_and_items = union_all(
        [training_history.users.selectExpr(*SNAPSHOT_USER_COLUMNS), items]
    )
    users = materialize(
        aggregate(
            users_and_items,
            SNAPSHOT_USER_COLUMNS,
            n_roles="count(role_name)",
            circles=f"array({minhash_exprs})",
        )
    )
    role_popularity = _rank_by_popularity(user_roles, users)

    # Roles without votes are scored by popularity alone, so the best are the most popular ones that the user
    # lacks. Checking only the first n_roles + top_k ranks finds them without a cross join of users and roles.
    fallback_ranks = users.selectExpr(
        *SNAPSHOT_USER_COLUMNS, f"explode(sequence(1L, n_roles + {top_k})) AS place"
    )
    fallback_votes = join_on(
        fallback_ranks, role_popularity, ["snapshot_id", "place"]
    ).selectExpr(*SNAPSHOT_USER_COLUMNS, "role_name", "0 AS vote")
    votes = union_all([_compute_votes(users, user_roles, min_share), fallback_votes])
    candidates = aggregate(
        votes, [*SNAPSHOT_USER_COLUMNS, "role_name"], votes="sum(vote)"
    )
    candidates = join_on(
        candidates, user_roles, [*SNAPSHOT_USER_COLUMNS, "role_name"], "anti"
    )
    scored = join_on(candidates, role_popularity, _ROLE_KEY).selectExpr(
        "*", f"(votes + share) / {n_hashes + 1} AS score"
    )
    ranked = scored.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY snapshot_id, user_name ORDER BY score DESC, role_name) AS rank",
    )
    return with_header(
        ranked.where(f"rank <= {top_k}"), training_history.headers
    ).selectExpr(*DATABASE, "user_name", "rank", "role_name", "score")


def _rank_by_popularity(user_roles: DataFrame, users: DataFrame) -> DataFrame:
    ranked_roles = number_rows(
        aggregate(user_roles, _ROLE_KEY, n_holders="count(*)"),
        ["snapshot_id"],
        [F.desc("n_holders"), "role_name"],
        "place",
    )
    user_counts = aggregate(users, ["snapshot_id"], n_users="count(*)")
    return join_on(ranked_roles, user_counts, ["snapshot_id"]).selectExpr(
        *_ROLE_KEY, "place", "n_holders / n_users AS share"
    )


def _compute_votes(
    users: DataFrame, user_roles: DataFrame, min_share: float
) -> DataFrame:
    """Return each user's peer group votes as decimals, so that their sum does not depend on task completion order."""
    members = users.selectExpr(
        *SNAPSHOT_USER_COLUMNS, "explode(circles) AS circle"
    ).where("circle IS NOT NULL")
    holder_counts = aggregate(
        join_on(user_roles, members, SNAPSHOT_USER_COLUMNS),
        [*_PEER_GROUP_KEY, "role_name"],
        n_holders="count(*)",
    )
    group_votes = (
        join_on(
            holder_counts,
            aggregate(members, _PEER_GROUP_KEY, n_members="count(*)"),
            _PEER_GROUP_KEY,
        )
        .where(f"n_holders < n_members AND n_holders >= {min_share} * n_members")
        .selectExpr(
            *_PEER_GROUP_KEY,
            "role_name",
            "CAST(n_holders / n_members AS DECIMAL(7, 6)) AS vote",
        )
    )
    return join_on(members, group_votes, _PEER_GROUP_KEY)
