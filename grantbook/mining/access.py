"""Represent each user's access as a set of hashed items, and cluster users with similar sets into teams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, row_hash
from grantbook.functions.joins import join_on
from grantbook.operators.reports import get_entitlements
from grantbook.scratch import materialize
from grantbook.sources.schemas import PERMISSION_ENTRY_COLUMNS, SNAPSHOT_USER_COLUMNS
from grantbook.sources.tables import History

ITEM_KEY = ("snapshot_id", "item")
TEAM_KEY = ("snapshot_id", "team")


def get_access_items(history: History, *detail_exprs: str) -> DataFrame:
    """Return one row per user and ``item``, the hash of a direct role membership (with ``role_name``) or grant.

    ``detail_exprs`` are additional SQL expressions over the grant columns.
    """
    entitlements = join_on(
        get_entitlements(history), history.users, SNAPSHOT_USER_COLUMNS, "semi"
    )
    return entitlements.selectExpr(
        *SNAPSHOT_USER_COLUMNS,
        f"{row_hash(['role_name', *PERMISSION_ENTRY_COLUMNS])} AS item",
        "role_name",
        *detail_exprs,
    ).distinct()


def find_teams(items: DataFrame, min_fit: float = 0.3) -> DataFrame:
    """Cluster similar users within each snapshot, and return each user's ``n_items`` and ``team``.

    Items are hashes, so a user's minimum item is a MinHash: two users share it with probability equal to
    their Jaccard similarity. Grouping by it gives the initial teams, and a second pass corrects two errors.
    First, one missing or extra item can separate a user from its team. Each item therefore votes for the
    largest team whose role contains it (see :func:`derive_team_roles`), and each user is reassigned to the
    team whose role fits best. Second, an item held by everyone can group unrelated users. A user whose best
    fit is below ``min_fit`` times its item count is therefore rehashed on the items that belong to no role.
    The result is deterministic and needs no pairwise comparison of users.
    """
    roles = materialize(
        derive_team_roles(
            items, aggregate(items, SNAPSHOT_USER_COLUMNS, team="min(item)")
        )
    )
    roles = join_on(roles, aggregate(roles, TEAM_KEY, role_size="count(*)"), TEAM_KEY)
    best_team_per_item = aggregate(
        roles, ITEM_KEY, best="max(struct(n_holders, role_size, team))"
    ).selectExpr(*ITEM_KEY, "best.*")
    votes = aggregate(
        join_on(items, best_team_per_item, ITEM_KEY, "left"),
        [*SNAPSHOT_USER_COLUMNS, "team", "role_size"],
        n="count(*)",
        least_item="min(item)",
    )
    assignments = aggregate(
        votes,
        SNAPSHOT_USER_COLUMNS,
        n_items="sum(n)",
        choice="max(struct(2 * n - role_size AS fit, team))",
        rehashed="coalesce(min(least_item) FILTER (WHERE team IS NULL), min(least_item))",
    )
    team_expr = f"if(choice.fit >= {min_fit} * n_items, choice.team, rehashed)"
    return assignments.selectExpr(
        *SNAPSHOT_USER_COLUMNS, "n_items", f"{team_expr} AS team"
    )


def count_team_items(items: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the holder count (``n_holders``) and team size (``n_members``) for each team and item."""
    members = teams.selectExpr(*SNAPSHOT_USER_COLUMNS, "team")
    holder_counts = aggregate(
        join_on(items, members, SNAPSHOT_USER_COLUMNS),
        [*TEAM_KEY, "item"],
        n_holders="count(*)",
    )
    return join_on(
        holder_counts, aggregate(members, TEAM_KEY, n_members="count(*)"), TEAM_KEY
    )


def derive_team_roles(items: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's role: the items held by more than half of its members."""
    return count_team_items(items, teams).where("2 * n_holders > n_members")
