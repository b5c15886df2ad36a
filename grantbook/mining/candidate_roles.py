"""Mine a small set of candidate roles that could replace many direct grants."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, row_hash
from grantbook.functions.joins import join_on
from grantbook.functions.numbering import number_rows
from grantbook.mining.access import (
    ITEM_KEY,
    TEAM_KEY,
    find_teams,
    count_team_items,
    derive_team_roles,
)
from grantbook.operators.snapshots import get_latest_history, with_header
from grantbook.scratch import materialize
from grantbook.sources.schemas import (
    DATABASE,
    PERMISSION_COLUMNS,
    SNAPSHOT_USER_COLUMNS,
)
from grantbook.sources.tables import History


class CandidateRoles(NamedTuple):
    """``members`` maps each user to a ``group_id``; ``grants`` lists the permissions of each group's candidate role."""

    members: DataFrame
    grants: DataFrame


def mine_roles(history: History, users_per_role: int = 4) -> CandidateRoles:
    """Cluster each database's users by their schema and object grants, and derive a role for each group.

    Each database gets at most one role per ``users_per_role`` users. A role contains the grants held by a
    majority of its group. ``n_covered`` counts the user's direct grants that the role would replace, and
    ``n_extra`` counts the permissions that the user would gain, which require approval.
    """
    latest = get_latest_history(history)
    grants = latest.permissions.where(
        "state IN ('G', 'W') AND class_desc <> 'DATABASE'"
    )
    grants = (
        join_on(grants, latest.users, SNAPSHOT_USER_COLUMNS, "semi")
        .selectExpr(*SNAPSHOT_USER_COLUMNS, *PERMISSION_COLUMNS)
        .distinct()
    )
    items = materialize(
        grants.selectExpr("*", f"{row_hash(PERMISSION_COLUMNS)} AS item")
    )

    groups = materialize(
        _apply_role_budget(items, materialize(find_teams(items)), users_per_role)
    )
    roles = materialize(derive_team_roles(items, groups))
    covered_items = join_on(
        join_on(items, groups, SNAPSHOT_USER_COLUMNS),
        roles,
        [*TEAM_KEY, "item"],
        "semi",
    )
    members = join_on(
        groups,
        aggregate(covered_items, SNAPSHOT_USER_COLUMNS, n_covered="count(*)"),
        SNAPSHOT_USER_COLUMNS,
        "left",
    )
    members = join_on(
        members, aggregate(roles, TEAM_KEY, role_size="count(*)"), TEAM_KEY, "left"
    ).fillna(0)
    permissions = items.selectExpr(*ITEM_KEY, *PERMISSION_COLUMNS).distinct()
    return CandidateRoles(
        with_header(members, latest.headers).selectExpr(
            *DATABASE,
            "user_name",
            "n_items",
            "team AS group_id",
            "n_covered",
            "role_size - n_covered AS n_extra",
        ),
        with_header(join_on(roles, permissions, ITEM_KEY), latest.headers).selectExpr(
            *DATABASE, "team AS group_id", *PERMISSION_COLUMNS, "n_holders", "n_members"
        ),
    )


def _apply_role_budget(
    items: DataFrame, teams: DataFrame, users_per_role: int
) -> DataFrame:
    """Rank teams by grants saved, and merge those beyond the database's role budget into the last allowed team."""
    savings = aggregate(
        count_team_items(items, teams),
        TEAM_KEY,
        saving="sum(greatest(2 * n_holders - n_members, 0))",
    )
    ranked_teams = number_rows(
        savings, ["snapshot_id"], [F.desc("saving"), "team"], "rank"
    )
    budgets = aggregate(
        teams, ["snapshot_id"], budget=f"ceil(count(*) / {users_per_role})"
    )
    return join_on(
        teams, join_on(ranked_teams, budgets, ["snapshot_id"]), TEAM_KEY
    ).selectExpr(*SNAPSHOT_USER_COLUMNS, "n_items", "int(least(rank, budget)) AS team")
