"""Resolve effective access in the latest snapshots, including inheritance from nested roles and ``public``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate
from grantbook.functions.graphs import compute_transitive_closure
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.snapshots import get_latest_history, with_header
from grantbook.scratch import materialize
from grantbook.sources.schemas import (
    DATABASE,
    PERMISSION_COLUMNS,
    SNAPSHOT_USER_COLUMNS,
)
from grantbook.sources.tables import History

_SOURCE_KEY = ("snapshot_id", "source")


def resolve_effective_memberships(history: History) -> DataFrame:
    """Return the direct and inherited roles of each user or role, with the shortest membership path length."""
    latest = get_latest_history(history)
    memberships = with_header(_resolve_transitive_roles(latest), latest.headers)
    return memberships.selectExpr(*DATABASE, "user_name", "role_name", "depth")


def resolve_effective_permissions(history: History) -> DataFrame:
    """Return each user's direct and inherited permissions. Precedence is deny, grant with grant option, grant.

    Each securable is evaluated independently; see :mod:`grantbook.operators.implied` for permissions
    implied by those on parent securables.
    """
    latest = get_latest_history(history)
    explicit_permissions = aggregate(
        latest.permissions.where("state IN ('G', 'W', 'D')").withColumnRenamed(
            "user_name", "source"
        ),
        [*_SOURCE_KEY, *PERMISSION_COLUMNS],
        strength="max(instr('GWD', state))",
    )
    effective_permissions = aggregate(
        salted_join(_get_grant_sources(latest), explicit_permissions, _SOURCE_KEY),
        [*SNAPSHOT_USER_COLUMNS, *PERMISSION_COLUMNS],
        effective_state="substr('GWD', max(strength), 1)",
        n_sources="count(*)",
        is_direct="bool_or(source = user_name)",
    )
    return with_header(effective_permissions, latest.headers).selectExpr(
        *DATABASE,
        "user_name",
        *PERMISSION_COLUMNS,
        "effective_state",
        "n_sources",
        "is_direct",
    )


def find_redundant_grants(history: History) -> DataFrame:
    """Return direct grants (without grant option) that the user also inherits from a role or ``public``.

    Role grants are not expanded to all members. Each direct grant is joined to the smaller of two sets:
    the user's roles or the roles with the same permission. This limits join fan-out from users with
    many roles and from permissions granted to many roles.
    """
    latest = get_latest_history(history)
    permission_key = ["snapshot_id", *PERMISSION_COLUMNS]
    user_roles = _get_grant_sources(latest).where("source <> user_name")
    grants = latest.permissions.where("state IN ('G', 'W')")
    role_grants = grants.selectExpr("user_name AS source", *permission_key)
    role_grants = materialize(
        join_on(role_grants, user_roles, _SOURCE_KEY, "semi").distinct()
    )

    direct_grants = grants.where("state = 'G'").selectExpr("user_name", *permission_key)
    direct_grants = join_on(
        direct_grants,
        aggregate(role_grants, permission_key, n_offers="count(*)"),
        permission_key,
    ).distinct()
    direct_grants = materialize(
        join_on(
            direct_grants,
            aggregate(user_roles, SNAPSHOT_USER_COLUMNS, n_roles="count(*)"),
            SNAPSHOT_USER_COLUMNS,
        )
    )
    by_role = join_on(
        join_on(
            direct_grants.where("n_roles < n_offers"), user_roles, SNAPSHOT_USER_COLUMNS
        ),
        role_grants,
        [*permission_key, "source"],
    )
    by_permission = join_on(
        join_on(
            direct_grants.where("n_roles >= n_offers"), role_grants, permission_key
        ),
        user_roles,
        [*SNAPSHOT_USER_COLUMNS, "source"],
    )
    covering_grants = by_role.unionByName(by_permission)
    redundant = aggregate(
        covering_grants,
        [*SNAPSHOT_USER_COLUMNS, *PERMISSION_COLUMNS],
        covered_by="min(source)",
        n_covers="count(*)",
    )
    return with_header(redundant, latest.headers).selectExpr(
        *DATABASE, "user_name", *PERMISSION_COLUMNS, "covered_by", "n_covers"
    )


def _resolve_transitive_roles(history: History) -> DataFrame:
    edges = history.memberships.selectExpr(
        "snapshot_id", "user_name AS member", "role_name AS role"
    )
    return compute_transitive_closure(edges, ["snapshot_id"]).withColumnsRenamed(
        {"member": "user_name", "role": "role_name"}
    )


def _get_grant_sources(history: History) -> DataFrame:
    """Map each user to every ``source`` principal whose grants apply to it: itself, its roles and ``public``."""
    users = history.users.selectExpr(*SNAPSHOT_USER_COLUMNS)
    implicit_sources = users.selectExpr(
        *SNAPSHOT_USER_COLUMNS, "explode(array(user_name, 'public')) AS source"
    )
    role_sources = join_on(
        _resolve_transitive_roles(history), users, SNAPSHOT_USER_COLUMNS, "semi"
    ).selectExpr(*SNAPSHOT_USER_COLUMNS, "role_name AS source")
    return materialize(implicit_sources.union(role_sources).distinct())
