"""Analyze how dropping a role would affect a database's users.

The membership graph is not traversed again for each role. Dropping a role can only affect its *downstream* roles,
which its members inherit through it. A downstream role is retained if it has an incoming edge from neither the
dropped role nor its downstream roles, detected by comparing two in-degree counts, or if it is reachable from such
a retained role. Permissions are likewise resolved by counting the sources that grant or deny them. Users with
equivalent access are evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, set_fingerprint, union_all
from grantbook.functions.graphs import compute_transitive_closure
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.snapshots import get_latest_history, with_header
from grantbook.scratch import materialize
from grantbook.session import run_concurrently
from grantbook.sources.schemas import (
    DATABASE,
    PERMISSION_COLUMNS,
    SNAPSHOT_USER_COLUMNS,
)
from grantbook.sources.tables import History

_PERMISSION_KEY = ("snapshot_id", *PERMISSION_COLUMNS)
_DROPPED_ROLE_KEY = ("snapshot_id", "dropped")
_SCENARIO_KEY = (*SNAPSHOT_USER_COLUMNS, "dropped")
_IMPACT_COLUMNS = ("n_lost", "n_gained", "n_roles_lost")


def role_drop_impact(history: History) -> DataFrame:
    """Compute the impact on users of dropping each database role in the latest snapshots, one role at a time.

    ``n_users`` counts the role's direct and indirect users. Summed over all users, ``n_lost`` permissions would no
    longer be allowed, ``n_gained`` would become allowed because a deny no longer applies, and ``n_roles_lost`` other
    memberships would be lost. ``n_affected`` counts the users contributing to any of these three; a role with none
    is safe to drop. Access retained through another path, ``public`` or a direct grant is not lost. Securables are
    evaluated independently, as in :func:`grantbook.operators.inheritance.resolve_effective_permissions`.
    """
    latest = get_latest_history(history)
    roles = (
        latest.roles.where("role_type = 'R'")
        .selectExpr("snapshot_id", "role_name AS dropped")
        .distinct()
    )
    edges = latest.memberships.selectExpr(
        "snapshot_id", "user_name AS member", "role_name AS role"
    )
    permissions = latest.permissions.where("state IN ('G', 'W', 'D')")
    roles, edges, source_permissions = run_concurrently(
        roles.sparkSession,
        lambda: materialize(roles),
        lambda: materialize(edges.where("member <> role").distinct()),
        lambda: materialize(
            aggregate(
                permissions,
                [*_PERMISSION_KEY, "user_name AS source"],
                denies="bool_or(state = 'D')",
            )
        ),
    )
    users = _select_representative_users(
        latest.users.selectExpr(*SNAPSHOT_USER_COLUMNS),
        roles,
        edges,
        source_permissions,
    )
    start_nodes = users.selectExpr("snapshot_id", "user_name AS member").union(
        edges.selectExpr("snapshot_id", "role")
    )
    closure = materialize(
        compute_transitive_closure(
            join_on(edges, start_nodes, start_nodes.columns, "semi"), ["snapshot_id"]
        ).drop("depth")
    )
    user_roles = materialize(
        join_on(
            closure.withColumnRenamed("member", "user_name"),
            users,
            SNAPSHOT_USER_COLUMNS,
            "semi",
        )
    )
    role_members = join_on(
        user_roles.withColumnRenamed("role", "dropped"),
        roles,
        _DROPPED_ROLE_KEY,
        "semi",
    )

    lost_roles = materialize(
        _find_lost_roles(roles, edges, closure, user_roles, role_members)
    )
    impacts = union_all(
        [
            role_members.selectExpr(*_SCENARIO_KEY, "1 AS holds"),
            lost_roles.selectExpr(*_SCENARIO_KEY, "1 AS n_roles_lost"),
            _find_changed_permissions(
                users, roles, user_roles, lost_roles, source_permissions
            ),
        ]
    )
    by_user = aggregate(
        impacts,
        _SCENARIO_KEY,
        **{name: f"coalesce(sum({name}), 0)" for name in ("holds", *_IMPACT_COLUMNS)},
    )
    by_role = aggregate(
        join_on(by_user, users, SNAPSHOT_USER_COLUMNS),
        _DROPPED_ROLE_KEY,
        n_users="sum(holds * n_alike)",
        n_affected=f"sum(if({' + '.join(_IMPACT_COLUMNS)} > 0, n_alike, 0))",
        **{name: f"sum({name} * n_alike)" for name in _IMPACT_COLUMNS},
    )
    count_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("n_users", "n_affected", *_IMPACT_COLUMNS)
    ]
    report = with_header(
        join_on(roles, by_role, _DROPPED_ROLE_KEY, "left"), latest.headers
    )
    return report.selectExpr(*DATABASE, "dropped AS role_name", *count_exprs)


def _select_representative_users(
    users: DataFrame, roles: DataFrame, steps: DataFrame, source_permissions: DataFrame
) -> DataFrame:
    """Select one ``user_name`` per group of equivalent users, with the group size as ``n_alike``.

    Equivalent users have the same direct roles, and the same direct grants and denies on permissions that roles
    also grant or deny. A user that shares its name with a role is always in a group of its own.
    """
    role_sources = steps.selectExpr("snapshot_id", "role AS source").union(roles)
    role_sources = role_sources.union(users.selectExpr("snapshot_id", "'public'"))
    overlapping_permissions = join_on(
        source_permissions,
        join_on(source_permissions, role_sources, role_sources.columns, "semi"),
        _PERMISSION_KEY,
        "semi",
    )
    user_attributes = union_all(
        [
            users.distinct(),
            steps.withColumnRenamed("member", "user_name"),
            overlapping_permissions.withColumnRenamed("source", "user_name"),
            role_sources.selectExpr(
                "snapshot_id", "source AS user_name", "source AS namesake"
            ).distinct(),
        ]
    )
    fingerprint_expr = set_fingerprint(
        ["role", *PERMISSION_COLUMNS, "denies", "namesake"]
    )
    fingerprints = aggregate(
        join_on(user_attributes, users, SNAPSHOT_USER_COLUMNS, "semi"),
        SNAPSHOT_USER_COLUMNS,
        kind=fingerprint_expr,
    )
    representatives = aggregate(
        fingerprints,
        ["snapshot_id", "kind"],
        user_name="min(user_name)",
        n_alike="count(*)",
    )
    return materialize(representatives.drop("kind"))


def _find_lost_roles(
    roles: DataFrame,
    steps: DataFrame,
    closure: DataFrame,
    held: DataFrame,
    role_members: DataFrame,
) -> DataFrame:
    """Return each other ``role`` that a user would lose along with the ``dropped`` role."""

    def follow_edges(nodes: DataFrame) -> DataFrame:
        return salted_join(
            nodes.withColumnRenamed("role", "member"), steps, ["snapshot_id", "member"]
        )

    downstream_roles = materialize(
        join_on(
            closure.withColumnRenamed("member", "dropped"),
            roles,
            _DROPPED_ROLE_KEY,
            "semi",
        )
    )
    internal_edges = follow_edges(
        downstream_roles.unionByName(roles.selectExpr("*", "dropped AS role"))
    )
    internal_edges = materialize(internal_edges.where("role <> dropped"))
    direct_edges = steps.selectExpr("*", "member AS user_name")
    in_degrees = aggregate(
        follow_edges(held).unionByName(direct_edges),
        [*SNAPSHOT_USER_COLUMNS, "role"],
        n_ways="count(*)",
        is_direct="bool_or(member = user_name)",
    )
    internal_in_degrees = aggregate(
        internal_edges, [*_DROPPED_ROLE_KEY, "role"], n_inner_ways="count(*)"
    )
    candidates = salted_join(
        role_members, internal_in_degrees, _DROPPED_ROLE_KEY
    ).where("role <> user_name")
    candidates = materialize(
        join_on(candidates, in_degrees, [*SNAPSHOT_USER_COLUMNS, "role"])
    )

    retained_roles = candidates.where("is_direct OR n_ways > n_inner_ways").selectExpr(
        *_SCENARIO_KEY, "role"
    )
    alternate_paths = compute_transitive_closure(
        internal_edges.where("member <> dropped"), _DROPPED_ROLE_KEY
    )
    reachable_roles = salted_join(
        retained_roles.withColumnRenamed("role", "member"),
        alternate_paths,
        [*_DROPPED_ROLE_KEY, "member"],
    )
    lost_roles = join_on(
        candidates,
        union_all([retained_roles, reachable_roles]),
        [*_SCENARIO_KEY, "role"],
        "anti",
    )
    # Memberships are keyed by name, so a user with the dropped role's name loses all of its memberships.
    same_name_memberships = join_on(
        held.selectExpr("*", "user_name AS dropped"), roles, _DROPPED_ROLE_KEY, "semi"
    )
    return union_all([lost_roles, same_name_memberships]).selectExpr(
        *_SCENARIO_KEY, "role"
    )


def _find_changed_permissions(
    users: DataFrame,
    roles: DataFrame,
    held: DataFrame,
    lost_roles: DataFrame,
    source_permissions: DataFrame,
) -> DataFrame:
    """Return each permission a user would lose or gain. ``public`` permissions are looked up, not expanded per user."""
    implicit_sources = users.selectExpr(
        *SNAPSHOT_USER_COLUMNS, "explode(array(user_name, 'public')) AS source"
    )
    sources = materialize(
        implicit_sources.union(
            held.selectExpr(*SNAPSHOT_USER_COLUMNS, "role")
        ).distinct()
    )
    dropped_sources = join_on(
        sources.selectExpr("*", "source AS dropped"), roles, _DROPPED_ROLE_KEY, "semi"
    )
    lost_sources = dropped_sources.unionByName(
        lost_roles.where("role <> 'public'").withColumnRenamed("role", "source")
    )

    def count_sources(
        user_sources: DataFrame, keys: tuple[str, ...], output_column: str
    ) -> DataFrame:
        user_permissions = salted_join(
            user_sources, source_permissions, ["snapshot_id", "source"]
        )
        return aggregate(
            user_permissions,
            [*keys, *PERMISSION_COLUMNS],
            **{output_column: "struct(count(*) AS n, count_if(denies) AS n_denies)"},
        )

    non_public_counts = count_sources(
        sources.where("source <> 'public'"), SNAPSHOT_USER_COLUMNS, "personal"
    )
    candidates = join_on(
        count_sources(lost_sources, _SCENARIO_KEY, "gone"),
        non_public_counts,
        [*SNAPSHOT_USER_COLUMNS, *PERMISSION_COLUMNS],
        "left",
    )
    compared = join_on(
        candidates,
        source_permissions.where("source = 'public'"),
        _PERMISSION_KEY,
        "left",
    ).selectExpr(
        *_SCENARIO_KEY,
        "coalesce(personal.n, 0) + int(denies IS NOT NULL) AS n_before",
        "coalesce(personal.n_denies, 0) + int(denies <=> true) AS n_denies_before",
        "n_denies_before = 0 AS was_allowed",
        "n_before > gone.n AND n_denies_before = gone.n_denies AS is_allowed",
    )
    changed = compared.where("was_allowed <> is_allowed")
    return changed.selectExpr(
        *_SCENARIO_KEY, "int(was_allowed) AS n_lost", "int(is_allowed) AS n_gained"
    )
