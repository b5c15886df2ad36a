"""Compare roles by their grants, within a database and across servers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, set_fingerprint
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.snapshots import get_latest_history, with_header
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, PERMISSION_ENTRY_COLUMNS
from grantbook.sources.tables import History

_ROLE_KEY = (*DATABASE, "role_name")


def find_duplicate_roles(history: History) -> DataFrame:
    """Find database roles that have the same grants as another role in their database and could be merged.

    Roles are grouped by a fingerprint of their grants, which avoids pairwise comparison. ``group_role`` is the
    role name that sorts first in each group.
    """
    latest = get_latest_history(history)
    roles = _select_roles(latest, "role_type = 'R'")
    grants = _get_role_grants(latest, roles)
    fingerprints = materialize(
        aggregate(
            grants,
            _ROLE_KEY,
            grant_set=set_fingerprint(PERMISSION_ENTRY_COLUMNS),
            n_grants="count(*)",
        )
    )
    group_key = [*DATABASE, "grant_set", "n_grants"]
    duplicate_groups = aggregate(
        fingerprints, group_key, group_role="min(role_name)", n_roles="count(*)"
    ).where("n_roles > 1")
    return join_on(fingerprints, duplicate_groups, group_key).selectExpr(
        *_ROLE_KEY, "group_role", "n_roles", "n_grants"
    )


def find_role_drift_across_servers(history: History) -> DataFrame:
    """Find grants that differ across servers between copies of a role (same database and role name).

    A grant that more than half of the copies hold is ``missing`` from the others; any other grant is
    ``extra`` where it is held. Only majority grants are joined to all copies, which at most doubles
    the row count.
    """
    cross_server_key = ["database_name", "role_name"]
    latest = get_latest_history(history)
    roles = materialize(_select_roles(latest))
    grants = materialize(_get_role_grants(latest, roles))
    drifted_grants = join_on(
        aggregate(
            grants, [*cross_server_key, *PERMISSION_ENTRY_COLUMNS], n_holding="count(*)"
        ),
        aggregate(roles, cross_server_key, n_copies="count(*)"),
        cross_server_key,
    ).where("n_holding < n_copies")
    extra = join_on(
        grants,
        drifted_grants.where("2 * n_holding <= n_copies"),
        [*cross_server_key, *PERMISSION_ENTRY_COLUMNS],
    )
    expected = salted_join(
        roles.drop("snapshot_id"),
        drifted_grants.where("2 * n_holding > n_copies"),
        cross_server_key,
    )
    missing = join_on(expected, grants, [*_ROLE_KEY, *PERMISSION_ENTRY_COLUMNS], "anti")
    return extra.unionByName(missing).selectExpr(
        *_ROLE_KEY,
        *PERMISSION_ENTRY_COLUMNS,
        "if(2 * n_holding > n_copies, 'missing', 'extra') AS drift",
        "n_holding",
        "n_copies",
    )


def _select_roles(history: History, condition: str = "true") -> DataFrame:
    roles = with_header(history.roles.where(condition), history.headers)
    return roles.selectExpr("snapshot_id", *_ROLE_KEY).distinct()


def _get_role_grants(history: History, roles: DataFrame) -> DataFrame:
    grants = history.permissions.withColumnRenamed("user_name", "role_name")
    return (
        join_on(grants, roles, ["snapshot_id", "role_name"])
        .selectExpr(*_ROLE_KEY, *PERMISSION_ENTRY_COLUMNS)
        .distinct()
    )
