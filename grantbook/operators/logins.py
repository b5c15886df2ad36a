"""Audit live logins and users across the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, name_key
from grantbook.functions.graphs import connected_components
from grantbook.functions.joins import join_on
from grantbook.sources.schemas import DATABASE, FIRST_ORDINARY_PRINCIPAL
from grantbook.sources.tables import Catalog

_LOGIN_COLUMNS = ("server_name", "principal_id", "login_name")


def find_orphaned_users(catalog: Catalog) -> DataFrame:
    """Return SQL users whose SID matches no login on their server, typically after a database migration."""
    users = catalog.database_principals.where(
        f"type = 'S' AND principal_id >= {FIRST_ORDINARY_PRINCIPAL}"
    )
    server_principals = catalog.server_principals.where("sid IS NOT NULL")
    orphans = join_on(users, server_principals, ["server_name", "sid"], "anti")
    return orphans.selectExpr(*DATABASE, "name AS user_name").distinct()


def find_login_sid_mismatches(catalog: Catalog) -> DataFrame:
    """Return SQL logins whose SID differs from the most common SID for that login name across servers."""
    logins = _select_login_keys(catalog.logins.where("type = 'S' AND sid IS NOT NULL"))
    most_common_sids = aggregate(
        aggregate(logins, ["login_key", "sid"], n="count(*)"),
        ["login_key"],
        usual_sid="min_by(sid, struct(-n, sid))",
        n_logins="sum(n)",
    )
    return (
        join_on(logins, most_common_sids, ["login_key"])
        .where("sid <> usual_sid")
        .selectExpr(
            *_LOGIN_COLUMNS,
            "hex(sid) AS sid_hex",
            "hex(usual_sid) AS usual_sid_hex",
            "n_logins",
        )
    )


def resolve_login_identities(catalog: Catalog) -> DataFrame:
    """Assign the same ``group_key`` to all logins transitively connected by a shared name or SID.

    The graph has one node per name rather than per login, and each SID links its names only to the smallest
    one. An account that exists on every server is thus a single node, and no group needs all-pairs edges.
    """
    logins = _select_login_keys(catalog.logins)
    sid_names = (
        logins.where("sid IS NOT NULL").selectExpr("sid", "login_key AS a").distinct()
    )
    shared_sids = aggregate(sid_names, ["sid"], b="min(a)", n_names="count(*)").where(
        "n_names > 1"
    )
    components = connected_components(
        join_on(sid_names, shared_sids, ["sid"])
    ).withColumnRenamed("node", "login_key")
    return join_on(logins, components, ["login_key"], "left").selectExpr(
        "* EXCEPT (root)", "coalesce(root, login_key) AS group_key"
    )


def find_linked_login_groups(catalog: Catalog) -> DataFrame:
    """Add group sizes to :func:`resolve_login_identities` to help find renamed logins during offboarding."""
    logins = resolve_login_identities(catalog)
    group_sizes = aggregate(
        logins,
        ["group_key"],
        n_logins="count(*)",
        n_servers="count(DISTINCT server_name)",
    )
    return join_on(logins, group_sizes, ["group_key"]).selectExpr(
        *_LOGIN_COLUMNS, "group_key", "n_logins", "n_servers"
    )


def _select_login_keys(logins: DataFrame) -> DataFrame:
    return logins.selectExpr(
        "server_name",
        "principal_id",
        "name AS login_name",
        f"{name_key('name')} AS login_key",
        "sid",
    ).distinct()
