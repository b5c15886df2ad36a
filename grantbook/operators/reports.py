"""Access reports based on the latest snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, name_key, union_all
from grantbook.functions.joins import join_on
from grantbook.functions.partitions import spread
from grantbook.operators.snapshots import (
    get_latest_history,
    current_snapshots,
    with_header,
)
from grantbook.scratch import materialize
from grantbook.sources.schemas import (
    DATABASE,
    PERMISSION_ENTRY_COLUMNS,
    GRANT,
    HEADER_COLUMNS,
    SERVER_SNAPSHOT,
    SNAPSHOT_USER_COLUMNS,
)
from grantbook.sources.tables import History

# Report text expressions. Leading spaces are part of the format, and names are not escaped.
_PERMISSION_TEXT = "if(state = 'W', 'GRANT', state_desc) || ' ' || permission_name"
_GRANTEE_TEXT = (
    "' TO [' || user_name || ']' || if(state = 'W', ' (WITH GRANT OPTION)', '')"
)
_GRANT_TYPE = """CASE class_desc WHEN 'OBJECT_OR_COLUMN' THEN 'Object Permission'
                                 WHEN 'SCHEMA' THEN 'Schema Permission'
                                 WHEN 'DATABASE' THEN 'Database Permission' END"""
_GRANT_TEXT = f"""CASE class_desc
    WHEN 'OBJECT_OR_COLUMN' THEN {_PERMISSION_TEXT} || ' ON [' || schema_name || '].[' || object_name || ']' || {_GRANTEE_TEXT}
    WHEN 'SCHEMA' THEN {_PERMISSION_TEXT} || ' ON [' || schema_name || ']' || {_GRANTEE_TEXT}
    WHEN 'DATABASE' THEN state_desc || ' ' || permission_name END"""
_USER_TYPE = "'User-Login Mapping'"
_USER_TEXT = "' FROM LOGIN ' || login_name"
_ROLE_TYPE = "if(role_type = 'R', 'Database Role', ' Application Role')"
_MEMBERSHIP_TYPE = "'Role Memberships'"


def current_permissions(history: History) -> DataFrame:
    """Return one readable row per login mapping, role, membership and grant in each database's latest snapshot.

    Column grants are merged into their object's row. SIDs and password hashes are never read.
    """

    def to_report_rows(
        df: DataFrame, principal_column: str, perm_type_expr: str, perm_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            "snapshot_id",
            f"{principal_column} AS user_name",
            f"{perm_type_expr} AS perm_type",
            f"{perm_expr} AS perm",
        )

    latest = get_latest_history(history)
    report = union_all(
        [
            to_report_rows(latest.users, "user_name", _USER_TYPE, _USER_TEXT),
            to_report_rows(latest.roles, "role_name", _ROLE_TYPE, "NULL"),
            to_report_rows(
                latest.memberships, "user_name", _MEMBERSHIP_TYPE, "role_name"
            ),
            to_report_rows(
                latest.permissions, "user_name", _GRANT_TYPE, _GRANT_TEXT
            ).where("perm_type IS NOT NULL"),
        ]
    )
    return with_header(report.distinct(), latest.headers).selectExpr(
        "snapshot_id", "capture_date", *DATABASE, "user_name", "perm_type", "perm"
    )


def get_distinct_grants(history: History) -> DataFrame:
    """Return each snapshot's distinct grants with its header columns."""
    return _deduplicate_grants(
        with_header(history.permissions, history.headers).selectExpr(
            *HEADER_COLUMNS, *GRANT
        ),
        history,
    )


def _deduplicate_grants(grants: DataFrame, history: History) -> DataFrame:
    """Deduplicate grants, repartitioning first because the latest snapshots span few files and have few duplicates."""
    return spread(
        grants, [*SNAPSHOT_USER_COLUMNS, "schema_name"], history.permissions.count()
    ).distinct()


def get_current_server_permissions(history: History) -> DataFrame:
    """Return the server roles and grants in each server's latest snapshot, and when each was first seen."""
    headers = history.headers.where(f"database_name = '{SERVER_SNAPSHOT}'")
    latest_headers = current_snapshots(headers).selectExpr(
        "server_name", "snapshot_id AS newest_id", "capture_date AS newest_date"
    )
    permission_history = with_header(
        history.server_permissions,
        materialize(join_on(headers, latest_headers, ["server_name"])),
    )
    permission_key = ["login_name", "permission_type_desc", "permission_name"]
    permission_summary = aggregate(
        permission_history,
        ["newest_id", "server_name", "newest_date", *permission_key],
        first_seen="min(capture_date)",
        is_held="bool_or(snapshot_id = newest_id)",
    )
    return permission_summary.where("is_held").selectExpr(
        "newest_id AS snapshot_id",
        "server_name",
        "newest_date AS capture_date",
        *permission_key,
        "first_seen",
    )


def access_rollup(history: History) -> DataFrame:
    """Count current grants, denies, grantable grants and grantees per database, per server and fleet-wide."""
    latest = get_latest_history(history)
    per_grantee = aggregate(
        _deduplicate_grants(
            latest.permissions.selectExpr("snapshot_id", *GRANT), latest
        ),
        SNAPSHOT_USER_COLUMNS,
        n_grants="count(*)",
        n_denies="count_if(state = 'D')",
        n_grantable="count_if(state = 'W')",
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_grants", "n_denies", "n_grantable")
    }
    counts_with_header = with_header(per_grantee, latest.headers)
    per_level = counts_with_header.groupingSets(
        [[*DATABASE, "user_name"], ["server_name", "user_name"], ["user_name"]],
        *DATABASE,
        "user_name",
    ).agg(*(F.expr(f"{sum_expr} AS {name}") for name, sum_expr in sum_exprs.items()))
    # An all-null row keeps the fleet total in the result when there are no grants at all.
    fleet_placeholder = history.headers.sparkSession.sql(
        "SELECT CAST(NULL AS string) AS server_name"
    )
    return aggregate(
        union_all([per_level, fleet_placeholder]),
        DATABASE,
        **sum_exprs,
        n_grantees="count(user_name)",
    ).selectExpr(
        """CASE WHEN server_name IS NULL THEN 'fleet' WHEN database_name IS NULL THEN 'server'
                ELSE 'database' END AS level""",
        "*",
    )


def get_entitlements(history: History) -> DataFrame:
    """Union each principal's direct role memberships (``role_name``) and grants. May contain duplicates."""
    return union_all(
        [
            history.memberships,
            history.permissions.selectExpr(
                *SNAPSHOT_USER_COLUMNS, *PERMISSION_ENTRY_COLUMNS
            ),
        ]
    )


def count_entitlements(entitlements: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Count distinct roles (``n_roles``) and grants (``n_grants``) from :func:`get_entitlements` per ``group_key``."""
    distinct_entitlements = entitlements.selectExpr(
        *group_key, "role_name", *PERMISSION_ENTRY_COLUMNS
    ).distinct()
    return aggregate(
        distinct_entitlements,
        group_key,
        n_roles="count(role_name)",
        n_grants="count(class_desc)",
    )


def build_login_access_review(history: History) -> DataFrame:
    """Count servers, databases, disabled accounts, roles and grants per normalized login name."""
    latest = get_latest_history(history)
    users = with_header(latest.users, latest.headers).selectExpr(
        "*", f"{name_key('login_name')} AS login_key"
    )
    accounts = aggregate(
        users,
        ["login_key", "server_name", *SNAPSHOT_USER_COLUMNS],
        is_disabled="bool_or(is_disabled)",
    )
    return aggregate(
        join_on(
            accounts,
            count_entitlements(get_entitlements(latest), SNAPSHOT_USER_COLUMNS),
            SNAPSHOT_USER_COLUMNS,
            "left",
        ),
        ["login_key"],
        n_servers="count(DISTINCT server_name)",
        n_databases="count(DISTINCT snapshot_id)",
        n_disabled="count_if(is_disabled)",
        n_roles="coalesce(sum(n_roles), 0)",
        n_grants="coalesce(sum(n_grants), 0)",
    )
