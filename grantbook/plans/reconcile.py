"""Reconciliation plans that resolve drift between the live fleet and its latest snapshots, without a request.

There is one plan per database, or per server for server-level access. Like all plans, they are never executed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, is_one_of, name_key, union_all
from grantbook.functions.joins import flag_matches, join_on
from grantbook.functions.numbering import number_rows
from grantbook.functions.tsql import render_optional, render
from grantbook.operators import capture
from grantbook.operators.drift import get_live_entitlements, get_latest_online_history
from grantbook.operators.logins import find_orphaned_users
from grantbook.operators.reports import get_entitlements
from grantbook.operators.snapshots import (
    current_snapshots,
    drop_failed_captures,
    with_header,
    filter_history_by_headers,
)
from grantbook.plans.requests import USER_KEY_EXPR
from grantbook.plans.statements import USE_DATABASE_TEMPLATE
from grantbook.sources.schemas import (
    DATABASE,
    PERMISSION_COLUMNS,
    SERVER_SNAPSHOT,
    SNAPSHOT_USER_COLUMNS,
)
from grantbook.sources.tables import Catalog, History

_DROP_MEMBER = "ALTER ROLE [{role_name}] DROP MEMBER [{user_name}];"
_REVOKE = (
    "REVOKE {only_option}{permission_name}{securable} FROM [{user_name}]{cascade};"
)
_REAPPLY_PERMISSION = "{verb} {permission_name}{securable} TO [{user_name}]{option};"
_ADD_SERVER_MEMBER = "ALTER SERVER ROLE [{permission_name}] ADD MEMBER [{login_name}];"
_SERVER_GRANT = "USE [master]; {command} TO [{login_name}]{option};"
_REMAP_USER = (
    "USE [{database_name}]; ALTER USER [{user_name}] WITH LOGIN = [{login_name}];"
)

_GRANT_OPTION_PREFIX = "GRANT_WITH_GRANT_OPTION "
# At the server level, these apply to an endpoint, login or role, never to the server itself.
_PERMISSIONS_REQUIRING_SECURABLE = (
    "CONNECT",
    "IMPERSONATE",
    "ALTER",
    "CONTROL",
    "TAKE OWNERSHIP",
    "VIEW DEFINITION",
)
# Permission states in ascending precedence, used to resolve conflicts between grantors.
_STATE_PRECEDENCE = "RGWD"
_ACCESS_COLUMNS = ("user_name", "role_name", *PERMISSION_COLUMNS)
_ACCESS_KEY_COLUMNS = tuple(f"{column}_key" for column in _ACCESS_COLUMNS)


def revoke_surplus_plan(catalog: Catalog, history: History) -> DataFrame:
    """Build a plan to revoke the memberships and grants added since each database's last usable snapshot.

    When followed by an apply plan, this is equivalent to a restore of roles and grants, without dropping
    users or interrupting unchanged access:

    - Names are compared using the server's rules, and users are also matched by SID, so a renamed user is not
      treated as new. A schema, object or role whose name changed in more than case is treated as new.
    - If only the grant option was added, only the grant option is revoked.
    - For any other state change, the recorded state is reapplied, so a recorded DENY is never removed.
    - A failed, empty capture is never interpreted as "revoke everything".
    """
    latest_history = get_latest_online_history(catalog, drop_failed_captures(history))
    live = aggregate(
        _with_keys_and_strength(
            join_on(get_live_entitlements(catalog), latest_history.headers, DATABASE)
        ),
        ["snapshot_id", *DATABASE, *_ACCESS_COLUMNS, *_ACCESS_KEY_COLUMNS],
        state=f"substr('{_STATE_PRECEDENCE}', max(strength), 1)",
        is_grantable="count_if(state = 'W') > 0",
    )
    recorded = aggregate(
        _with_keys_and_strength(_include_renamed_users(catalog, latest_history)),
        ["snapshot_id", *_ACCESS_KEY_COLUMNS],
        recorded=f"substr('{_STATE_PRECEDENCE}', max(strength), 1)",
    )
    compared = join_on(
        live, recorded, ["snapshot_id", *_ACCESS_KEY_COLUMNS], "left"
    ).fillna("R", ["recorded"])
    lines = compared.selectExpr(
        *DATABASE,
        "user_name",
        f"explode(array_compact({_correction_statements_expr()})) AS statement",
    )
    lines = lines.selectExpr(
        *DATABASE, "user_name", f"{render(USE_DATABASE_TEMPLATE)} AS statement"
    ).distinct()
    return number_rows(lines, DATABASE, ["statement"], "seq").selectExpr(
        *DATABASE, "seq", "user_name", "statement"
    )


def restore_server_plan(catalog: Catalog, history: History) -> DataFrame:
    """Build a plan to restore the server roles and grants removed since each live server's last usable snapshot.

    Server snapshots store no credentials, so a missing login produces a ``no_login`` line. They also omit the
    endpoint or login a permission applied to, so such permissions produce an ``unknown_securable`` line.
    """
    headers = history.headers.where(f"database_name = '{SERVER_SNAPSHOT}'")
    headers = join_on(headers, history.server_permissions, ["snapshot_id"], "semi")
    latest_history = filter_history_by_headers(
        history,
        join_on(
            current_snapshots(headers),
            catalog.server_principals,
            ["server_name"],
            "semi",
        ),
    )
    join_keys = ["server_name", "permission_type_desc", "permission_name", "login_name"]
    recorded = with_header(
        latest_history.server_permissions, latest_history.headers
    ).selectExpr(*join_keys)
    missing = join_on(
        recorded, capture.server_facts(catalog), join_keys, "anti"
    ).distinct()
    logins = catalog.server_principals.selectExpr(
        "server_name", f"{name_key('name')} AS login_key"
    )
    missing = missing.selectExpr("*", f"{name_key('login_name')} AS login_key")

    is_grant = "permission_type_desc = 'SERVER_PERMISSION'"
    needs_securable = is_one_of(
        "substr(permission_name, instr(permission_name, ' ') + 1)",
        _PERMISSIONS_REQUIRING_SECURABLE,
    )
    grant_expr = render(
        _SERVER_GRANT,
        command=f"regexp_replace(permission_name, '^{_GRANT_OPTION_PREFIX}', 'GRANT ')",
        option=f"if(startswith(permission_name, '{_GRANT_OPTION_PREFIX}'), ' WITH GRANT OPTION', '')",
    )
    lines = flag_matches(
        missing, logins, ["server_name", "login_key"], "has_login"
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT has_login THEN 'no_login' WHEN {is_grant} AND {needs_securable} THEN 'unknown_securable'
                 ELSE 'ok' END AS status""",
    )
    sort_columns = ["login_name", "permission_type_desc", "permission_name"]
    return number_rows(lines, ["server_name"], sort_columns, "seq").selectExpr(
        "server_name",
        "seq",
        "login_name",
        "permission_name",
        f"if(status = 'ok', if({is_grant}, {grant_expr}, {render(_ADD_SERVER_MEMBER)}), NULL) AS statement",
        "status",
    )


def repair_orphans_plan(catalog: Catalog) -> DataFrame:
    """Build a plan to remap each orphaned user to the SQL login of the same name.

    Skipped users have a ``status`` of ``no_sid`` (the user never had a login), ``no_login`` (no login has that
    name) or ``login_has_user`` (the login is, or is about to be, mapped to another user in that database).
    """
    logins = aggregate(
        catalog.logins.where("type = 'S'"),
        ["server_name", f"{name_key('name')} AS user_key"],
        login="min(struct(name AS login_name, principal_id, sid))",
    ).selectExpr("server_name", "user_key", "login.login_name", "login.sid")
    principals_with_sid = catalog.database_principals.where(
        "sid IS NOT NULL"
    ).withColumnRenamed("name", "user_name")
    orphans = flag_matches(
        find_orphaned_users(catalog),
        principals_with_sid,
        [*DATABASE, "user_name"],
        "has_sid",
    )
    orphans = join_on(
        orphans.selectExpr("*", USER_KEY_EXPR),
        logins,
        ["server_name", "user_key"],
        "left",
    )
    first_user_per_key = "min(if(has_sid, user_name, NULL)) OVER (PARTITION BY server_name, database_name, user_key)"
    lines = flag_matches(
        orphans, principals_with_sid, [*DATABASE, "sid"], "is_taken"
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT has_sid THEN 'no_sid' WHEN login_name IS NULL THEN 'no_login'
                 WHEN is_taken OR user_name <> {first_user_per_key} THEN 'login_has_user' ELSE 'ok' END AS status""",
    )
    return number_rows(lines, DATABASE, ["user_name"], "seq").selectExpr(
        *DATABASE,
        "seq",
        "user_name",
        f"if(status = 'ok', {render(_REMAP_USER)}, NULL) AS statement",
        "status",
    )


def _with_keys_and_strength(entitlements: DataFrame) -> DataFrame:
    """Add normalized name keys and the state's precedence as ``strength``. Memberships count as grants."""
    key_exprs = (
        f"{name_key(column)} AS {key}"
        for column, key in zip(_ACCESS_COLUMNS, _ACCESS_KEY_COLUMNS)
    )
    return entitlements.selectExpr(
        "*",
        *key_exprs,
        f"instr('{_STATE_PRECEDENCE}', coalesce(state, 'G')) AS strength",
    ).where("strength > 0")


def _include_renamed_users(catalog: Catalog, latest_history: History) -> DataFrame:
    """Return the snapshot entitlements, plus copies under each renamed user's current name, matched by SID."""
    live = catalog.database_principals.where("sid IS NOT NULL").selectExpr(
        *DATABASE, "sid", "name"
    )
    users = with_header(
        latest_history.users.selectExpr(*SNAPSHOT_USER_COLUMNS, "sid"),
        latest_history.headers,
    )
    renamed = (
        join_on(users, live, [*DATABASE, "sid"])
        .where("name <> user_name")
        .selectExpr(*SNAPSHOT_USER_COLUMNS, "name")
        .distinct()
    )
    remapped = (
        join_on(get_entitlements(latest_history), renamed, SNAPSHOT_USER_COLUMNS)
        .drop("user_name")
        .withColumnRenamed("name", "user_name")
    )
    return union_all([get_entitlements(latest_history), remapped])


def _correction_statements_expr() -> str:
    """Build an array expression of order-independent statements (or nulls) that revert ``state`` to ``recorded``."""
    securable = f"""CASE class_desc
        WHEN 'OBJECT_OR_COLUMN' THEN {render(" ON [{schema_name}].[{object_name}]")} || {render_optional(" ([{column_name}])")}
        WHEN 'SCHEMA' THEN {render(" ON SCHEMA :: [{schema_name}]")}
        ELSE '' END"""
    cascade = "if(is_grantable, ' CASCADE', '')"
    only_option = "if(recorded = 'G', 'GRANT OPTION FOR ', '')"
    revoke_expr = render(
        _REVOKE, only_option=only_option, securable=securable, cascade=cascade
    )
    reapply_expr = render(
        _REAPPLY_PERMISSION,
        verb="if(recorded = 'D', 'DENY', 'GRANT')",
        securable=securable,
        option=f"CASE recorded WHEN 'W' THEN ' WITH GRANT OPTION' WHEN 'D' THEN {cascade} ELSE '' END",
    )
    return f"""array(
        CASE WHEN recorded = 'R' AND role_name IS NOT NULL THEN {render(_DROP_MEMBER)}
             WHEN (recorded = 'R' AND state <> 'R') OR (recorded = 'G' AND is_grantable) THEN {revoke_expr} END,
        CASE WHEN recorded NOT IN ('R', state) AND NOT (recorded = 'G' AND state = 'W') THEN {reapply_expr} END)"""
