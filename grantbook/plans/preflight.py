"""Preflight checks that detect which changes of an apply plan would fail, to avoid a partially applied plan.

Failures cascade in plan order: from a login to its user, and from a user to its memberships and grants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, name_key, union_all
from grantbook.functions.joins import flag_matches, join_on
from grantbook.operators import capture
from grantbook.plans import statements
from grantbook.plans.apply import build_apply_batch
from grantbook.plans.batch import TaskBatch
from grantbook.plans.impact import find_missing_items
from grantbook.plans.requests import DATABASE_KEY_EXPR
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, SECURABLE_COLUMNS
from grantbook.sources.tables import Catalog, History

_DESTINATION_KEY = ("server_name", "database_key")
_PRINCIPAL_KEY = ("request_id", "name_key")
_SECURABLE_KEYS = {
    f"{name}_key": f"{name_key(name)} AS {name}_key" for name in SECURABLE_COLUMNS
}


def run_preflight_checks(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Return the rows of ``find_pending_changes`` that would fail, each with the first applicable ``reason``.

    ``no_database``
        The destination is not among the online databases.
    ``missing_credential``, ``sid_in_use``
        A login cannot be scripted from the snapshot, or its SID belongs to another principal on the server.
    ``missing_login``, ``login_has_user``
        A user's login does not exist and would not be created, or already has a user in the destination.
    ``missing_principal``, ``missing_role``, ``missing_securable``
        A membership or grant depends on a user that cannot be created, or a missing role, schema, object or column.

    Each request is evaluated independently, ignoring the effects of other requests.
    """
    batch = build_apply_batch(history, requests)
    live_catalog = capture.filter_catalog_by_databases(catalog, batch.tasks)
    changes = find_missing_items(batch, live_catalog)
    online_databases = capture.select_databases(catalog).selectExpr(
        "server_name", DATABASE_KEY_EXPR
    )
    keyed_changes = changes.selectExpr(
        "*", DATABASE_KEY_EXPR, _name_key_expr("principal")
    )
    pending_changes = materialize(
        flag_matches(keyed_changes, online_databases, _DESTINATION_KEY, "has_database")
    )

    eligible_changes = pending_changes.where("has_database")
    checked_logins = materialize(
        _check_new_logins(batch, live_catalog, eligible_changes)
    )
    failing_users = materialize(
        _find_failing_users(batch, live_catalog, eligible_changes, checked_logins)
    )
    failures = [
        pending_changes.where("NOT has_database").selectExpr(
            "*", "'no_database' AS reason"
        ),
        join_on(
            eligible_changes.where("kind = 'login'"),
            checked_logins.where("reason IS NOT NULL"),
            _PRINCIPAL_KEY,
        ),
        join_on(eligible_changes.where("kind = 'user'"), failing_users, _PRINCIPAL_KEY),
        _find_failing_access(live_catalog, eligible_changes, failing_users),
    ]
    return union_all(failures).selectExpr(*changes.columns, "reason")


def _name_key_expr(column: str) -> str:
    return f"{name_key(column)} AS name_key"


def _check_new_logins(
    batch: TaskBatch, live_catalog: Catalog, pending_changes: DataFrame
) -> DataFrame:
    """Return each pending login with its scripted ``sids`` and its failure ``reason``, if any."""
    scripted_logins = statements.get_statement_source_rows(
        batch, statements.CREATE_LOGIN
    ).selectExpr(
        "request_id",
        "server_name",
        _name_key_expr("login_name"),
        f"{statements.CREATE_LOGIN.text} IS NULL AS is_incomplete",
        f"if({statements.COPY_SID_CONDITION}, sid, NULL) AS sid",
    )
    scripted_logins = join_on(
        scripted_logins, pending_changes.where("kind = 'login'"), _PRINCIPAL_KEY, "semi"
    )
    return aggregate(
        flag_matches(
            scripted_logins,
            live_catalog.server_principals.where("sid IS NOT NULL"),
            ["server_name", "sid"],
            "is_taken",
        ),
        _PRINCIPAL_KEY,
        sids="collect_set(sid)",
        reason="CASE WHEN any(is_incomplete) THEN 'missing_credential' WHEN any(is_taken) THEN 'sid_in_use' END",
    )


def _find_failing_users(
    batch: TaskBatch,
    live_catalog: Catalog,
    pending_changes: DataFrame,
    checked_logins: DataFrame,
) -> DataFrame:
    login_key_expr = f"{name_key('login_name')} AS login_key"
    mapped_users = batch.principal_map.where("login_name IS NOT NULL")
    mapped_users = mapped_users.selectExpr(
        "request_id",
        "server_name",
        DATABASE_KEY_EXPR,
        _name_key_expr("new_user"),
        login_key_expr,
    )
    pending_users = join_on(
        mapped_users, pending_changes.where("kind = 'user'"), _PRINCIPAL_KEY, "semi"
    )

    existing_logins = live_catalog.server_principals.selectExpr(
        "server_name",
        f"{name_key('name')} AS login_key",
        "true AS exists_now",
        "sid AS present_sid",
    )
    new_logins = checked_logins.where("reason IS NULL").selectExpr(
        "request_id",
        "name_key AS login_key",
        "true AS gets_created",
        "explode_outer(sids) AS scripted_sid",
    )
    pending_users = join_on(
        pending_users, existing_logins, ["server_name", "login_key"], "left"
    )
    pending_users = join_on(
        pending_users, new_logins, ["request_id", "login_key"], "left"
    ).selectExpr(
        "*",
        "coalesce(present_sid, scripted_sid) AS sid",
        "coalesce(exists_now, gets_created, false) AS has_login",
    )
    used_sids = live_catalog.database_principals.where("sid IS NOT NULL").selectExpr(
        "server_name", DATABASE_KEY_EXPR, "sid"
    )
    return aggregate(
        flag_matches(pending_users, used_sids, [*_DESTINATION_KEY, "sid"], "is_taken"),
        _PRINCIPAL_KEY,
        reason="CASE WHEN any(NOT has_login) THEN 'missing_login' WHEN any(is_taken) THEN 'login_has_user' END",
    ).where("reason IS NOT NULL")


def _find_failing_access(
    live_catalog: Catalog, pending_changes: DataFrame, failing_users: DataFrame
) -> DataFrame:
    objects = capture.get_objects(live_catalog)
    columns = join_on(capture.columns(live_catalog), objects, [*DATABASE, "major_id"])
    securables = union_all([capture.schemas(live_catalog), objects, columns])
    securables = securables.selectExpr(
        "server_name", DATABASE_KEY_EXPR, *_SECURABLE_KEYS.values()
    )
    existing_roles = live_catalog.database_principals.selectExpr(
        "server_name", DATABASE_KEY_EXPR, f"{name_key('name')} AS role_key"
    )
    new_roles = pending_changes.where("kind = 'role'").selectExpr(
        "request_id", "name_key AS role_key"
    )

    entitlements = pending_changes.where("kind NOT IN ('login', 'user', 'role')")
    memberships = entitlements.where("kind = 'membership'").selectExpr(
        "*", f"{name_key('role_name')} AS role_key"
    )
    memberships = flag_matches(memberships, failing_users, _PRINCIPAL_KEY, "user_fails")
    memberships = flag_matches(
        memberships, existing_roles, [*_DESTINATION_KEY, "role_key"], "has_role"
    )
    memberships = flag_matches(
        memberships, new_roles, ["request_id", "role_key"], "gets_role"
    )
    grants = flag_matches(
        entitlements.where("kind <> 'membership'"),
        failing_users,
        _PRINCIPAL_KEY,
        "user_fails",
    )
    grants = grants.selectExpr("*", *_SECURABLE_KEYS.values())
    grants = flag_matches(
        grants, securables, [*_DESTINATION_KEY, *_SECURABLE_KEYS], "has_securable"
    )
    return (
        union_all([memberships, grants])
        .selectExpr(
            "*",
            """CASE WHEN user_fails THEN 'missing_principal'
                WHEN kind = 'membership' AND NOT (has_role OR gets_role) THEN 'missing_role'
                WHEN schema_name IS NOT NULL AND NOT has_securable THEN 'missing_securable' END AS reason""",
        )
        .where("reason IS NOT NULL")
    )
