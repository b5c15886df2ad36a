"""Audit requests against the history: access at request time, incomplete removals and reprovisioned users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import (
    aggregate,
    name_key,
    pack_columns,
    week_bucket,
)
from grantbook.functions.joins import flag_matches, join_on, lookup_join, salted_join
from grantbook.operators.reports import get_entitlements
from grantbook.operators.snapshots import (
    get_latest_history,
    build_timeline,
    with_header,
)
from grantbook.plans.apply import build_apply_tasks
from grantbook.plans.batch import TaskBatch
from grantbook.plans.removal import validate_login_removals
from grantbook.plans.requests import (
    DATABASE_KEY_EXPR,
    USER_KEY_EXPR,
    filter_by_request_type,
)
from grantbook.plans.restore import build_restore_tasks
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, PERMISSION_ENTRY_COLUMNS, HEADER_COLUMNS
from grantbook.sources.tables import Catalog, History

_PERSON_KEY = ("server_name", "user_key")
_HOLDER_KEY = ("snapshot_id", "user_key")
_USER_OR_LOGIN_KEY_EXPR = (
    f"explode(array({name_key('user_name')}, {name_key('login_name')})) AS user_key"
)


def get_access_at_request_time(history: History, requests: DataFrame) -> DataFrame:
    """Count the roles and grants that the user in each clone or removal request had at request time.

    This is an as-of join. A snapshot is valid until the next one is captured, and that interval is exploded
    into weekly buckets, so a request joins only to the snapshots valid in its week, not the whole history.
    The relevant snapshots for a user are selected by name alone, and only their roles and grants are counted.
    """
    requested_users = _get_requested_users(
        filter_by_request_type(requests, "clone", "remove_login")
    )
    request_ranges = aggregate(
        requested_users,
        _PERSON_KEY,
        first_at="min(requested_at)",
        last_at="max(requested_at)",
    )

    snapshots = build_timeline(history.headers)
    next_snapshots = snapshots.selectExpr(
        *DATABASE, "position - 1 AS position", "capture_date AS replaced_at"
    )
    validity_intervals = materialize(
        join_on(snapshots, next_snapshots, [*DATABASE, "position"], "left")
    )
    entitlements = get_entitlements(history).selectExpr(
        "snapshot_id",
        USER_KEY_EXPR,
        "role_name IS NOT NULL AS is_role",
        "class_desc IS NOT NULL AS is_grant",
        f"{pack_columns(['role_name', *PERMISSION_ENTRY_COLUMNS])} AS item",
    )
    user_intervals = join_on(
        with_header(
            entitlements.selectExpr(*_HOLDER_KEY).distinct(), validity_intervals
        ),
        request_ranges,
        _PERSON_KEY,
    ).selectExpr(
        "*",
        "greatest(capture_date, first_at) AS needed_from",
        "least(replaced_at, last_at) AS needed_until",
    )
    overlapping_intervals = materialize(
        user_intervals.where("needed_from <= needed_until")
    )
    distinct_entitlements = lookup_join(
        entitlements,
        overlapping_intervals.selectExpr(*_HOLDER_KEY),
        _HOLDER_KEY,
        "semi",
    ).distinct()
    entitlement_counts = aggregate(
        distinct_entitlements,
        _HOLDER_KEY,
        n_roles="count_if(is_role)",
        n_grants="count_if(is_grant)",
    )
    interval_counts = join_on(overlapping_intervals, entitlement_counts, _HOLDER_KEY)
    weekly_counts = interval_counts.selectExpr(
        "*",
        f"explode(sequence({week_bucket('needed_from')}, {week_bucket('needed_until')})) AS week",
    )
    return (
        salted_join(
            requested_users.selectExpr("*", f"{week_bucket('requested_at')} AS week"),
            weekly_counts,
            [*_PERSON_KEY, "week"],
        )
        .where(
            "capture_date <= requested_at AND (replaced_at IS NULL OR requested_at < replaced_at)"
        )
        .selectExpr(
            "request_id",
            *DATABASE,
            "snapshot_id",
            "capture_date",
            "n_roles",
            "n_grants",
        )
    )


def find_incomplete_removals(history: History, requests: DataFrame) -> DataFrame:
    """Find accounts still in the latest snapshot after their removal was requested, matching on user or login name."""
    requested_users = _get_requested_users(
        filter_by_request_type(requests, "remove_login")
    )
    latest = get_latest_history(history)
    accounts = with_header(latest.users, latest.headers).selectExpr(
        *HEADER_COLUMNS, "user_name", "login_name", _USER_OR_LOGIN_KEY_EXPR
    )
    return (
        salted_join(
            requested_users,
            join_on(accounts, requested_users, _PERSON_KEY, "semi").distinct(),
            _PERSON_KEY,
        )
        .where("capture_date > requested_at")
        .selectExpr(
            "request_id",
            *DATABASE,
            "user_name",
            "login_name",
            "capture_date",
            "(capture_date - requested_at) div INTERVAL 1 DAY AS days_open",
        )
    )


def find_reprovisioned_users(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Find accounts that an apply or restore request would recreate despite an earlier removal request.

    A snapshot does not reflect later offboarding, so restoring it silently reinstates access. An account is
    reported if a valid removal request on the same server named its user or login, and if the plan
    ``creates_user`` or ``creates_login`` because it is missing from the current catalog.
    """
    batch = TaskBatch(
        history,
        build_apply_tasks(history, requests).union(
            build_restore_tasks(history, requests)
        ),
    )
    accounts = batch.principal_map.where("NOT is_role").withColumnRenamed(
        "new_user", "user_name"
    )
    valid_removals = validate_login_removals(catalog, requests).where("status = 'ok'")
    earliest_removals = aggregate(
        valid_removals, _PERSON_KEY, removal_at="min(requested_at)"
    )
    matched_accounts = join_on(
        accounts.selectExpr("*", _USER_OR_LOGIN_KEY_EXPR),
        earliest_removals,
        _PERSON_KEY,
    )
    candidates = join_on(
        matched_accounts,
        requests.selectExpr("request_id", "requested_at"),
        ["request_id"],
    )
    candidates = candidates.where("removal_at < requested_at").selectExpr(
        "* EXCEPT (user_key)",
        DATABASE_KEY_EXPR,
        USER_KEY_EXPR,
        f"{name_key('login_name')} AS login_key",
    )

    users = catalog.database_principals.selectExpr(
        "server_name", DATABASE_KEY_EXPR, f"{name_key('name')} AS user_key"
    )
    logins = catalog.server_principals.selectExpr(
        "server_name", f"{name_key('name')} AS login_key"
    )
    flagged = flag_matches(
        flag_matches(candidates, users, users.columns, "has_user"),
        logins,
        logins.columns,
        "has_login",
    )
    creation_flag_exprs = [
        "NOT has_user AS creates_user",
        "create_logins AND NOT has_login AS creates_login",
    ]
    return aggregate(
        flagged,
        [
            "request_id",
            *DATABASE,
            "snapshot_id",
            "user_name",
            "login_name",
            *creation_flag_exprs,
        ],
        removal_requested_at="min(removal_at)",
    ).where("creates_user OR creates_login")


def _get_requested_users(requests: DataFrame) -> DataFrame:
    return requests.where("user_name IS NOT NULL").selectExpr(
        "request_id", "requested_at", "server_name", USER_KEY_EXPR
    )
