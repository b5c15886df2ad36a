"""Change control: attribute each recorded access change to the requests that explain it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, name_key, union_all, week_bucket
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.changes import count_changes
from grantbook.plans.apply import build_apply_batch
from grantbook.plans.requests import filter_by_request_type
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE
from grantbook.sources.tables import History

# The scope of changes that a request can explain. A null key is a wildcard for any database or any user.
_SCOPE_KEYS = ("server_name", "change", "database_key", "user_key")
_PERIOD_KEYS = (*_SCOPE_KEYS, "previous_date", "capture_date")


def trace_changes_to_requests(history: History, requests: DataFrame) -> DataFrame:
    """Match each user's access changes between two snapshots to that period's requests, counted in ``n_requests``.

    ``request_id`` is the latest match, or null for an unrequested change. A restore matches any change in its
    database, and ``remove_all_users`` any removal there. A login removal matches its user's removals, a clone
    its new user's additions, and an apply request the additions for its scripted principals at its destination.

    Requests are joined to periods by week bucket, once for all the changes that share a period.
    """
    database_key = name_key("database_name")
    user_key = name_key("user_name")
    changes = materialize(count_changes(history)).selectExpr(
        "*",
        f"stack(3, {database_key}, NULL, NULL, {user_key}, {database_key}, {user_key}) AS (database_key, user_key)",
    )
    request_scopes = materialize(_expand_request_scopes(history, requests))
    periods = (
        join_on(changes, request_scopes, _SCOPE_KEYS, "semi")
        .selectExpr(*_PERIOD_KEYS)
        .distinct()
    )
    weeks_expr = f"explode(sequence({week_bucket('previous_date')}, {week_bucket('capture_date')})) AS week"
    candidates = salted_join(
        request_scopes, periods.selectExpr("*", weeks_expr), [*_SCOPE_KEYS, "week"]
    )
    requests_per_period = aggregate(
        candidates.where(
            "previous_date < requested_at AND requested_at <= capture_date"
        ),
        _PERIOD_KEYS,
        n="count(*)",
        latest="max(struct(requested_at, request_id))",
    )
    return aggregate(
        join_on(changes, requests_per_period, _PERIOD_KEYS, "left"),
        [
            *DATABASE,
            "snapshot_id",
            "capture_date",
            "user_name",
            "change",
            "n_grants",
            "n_roles",
        ],
        n_requests="coalesce(sum(n), 0)",
        request_id="max(latest).request_id",
    )


def _expand_request_scopes(history: History, requests: DataFrame) -> DataFrame:
    """Return one row per request and scope, skipping requests where a required name is null."""

    def build_scopes(df: DataFrame, change_type: str, **key_columns: str) -> DataFrame:
        key_exprs = (
            f"{name_key(column)} AS {key}" for key, column in key_columns.items()
        )
        valid_df = df.dropna(subset=list(key_columns.values()))
        return valid_df.selectExpr(
            "request_id",
            "requested_at",
            "server_name",
            f"'{change_type}' AS change",
            *key_exprs,
        )

    request_times = requests.selectExpr("request_id", "requested_at")
    scripted_principals = join_on(
        build_apply_batch(history, requests).principal_map,
        request_times,
        ["request_id"],
    )
    scope_dfs = [
        build_scopes(
            filter_by_request_type(requests, "restore"),
            "added",
            database_key="database_name",
        ),
        build_scopes(
            filter_by_request_type(requests, "restore", "remove_all_users"),
            "removed",
            database_key="database_name",
        ),
        build_scopes(
            filter_by_request_type(requests, "remove_login"),
            "removed",
            user_key="user_name",
        ),
        build_scopes(
            filter_by_request_type(requests, "clone"), "added", user_key="new_user"
        ),
        build_scopes(
            scripted_principals,
            "added",
            database_key="database_name",
            user_key="new_user",
        ).distinct(),
    ]
    return union_all(scope_dfs).selectExpr(
        "*", f"{week_bucket('requested_at')} AS week"
    )
