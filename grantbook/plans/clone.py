"""Clone an existing user's access to a new user across the databases of a server."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, is_blank, union_all
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.snapshots import (
    LATEST_SNAPSHOT_ID_EXPR,
    filter_history_by_headers,
)
from grantbook.plans.apply import finalize_plan, readable_lines
from grantbook.plans.batch import TaskBatch
from grantbook.plans.lines import build_rejection_lines
from grantbook.plans.mappings import RENAMES_TYPE
from grantbook.plans.requests import USER_KEY_EXPR, filter_by_request_type
from grantbook.sources.schemas import DATABASE, HEADER_COLUMNS
from grantbook.sources.tables import Catalog, History

_HAS_MISSING_NAME = f"({is_blank('user_name')} OR {is_blank('new_user')})"


def get_online_databases(catalog: Catalog) -> DataFrame:
    """Return the online databases, where users can be created. The result may contain duplicates."""
    return catalog.databases.where("state_desc = 'ONLINE'")


def find_clone_targets(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Find the latest snapshots of online databases where a clone request's source user has a role membership.

    Databases with only direct grants are excluded; :func:`grantbook.plans.impact.find_clone_gaps` lists them.
    """
    return _find_target_snapshots(
        catalog, history, filter_by_request_type(requests, "clone")
    ).selectExpr("request_id", *HEADER_COLUMNS)


def build_clone_tasks(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Build one task per clone request and target database, applying its latest snapshot for one renamed user."""
    valid_requests = filter_by_request_type(requests, "clone").where(
        f"NOT {_HAS_MISSING_NAME}"
    )
    targets = (
        _find_target_snapshots(catalog, history, valid_requests)
        .drop("snapshot_id")
        .distinct()
    )
    return targets.selectExpr(
        "request_id",
        "request_type",
        "server_name",
        "newest_id AS snapshot_id",
        "database_name AS source_database",
        "database_name",
        "user_key",
        "coalesce(create_logins, true) AS create_logins",
        "coalesce(copy_sid, false) AS copy_sid",
        f"CAST(array(struct(user_name, new_user, NULL, NULL, login_type)) AS {RENAMES_TYPE}) AS renames",
        "'ok' AS status",
    )


def build_clone_rejections(requests: DataFrame) -> DataFrame:
    """Build a rejection line for each clone request that is missing the source or new user name."""
    return build_rejection_lines(
        filter_by_request_type(requests, "clone").where(_HAS_MISSING_NAME),
        "'invalid_request'",
    )


def clone_plan(catalog: Catalog, history: History, requests: DataFrame) -> DataFrame:
    """Build each clone request's plan: one human-readable block per target database, ordered by database name."""
    batch = TaskBatch(history, build_clone_tasks(catalog, history, requests))
    return finalize_plan(
        batch,
        lambda task_batch: readable_lines(task_batch).union(
            build_clone_rejections(requests)
        ),
    )


def _find_target_snapshots(
    catalog: Catalog, history: History, clone_requests: DataFrame
) -> DataFrame:
    """Find target snapshots, including all ties on the latest capture time; ``newest_id`` is the tiebreak result.

    Only snapshots of the requested servers are read.
    """
    headers = join_on(history.headers, clone_requests, ["server_name"], "semi")
    online_databases = get_online_databases(catalog).selectExpr(
        *DATABASE, "true AS is_online"
    )
    latest_per_database = aggregate(
        union_all([headers, online_databases]),
        DATABASE,
        newest_id=LATEST_SNAPSHOT_ID_EXPR,
        capture_date="max(capture_date)",
        is_online="bool_or(is_online)",
    )
    latest_history = filter_history_by_headers(
        history,
        join_on(
            history.headers,
            latest_per_database.where("is_online"),
            [*DATABASE, "capture_date"],
        ),
    )
    role_members = join_on(
        latest_history.memberships, latest_history.headers, ["snapshot_id"]
    ).selectExpr(*HEADER_COLUMNS, "newest_id", USER_KEY_EXPR)
    request_columns = [
        "user_name",
        "new_user",
        "login_type",
        "create_logins",
        "copy_sid",
    ]
    keyed_requests = clone_requests.selectExpr(
        "request_id", "request_type", "server_name", USER_KEY_EXPR, *request_columns
    )
    return salted_join(
        keyed_requests, role_members.distinct(), ["server_name", "user_key"]
    )
