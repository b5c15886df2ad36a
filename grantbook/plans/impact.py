"""Impact analysis: report what a plan would change, omit or remove, for review before execution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, name_key, pack_columns, union_all
from grantbook.functions.joins import flag_matches, join_on, salted_join
from grantbook.functions.partitions import spread
from grantbook.operators.capture import filter_catalog_by_databases
from grantbook.operators.drift import ACCESS_KIND_EXPR, get_live_entitlements
from grantbook.operators.logins import resolve_login_identities
from grantbook.operators.reports import count_entitlements, get_entitlements
from grantbook.operators.snapshots import (
    get_latest_history,
    fetch_snapshots,
    with_header,
)
from grantbook.plans import statements
from grantbook.plans.apply import build_apply_batch
from grantbook.plans.batch import TaskBatch
from grantbook.plans.clone import find_clone_targets, get_online_databases
from grantbook.plans.removal import droppable_users, schema_ownership_resets
from grantbook.plans.requests import (
    USER_KEY_EXPR,
    filter_by_request_type,
    resolve_snapshot,
)
from grantbook.scratch import materialize
from grantbook.session import run_concurrently
from grantbook.sources.schemas import DATABASE, SECURABLE_COLUMNS
from grantbook.sources.tables import Catalog, History

_ITEM_COLUMNS = (
    "principal",
    "role_name",
    "state_desc",
    "permission_name",
    *SECURABLE_COLUMNS,
)


def find_pending_changes(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Find the logins, users, roles, memberships and grants that each apply request would add.

    This evaluates in bulk the existence checks that the statements would run on the server one at a time.
    Apply plans are additive, so access that exists only at the destination is not listed.
    """
    batch = build_apply_batch(history, requests)
    return find_missing_items(batch, filter_catalog_by_databases(catalog, batch.tasks))


def find_missing_items(batch: TaskBatch, live_catalog: Catalog) -> DataFrame:
    """Find the items scripted by a batch that are missing from their destinations in ``live_catalog``.

    Both sides are shuffled once, by principal and schema; the other name keys are computed after the shuffle.
    """
    item_dfs = run_concurrently(
        batch.tasks.sparkSession,
        lambda: _get_scripted_items(batch),
        lambda: _get_live_items(live_catalog),
    )
    output_columns = ["request_id", *DATABASE, "kind", *_ITEM_COLUMNS]
    tagged_dfs = (
        df.selectExpr("*", f"{is_live} AS is_live")
        for df, is_live in zip(item_dfs, [False, True])
    )
    all_items = materialize(
        union_all(tagged_dfs).selectExpr(*output_columns, "role_type", "is_live")
    )
    hashed_items = all_items.selectExpr(
        "*",
        f"hash(server_name, {name_key('principal')}, {name_key('schema_name')}) AS route",
    )
    comparison_exprs = [
        "if(kind = 'login', NULL, database_name)",
        "role_type",
        *_ITEM_COLUMNS,
    ]
    key_expr = pack_columns(["server_name", "kind", *map(name_key, comparison_exprs)])
    flagged_items = spread(hashed_items, ["route"], all_items.count()).selectExpr(
        "*", f"max(is_live) OVER (PARTITION BY route, {key_expr}) AS is_present"
    )
    return (
        flagged_items.where("NOT is_present")
        .selectExpr("route", *output_columns)
        .distinct()
        .drop("route")
    )


def _get_scripted_items(batch: TaskBatch) -> DataFrame:
    def select_items(kinds: list[statements.Statement], *columns: str) -> DataFrame:
        return statements.get_statement_source_rows(batch, *kinds).selectExpr(
            "request_id", *DATABASE, *columns
        )

    grant_kinds = [
        statements.OBJECT_GRANT,
        statements.SCHEMA_GRANT,
        statements.DATABASE_GRANT,
    ]
    role_kinds = [statements.CREATE_ROLE, statements.CREATE_APP_ROLE]
    return union_all(
        [
            select_items(
                [statements.CREATE_USER], "'user' AS kind", "new_user AS principal"
            ),
            select_items(
                role_kinds, "'role' AS kind", "original_user AS principal", "role_type"
            ),
            select_items(
                [statements.CREATE_LOGIN, statements.ADD_ROLE_MEMBER, *grant_kinds],
                f"coalesce({ACCESS_KIND_EXPR}, 'login') AS kind",
                "if(fact = 'credential', login_name, new_user) AS principal",
                "role_name",
                "state_desc",
                "permission_name",
                "if(class_desc = 'DATABASE', NULL, schema_name) AS schema_name",
                "if(class_desc = 'OBJECT_OR_COLUMN', object_name, NULL) AS object_name",
                "if(class_desc = 'OBJECT_OR_COLUMN', column_name, NULL) AS column_name",
            ),
        ]
    )


def _get_live_items(live_catalog: Catalog) -> DataFrame:
    principals = live_catalog.database_principals.selectExpr(
        *DATABASE,
        "name AS principal",
        "stack(2, 'user', NULL, 'role', type) AS (kind, role_type)",
    )
    logins = live_catalog.server_principals.selectExpr(
        "server_name", "name AS principal", "'login' AS kind"
    )
    entitlements = get_live_entitlements(live_catalog).selectExpr(
        "*", f"{ACCESS_KIND_EXPR} AS kind", "user_name AS principal"
    )
    return union_all([principals, logins, entitlements])


def find_restore_losses(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Find the users and schema ownerships that each restore request would permanently remove.

    This includes every ``user`` missing from the snapshot, such as one without a login, and every
    ``schema_owner``, since snapshots do not record owners.
    """
    restore_requests = materialize(
        resolve_snapshot(
            history.headers, filter_by_request_type(requests, "restore")
        ).where("status = 'ok'")
    )
    removed = union_all(
        df.selectExpr(
            *DATABASE, f"'{kind}' AS kind", "name", f"{name_key('name')} AS user_key"
        )
        for kind, df in {
            "user": droppable_users(catalog),
            "schema_owner": schema_ownership_resets(catalog),
        }.items()
    )
    snapshots = fetch_snapshots(history, restore_requests)
    recreated = snapshots.users.selectExpr("snapshot_id", "user_name").union(
        snapshots.roles.where("role_type = 'A'").selectExpr("snapshot_id", "role_name")
    )
    recreated = recreated.selectExpr("*", USER_KEY_EXPR, "'user' AS kind")
    # Compute losses once per snapshot, regardless of how many requests reference it.
    candidate_losses = salted_join(snapshots.headers, removed, DATABASE)
    losses = join_on(
        candidate_losses, recreated, ["snapshot_id", "kind", "user_key"], "anti"
    )
    return salted_join(
        restore_requests.selectExpr("request_id", "snapshot_id"),
        losses,
        ["snapshot_id"],
    ).selectExpr("request_id", *DATABASE, "snapshot_id", "kind", "name")


def find_clone_gaps(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Find the databases where the source user's access would not be cloned, with the ``reason``."""
    user_key_columns = ["server_name", "user_key"]
    clone_requests = filter_by_request_type(requests, "clone").selectExpr(
        "request_id", "server_name", USER_KEY_EXPR
    )
    latest_history = get_latest_history(history)
    entitlements = with_header(
        get_entitlements(latest_history), latest_history.headers
    ).selectExpr("*", USER_KEY_EXPR)
    counts = count_entitlements(
        join_on(entitlements, clone_requests, user_key_columns, "semi"),
        [*DATABASE, "user_key"],
    )
    counts = flag_matches(counts, get_online_databases(catalog), DATABASE, "is_online")
    targets = find_clone_targets(catalog, history, requests)
    return join_on(
        salted_join(clone_requests, counts, user_key_columns),
        targets,
        ["request_id", "database_name"],
        "anti",
    ).selectExpr(
        "request_id",
        *DATABASE,
        "n_roles",
        "n_grants",
        "if(is_online, 'no_role', 'not_online') AS reason",
    )


def find_offboarding_gaps(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Count the related accounts that each login removal would miss, since it matches one name on one server.

    ``n_renamed_users`` counts the login's database users that have a different name; they would be orphaned.
    ``n_other_logins`` and ``n_other_servers`` count the logins and servers linked by name or SID, which
    ``find_linked_login_groups`` lists under ``group_key``. Requests with no gaps are omitted.
    """
    user_key_columns = ["server_name", "user_key"]
    removal_requests = filter_by_request_type(requests, "remove_login").selectExpr(
        "request_id", "server_name", USER_KEY_EXPR
    )
    logins = materialize(
        resolve_login_identities(catalog).withColumnRenamed("login_key", "user_key")
    )
    group_sizes = aggregate(
        logins,
        ["group_key"],
        n_logins="count(*)",
        n_servers="count(DISTINCT server_name)",
    )
    logins_to_drop = join_on(logins, removal_requests, user_key_columns, "semi")

    users = (
        catalog.database_principals.where("sid IS NOT NULL")
        .selectExpr(*DATABASE, "name", "sid")
        .distinct()
    )
    counts_by_name = aggregate(
        users,
        ["server_name", "sid", f"{name_key('name')} AS user_key"],
        n_namesakes="count(*)",
    )
    counts_by_sid = aggregate(
        counts_by_name, ["server_name", "sid"], n_users="sum(n_namesakes)"
    )
    user_counts = join_on(
        logins_to_drop.selectExpr(*user_key_columns, "sid").distinct(),
        counts_by_sid,
        ["server_name", "sid"],
    )
    user_counts = join_on(
        user_counts, counts_by_name, [*user_key_columns, "sid"], "left"
    )
    renamed_counts = aggregate(
        user_counts,
        user_key_columns,
        n_renamed="sum(n_users - coalesce(n_namesakes, 0))",
    )
    dropped_counts = join_on(
        aggregate(
            logins_to_drop, [*user_key_columns, "group_key"], n_dropped="count(*)"
        ),
        group_sizes,
        ["group_key"],
    )
    gaps = join_on(
        removal_requests,
        join_on(dropped_counts, renamed_counts, user_key_columns, "left"),
        user_key_columns,
    ).selectExpr(
        "request_id",
        "server_name",
        "group_key",
        "coalesce(n_renamed, 0) AS n_renamed_users",
        "n_logins - n_dropped AS n_other_logins",
        "n_servers - 1 AS n_other_servers",
    )
    return gaps.where("n_renamed_users + n_other_logins > 0")
