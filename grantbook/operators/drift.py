"""Detect drift between the live catalog and the latest snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import union_all
from grantbook.functions.joins import flag_matches, join_on
from grantbook.operators import capture
from grantbook.operators.reports import get_distinct_grants, get_entitlements
from grantbook.operators.snapshots import (
    current_snapshots,
    with_header,
    filter_history_by_headers,
)
from grantbook.sources.schemas import (
    DATABASE,
    GRANT,
    SECURABLE_COLUMNS,
    SNAPSHOT_USER_COLUMNS,
)
from grantbook.sources.tables import Catalog, History

# Report label for each row in the union of memberships and grants.
ACCESS_KIND_EXPR = """CASE WHEN role_name IS NOT NULL THEN 'membership'
                      WHEN class_desc = 'OBJECT_OR_COLUMN' THEN 'object'
                      WHEN class_desc = 'SCHEMA' THEN 'schema'
                      WHEN class_desc = 'DATABASE' THEN 'database' END"""


def get_live_entitlements(catalog: Catalog) -> DataFrame:
    """Return the union of live memberships and grants, with IDs resolved to names."""
    return union_all([capture.role_memberships(catalog), capture.permissions(catalog)])


def find_surplus_access(catalog: Catalog, history: History) -> DataFrame:
    """Return live memberships and grants missing from the latest snapshot. A restore would not remove them."""
    latest = get_latest_online_history(catalog, history)
    access_exprs = [
        *DATABASE,
        f"{ACCESS_KIND_EXPR} AS kind",
        "user_name",
        "role_name",
        "state",
        "permission_name",
    ]
    live_access = join_on(
        get_live_entitlements(catalog), latest.headers, DATABASE
    ).selectExpr(*access_exprs, *SECURABLE_COLUMNS)
    snapshot_access = with_header(get_entitlements(latest), latest.headers).selectExpr(
        *access_exprs, *SECURABLE_COLUMNS
    )
    return join_on(live_access, snapshot_access, live_access.columns, "anti").distinct()


def find_unrestorable_grants(catalog: Catalog, history: History) -> DataFrame:
    """Return grants in the latest snapshots that cannot be restored, with the ``reason``.

    Either no restore plan creates the grantee (``unmapped_grantee``), or the schema, object or column is missing.
    """
    latest = get_latest_online_history(catalog, history)
    restorable_principals = latest.users.selectExpr(*SNAPSHOT_USER_COLUMNS).union(
        latest.roles.selectExpr("snapshot_id", "role_name")
    )
    objects = capture.get_objects(catalog)
    columns = join_on(capture.columns(catalog), objects, [*DATABASE, "major_id"])

    grants = flag_matches(
        get_distinct_grants(latest),
        restorable_principals,
        SNAPSHOT_USER_COLUMNS,
        "is_mapped",
    )
    grants = flag_matches(
        grants, capture.schemas(catalog), [*DATABASE, "schema_name"], "has_schema"
    )
    grants = flag_matches(
        grants, objects, [*DATABASE, "schema_name", "object_name"], "has_object"
    )
    grants = flag_matches(
        grants, columns, [*DATABASE, *SECURABLE_COLUMNS], "has_column"
    )
    return grants.selectExpr(
        *DATABASE,
        *GRANT,
        """CASE WHEN NOT is_mapped THEN 'unmapped_grantee'
                WHEN schema_name IS NOT NULL AND NOT has_schema THEN 'missing_schema'
                WHEN object_name IS NOT NULL AND NOT has_object THEN 'missing_object'
                WHEN column_name IS NOT NULL AND NOT has_column THEN 'missing_column' END AS reason""",
    ).where("reason IS NOT NULL")


def get_latest_online_history(catalog: Catalog, history: History) -> History:
    """Filter the history to the latest snapshot of each database that is currently online."""
    online_databases = capture.select_databases(catalog).drop("is_system")
    return filter_history_by_headers(
        history, join_on(current_snapshots(history.headers), online_databases, DATABASE)
    )
