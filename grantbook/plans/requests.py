"""Filter and resolve requests, whose database and user names are entered manually."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, is_one_of, name_key
from grantbook.functions.joins import join_on

# A requested name matches any stored name with the same normalized key.
DATABASE_KEY_EXPR = f"{name_key('database_name')} AS database_key"
USER_KEY_EXPR = f"{name_key('user_name')} AS user_key"


def filter_by_request_type(requests: DataFrame, *request_types: str) -> DataFrame:
    """Return the requests whose type exactly matches one of ``request_types``."""
    return requests.where(is_one_of("request_type", request_types))


def with_snapshot(headers: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve ``snapshot_id``, ``database_name`` and ``destination_database`` for each request.

    An explicit snapshot ID matches only if it belongs to the requested database. Requests without one use the
    database's latest snapshot. ``status`` is ``no_snapshot`` if there is no match.
    """
    keyed_headers = headers.selectExpr(
        "server_name",
        DATABASE_KEY_EXPR,
        "snapshot_id",
        "struct(capture_date, snapshot_id, database_name) AS found",
    )
    # Key the latest header by a null snapshot ID, so one join handles requests with and without an ID.
    latest_headers = aggregate(
        keyed_headers, ["server_name", "database_key"], found="max(found)"
    )
    candidates = keyed_headers.unionByName(latest_headers, allowMissingColumns=True)
    join_keys = ["server_name", "database_key", "snapshot_id"]
    return join_on(
        requests.selectExpr("*", DATABASE_KEY_EXPR), candidates, join_keys, "left"
    ).selectExpr(
        "* EXCEPT (database_key, found, snapshot_id, database_name, destination_database)",
        "found.snapshot_id",
        "coalesce(found.database_name, database_name) AS database_name",
        """coalesce(if(request_type = 'apply', destination_database, NULL), found.database_name, database_name)
           AS destination_database""",
        "if(found IS NULL, 'no_snapshot', 'ok') AS status",
    )


def resolve_snapshot(headers: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve the snapshot and destination database for each apply or restore request."""
    return with_snapshot(
        headers, filter_by_request_type(requests, "apply", "restore")
    ).selectExpr(
        "request_id",
        "server_name",
        "database_name",
        "snapshot_id",
        "destination_database",
        "status",
    )
