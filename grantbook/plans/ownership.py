"""Detect removals that would fail partway through because SQL Server cannot drop a user who owns a securable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import is_blank, union_all
from grantbook.functions.joins import join_on, salted_join
from grantbook.functions.tsql import render
from grantbook.operators import capture
from grantbook.plans.removal import (
    RESET_SCHEMA_OWNER,
    droppable_users,
    validate_login_removals,
    schema_ownership_resets,
)
from grantbook.plans.requests import (
    DATABASE_KEY_EXPR,
    USER_KEY_EXPR,
    filter_by_request_type,
    with_snapshot,
)
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE
from grantbook.sources.tables import Catalog, History

_RESET_OBJECT_OWNER = "ALTER AUTHORIZATION ON OBJECT:: [{schema_name}].[{name}] TO dbo;"


def find_blocked_removals(
    catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Find each schema and object whose owner a request would drop, with a ``statement`` transferring ownership to dbo.

    This covers valid ``remove_login``, ``remove_all_users`` and ``restore`` requests. Schemas whose ownership
    the last two already reset are excluded. The statement is null for an object whose schema is missing from
    the export, since its qualified name cannot be built.
    """
    owned_securables = materialize(
        get_owned_securables(catalog).selectExpr("*", DATABASE_KEY_EXPR, USER_KEY_EXPR)
    )
    login_removals = validate_login_removals(catalog, requests).where("status = 'ok'")
    login_removals = materialize(
        login_removals.selectExpr("request_id", "server_name", "user_key")
    )

    restore_requests = with_snapshot(
        history.headers, filter_by_request_type(requests, "restore")
    ).where("status = 'ok'")
    bulk_removals = union_all(
        [filter_by_request_type(requests, "remove_all_users"), restore_requests]
    ).where(f"NOT {is_blank('database_name')}")
    bulk_removals = materialize(
        bulk_removals.selectExpr("request_id", "server_name", DATABASE_KEY_EXPR)
    )
    users_to_drop = droppable_users(catalog).withColumnRenamed("name", "user_name")
    reset_schemas = schema_ownership_resets(catalog).selectExpr("*", "'SCHEMA' AS kind")
    blocking_securables = join_on(
        owned_securables, users_to_drop, [*DATABASE, "user_name"], "semi"
    )
    blocking_securables = join_on(
        blocking_securables, reset_schemas, [*DATABASE, "kind", "name"], "anti"
    )

    blocked_removals = [
        salted_join(login_removals, owned_securables, ["server_name", "user_key"]),
        salted_join(
            bulk_removals, blocking_securables, ["server_name", "database_key"]
        ),
    ]
    return union_all(blocked_removals).selectExpr(
        "request_id", *DATABASE, "user_name", "kind", "major_id", "name", "statement"
    )


def get_owned_securables(catalog: Catalog) -> DataFrame:
    """Return all schemas and explicitly owned objects, with the owner's ``user_name`` and an ownership reset ``statement``."""
    id_columns = [*DATABASE, "kind", "major_id", "name"]
    schemas = catalog.securables("SCHEMA").selectExpr(
        *id_columns, "principal_id", f"{render(RESET_SCHEMA_OWNER)} AS statement"
    )
    details = catalog.table("sys_object_details").where("principal_id IS NOT NULL")
    details = details.selectExpr(*DATABASE, "object_id AS major_id", "principal_id")
    objects = join_on(
        catalog.securables("OBJECT").drop("principal_id"),
        details.distinct(),
        [*DATABASE, "major_id"],
    )
    objects = join_on(
        objects, capture.schemas(catalog), [*DATABASE, "schema_id"], "left"
    )
    objects = objects.selectExpr(
        *id_columns, "principal_id", f"{render(_RESET_OBJECT_OWNER)} AS statement"
    )
    owners = catalog.database_principals.selectExpr(
        *DATABASE, "principal_id", "name AS user_name"
    ).distinct()
    return join_on(
        schemas.union(objects).distinct(), owners, [*DATABASE, "principal_id"]
    ).drop("principal_id")
