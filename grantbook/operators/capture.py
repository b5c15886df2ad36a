"""Resolve the ID-based catalog into the name-based fact tables stored in a snapshot.

Exports may contain duplicate rows, so every lookup table is deduplicated before it is joined. Duplicate
grants are kept because they come from different grantors. Rows with unresolved IDs are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import is_one_of, name_key, union_all
from grantbook.functions.joins import LookupTable, join_on
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, SECURABLE_COLUMNS
from grantbook.sources.tables import Catalog

# Capture filters, expressed in the catalog's type codes and names.
_IS_SYSTEM_DATABASE = "database_id <= 4"
_USER_TYPES = "('SQL_USER', 'WINDOWS_USER', 'WINDOWS_GROUP')"
_BUILT_IN_USERS = "('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')"
_ROLE_TYPES = "('DATABASE_ROLE', 'APPLICATION_ROLE')"
_BUILT_IN_LOGINS = "('sa', '##%##', 'NT AUTHORITY%', 'NT SERVICE%')"

_PERMISSION_COLUMNS = ("state", "state_desc", "permission_name")


def select_databases(catalog: Catalog, include_system: bool = True) -> DataFrame:
    """Return the online databases for a fleet-wide capture, excluding SQL Server database snapshots."""
    online = catalog.databases.where("state = 0 AND source_database_id IS NULL")
    selected = online.selectExpr(
        *DATABASE, f"{_IS_SYSTEM_DATABASE} AS is_system"
    ).distinct()
    return selected if include_system else selected.where("NOT is_system")


def filter_catalog_by_databases(catalog: Catalog, databases: DataFrame) -> Catalog:
    """Filter the catalog to the stored ``databases``, matched by normalized name, and their server-level rows."""
    # Normalized names never end in a space, so a space is a safe sentinel for server-level rows.
    key_expr = f"coalesce({name_key('database_name')}, ' ')"
    database_keys = databases.selectExpr(
        "server_name", f"explode(array({key_expr}, ' ')) AS database_key"
    )
    lookup = LookupTable(database_keys)

    def load_table(table: str) -> DataFrame:
        if table == "sys_databases":
            return catalog.table(table)
        keyed = catalog.table(table).selectExpr("*", f"{key_expr} AS database_key")
        filtered = lookup.join(keyed, database_keys.columns, "semi").drop(
            "database_key"
        )
        # Every name lookup reads this table, so materialize it to scan the fleet-wide source only once.
        return materialize(filtered) if table == "sys_principals" else filtered

    return Catalog(load_table)


def users(catalog: Catalog) -> DataFrame:
    """Return database users joined to their logins on SID. The result includes SIDs and password hashes."""
    database_users = catalog.database_principals.where(
        f"type_desc IN {_USER_TYPES} AND name NOT IN {_BUILT_IN_USERS} AND sid IS NOT NULL"
    ).selectExpr(
        *DATABASE,
        "principal_id AS user_id",
        "name AS user_name",
        "type AS user_type",
        "type_desc AS user_type_desc",
        "default_schema_name AS default_schema",
        "sid",
    )
    logins = catalog.server_principals.where("sid IS NOT NULL").selectExpr(
        "server_name",
        "principal_id AS login_id",
        "name AS login_name",
        "type AS login_type",
        "is_disabled",
        "sid",
        "password_hash",
    )
    return join_on(
        database_users.distinct(), logins.distinct(), ["server_name", "sid"]
    ).drop("user_id", "login_id")


def roles(catalog: Catalog) -> DataFrame:
    """Return user-defined roles. Fixed roles and ``public`` are excluded because every database has them."""
    return (
        catalog.database_principals.where(
            f"type_desc IN {_ROLE_TYPES} AND NOT is_fixed_role AND principal_id <> 0"
        )
        .selectExpr(
            *DATABASE,
            "principal_id",
            "name AS role_name",
            "type AS role_type",
            "type_desc AS role_type_desc",
            "default_schema_name AS default_schema",
        )
        .distinct()
        .drop("principal_id")
    )


def role_memberships(catalog: Catalog) -> DataFrame:
    """Return direct database role memberships. A member may itself be a role."""
    memberships = catalog.role_members.where("database_name IS NOT NULL").distinct()
    memberships = _resolve_principal_name(
        memberships, catalog, "role_principal_id", "role_name"
    )
    return _resolve_principal_name(
        memberships, catalog, "member_principal_id", "user_name"
    )


def schemas(catalog: Catalog) -> DataFrame:
    """Return each schema's ``schema_id`` and ``schema_name``."""
    securables = catalog.securables("SCHEMA")
    return securables.selectExpr(
        *DATABASE, "major_id AS schema_id", "name AS schema_name"
    ).distinct()


def get_objects(catalog: Catalog) -> DataFrame:
    """Return each object's ``major_id``, ``object_name`` and schema, dropping objects with no exported schema."""
    objects = catalog.securables("OBJECT").selectExpr(
        *DATABASE, "major_id", "schema_id", "name AS object_name"
    )
    return join_on(objects.distinct(), schemas(catalog), [*DATABASE, "schema_id"])


def columns(catalog: Catalog) -> DataFrame:
    """Return each column's ``minor_id`` and ``column_name`` with its parent object's ``major_id``."""
    securables = catalog.securables("COLUMN")
    return securables.selectExpr(
        *DATABASE, "major_id", "minor_id", "name AS column_name"
    ).distinct()


def get_grant_targets(catalog: Catalog) -> DataFrame:
    """Return all schema and object names, keyed by the ``class_desc`` and ``major_id`` that grants reference."""
    return union_all(
        [
            schemas(catalog).selectExpr(
                "*", "'SCHEMA' AS class_desc", "schema_id AS major_id"
            ),
            get_objects(catalog).selectExpr("*", "'OBJECT_OR_COLUMN' AS class_desc"),
        ]
    )


def get_object_permissions(catalog: Catalog) -> DataFrame:
    """Return object-level and column-level grants, denies and revokes."""
    grants = join_on(
        _get_grants(catalog, "OBJECT_OR_COLUMN"),
        get_objects(catalog),
        [*DATABASE, "major_id"],
    )
    return _resolve_column_name(grants, catalog).selectExpr(
        *DATABASE,
        *_PERMISSION_COLUMNS,
        "schema_name",
        "object_name",
        "user_name",
        "class_desc",
        "column_name",
    )


def get_schema_permissions(catalog: Catalog) -> DataFrame:
    """Return schema-level grants, denies and revokes."""
    grants = _get_grants(catalog, "SCHEMA").withColumnRenamed("major_id", "schema_id")
    return join_on(grants, schemas(catalog), [*DATABASE, "schema_id"]).selectExpr(
        *DATABASE, *_PERMISSION_COLUMNS, "schema_name", "user_name"
    )


def get_database_permissions(catalog: Catalog) -> DataFrame:
    """Return database-level grants, denies and revokes."""
    return _get_grants(catalog, "DATABASE").selectExpr(
        *DATABASE, *_PERMISSION_COLUMNS, "user_name"
    )


def permissions(catalog: Catalog) -> DataFrame:
    """Return object, schema and database permissions from a single scan, in the history table's format."""
    grants = _get_grants(catalog, "OBJECT_OR_COLUMN", "SCHEMA", "DATABASE")
    grants = join_on(
        grants,
        get_grant_targets(catalog),
        [*DATABASE, "class_desc", "major_id"],
        "left",
    )
    resolved = grants.where("class_desc = 'DATABASE' OR schema_name IS NOT NULL")
    return _resolve_column_name(resolved, catalog).selectExpr(
        *DATABASE, "class_desc", *_PERMISSION_COLUMNS, *SECURABLE_COLUMNS, "user_name"
    )


def get_server_role_members(catalog: Catalog) -> DataFrame:
    """Return direct members of server roles, excluding the built-in administrator (principal ID 1)."""
    memberships = catalog.role_members.where(
        "database_name IS NULL AND member_principal_id > 1"
    ).distinct()
    server_roles = catalog.server_principals.selectExpr(
        "server_name",
        "principal_id AS role_principal_id",
        "name AS permission_name",
        "type_desc AS permission_type_desc",
    )
    members = catalog.server_principals.selectExpr(
        "server_name", "principal_id AS member_principal_id", "name AS login_name"
    )
    memberships = join_on(
        memberships, server_roles.distinct(), ["server_name", "role_principal_id"]
    )
    return join_on(
        memberships, members.distinct(), ["server_name", "member_principal_id"]
    ).selectExpr("server_name", "permission_name", "permission_type_desc", "login_name")


def server_permissions(catalog: Catalog) -> DataFrame:
    """Return server-level grants for SQL and Windows logins, excluding built-in accounts."""
    grantees = catalog.server_principals.where(
        f"type IN ('S', 'U', 'G') AND NOT (name ILIKE ANY {_BUILT_IN_LOGINS})"
    ).selectExpr(
        "server_name", "principal_id AS grantee_principal_id", "name AS login_name"
    )
    grants = catalog.permissions.where("database_name IS NULL")
    return join_on(
        grants, grantees.distinct(), ["server_name", "grantee_principal_id"]
    ).selectExpr(
        "server_name",
        "concat(state_desc, ' ', permission_name) AS permission_name",
        "'SERVER_PERMISSION' AS permission_type_desc",
        "login_name",
    )


def server_facts(catalog: Catalog) -> DataFrame:
    """Union server role members and server grants, with a null ``database_name`` to mark them as server-level."""
    facts = get_server_role_members(catalog).union(server_permissions(catalog))
    return facts.selectExpr("*", "string(NULL) AS database_name")


def _get_grants(catalog: Catalog, *classes: str) -> DataFrame:
    grants = catalog.permissions.where(
        f"database_name IS NOT NULL AND {is_one_of('class_desc', classes)}"
    )
    return _resolve_principal_name(grants, catalog, "grantee_principal_id", "user_name")


def _resolve_column_name(grants: DataFrame, catalog: Catalog) -> DataFrame:
    column_lookup = columns(catalog).selectExpr("*", "'OBJECT_OR_COLUMN' AS class_desc")
    return join_on(
        grants, column_lookup, [*DATABASE, "class_desc", "major_id", "minor_id"], "left"
    )


def _resolve_principal_name(
    df: DataFrame, catalog: Catalog, id_column: str, name_column: str
) -> DataFrame:
    """Replace a column of database principal IDs with the corresponding principal names."""
    principal_lookup = catalog.database_principals.selectExpr(
        *DATABASE, f"principal_id AS {id_column}", f"name AS {name_column}"
    )
    return join_on(df, principal_lookup.distinct(), [*DATABASE, id_column]).drop(
        id_column
    )
