"""Schemas of all input tables, and the key column groups used to identify their records."""

# Catalog tables exported from the servers. A null database_name indicates a server-level row.
CATALOG_TABLES = {
    "sys_databases": """
        server_name string, name string, database_id bigint, state int, state_desc string,
        source_database_id bigint""",
    "sys_principals": """
        server_name string, database_name string, principal_id bigint, name string, type string,
        type_desc string, default_schema_name string, sid binary, is_fixed_role boolean,
        is_disabled boolean, password_hash binary""",
    "sys_role_members": """
        server_name string, database_name string, role_principal_id bigint, member_principal_id bigint""",
    "sys_permissions": """
        server_name string, database_name string, class_desc string, major_id bigint, minor_id bigint,
        grantee_principal_id bigint, permission_name string, state string, state_desc string""",
    "sys_securables": """
        server_name string, database_name string, kind string, major_id bigint, minor_id bigint,
        name string, schema_id bigint, principal_id bigint""",
}

# Optional exports: object types and owners, and the server's own permission rules.
OPTIONAL_CATALOG_TABLES = {
    "sys_object_details": """
        server_name string, database_name string, object_id bigint, object_type string, principal_id bigint""",
    "sys_permission_rules": """
        server_name string, securable_type string, permission_name string, covering_permission string,
        parent_permission string""",
    "sys_fixed_role_permissions": "server_name string, role_name string, permission_name string, state string",
}

# Snapshot fact tables. They store names rather than catalog ids, so a snapshot can be applied elsewhere.
FACT_TABLES = {
    "snapshot_users": """
        snapshot_id bigint, user_name string, user_type string, user_type_desc string,
        default_schema string, login_name string, login_type string, is_disabled boolean, sid binary,
        password_hash binary""",
    "snapshot_roles": """
        snapshot_id bigint, role_name string, role_type string, role_type_desc string,
        default_schema string""",
    "snapshot_memberships": "snapshot_id bigint, role_name string, user_name string",
    "snapshot_permissions": """
        snapshot_id bigint, class_desc string, state string, state_desc string, permission_name string,
        schema_name string, object_name string, column_name string, user_name string""",
    "snapshot_server_permissions": """
        snapshot_id bigint, permission_name string, permission_type_desc string, login_name string""",
}

HEADER_SCHEMA = "snapshot_id bigint, server_name string, database_name string, capture_date timestamp_ntz"
HISTORY_TABLES = {"snapshot_headers": HEADER_SCHEMA, **FACT_TABLES}

REQUEST_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, request_type string, server_name string,
    database_name string, snapshot_id bigint, user_name string, new_user string, login_type string,
    create_logins boolean, copy_sid boolean, drop_login boolean, destination_database string,
    mapping_xml string"""

INPUT_TABLES = {
    **CATALOG_TABLES,
    **OPTIONAL_CATALOG_TABLES,
    **HISTORY_TABLES,
    "access_requests": REQUEST_SCHEMA,
}

# Sentinel database_name for the header of a server-level snapshot.
SERVER_SNAPSHOT = "{Server-Permissions}"

# In every database, principal 0 is public, 1 is dbo and 2 to 4 are other system users.
PUBLIC_ID = 0
DBO_ID = 1
FIRST_ORDINARY_PRINCIPAL = 5
# The server level has its own public role.
SERVER_PUBLIC_ID = 2

# Catalog ids and names are scoped to one database (DATABASE). PERMISSION_COLUMNS identifies a permission on a
# securable, PERMISSION_ENTRY_COLUMNS adds the grant/deny state, and GRANT adds the grantee.
DATABASE = ("server_name", "database_name")
HEADER_COLUMNS = ("snapshot_id", *DATABASE, "capture_date")
SECURABLE_COLUMNS = ("schema_name", "object_name", "column_name")
PERMISSION_COLUMNS = ("class_desc", "permission_name", *SECURABLE_COLUMNS)
PERMISSION_ENTRY_COLUMNS = (
    "class_desc",
    "state",
    "permission_name",
    *SECURABLE_COLUMNS,
)
GRANT = ("user_name", *PERMISSION_ENTRY_COLUMNS)
SNAPSHOT_USER_COLUMNS = ("snapshot_id", "user_name")


def column_names(schema: str) -> list[str]:
    """Return the column names of one of this package's flat DDL schemas."""
    return [field.split()[0] for field in schema.split(",")]
