"""T-SQL statements that recreate a snapshot's access, and the order of their sections.

Every statement that creates or grants something is guarded by an existence check, so plans are
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import DataFrame

from grantbook.functions.tsql import render_optional, render
from grantbook.plans.batch import TaskBatch


@dataclass(frozen=True)
class Statement:
    """A statement type: the ``text`` expression is evaluated for each ``source`` row that matches ``condition``."""

    source: Callable[[TaskBatch], DataFrame]
    condition: str
    text: str


# A statement is null only if it requires a password hash or SID that is missing from the snapshot.
STATUS_EXPR = "if(statement IS NULL, 'missing_credential', 'ok')"
COPY_SID_CONDITION = "copy_sid AND login_type = 'S'"

_CAPTURED_SOURCE = attrgetter("captured")
_PRINCIPAL_MAP_SOURCE = attrgetter("principal_map")
_MAPPED_FACTS_SOURCE = attrgetter("mapped_facts")

# T-SQL templates. Whitespace must be preserved exactly so that scripts can be compared as text.
CREATE_LOGIN = Statement(
    _MAPPED_FACTS_SOURCE,
    "fact = 'credential' AND create_logins AND NOT is_role",
    render(
        "IF NOT EXISTS (SELECT * FROM sys.server_principals WHERE name = N'{login_name}') "
        "BEGIN CREATE LOGIN [{login_name}]{authentication}{same_sid} END",
        authentication="if(login_type IN ('U', 'G'), ' FROM WINDOWS ', "
        "' WITH PASSWORD = 0x' || hex(password_hash) || ' HASHED')",
        same_sid=f"if({COPY_SID_CONDITION}, ', SID=0x' || hex(sid), '')",
    ),
)
DISABLE_LOGIN = Statement(
    _CAPTURED_SOURCE,
    "is_disabled AND create_logins",
    render("ALTER LOGIN [{login_name}] DISABLE"),
)
REPAIR_USER = Statement(
    _PRINCIPAL_MAP_SOURCE,
    "NOT is_role AND login_type = 'S'",
    render(
        "IF EXISTS (SELECT * FROM sys.database_principals dp "
        "LEFT JOIN sys.server_principals sp ON dp.sid = sp.sid "
        "WHERE dp.type = 'S' AND sp.sid IS NULL AND dp.name = N'{new_user}') "
        "EXEC sp_change_users_login 'Auto_Fix', '{new_user}';"
    ),
)
CREATE_USER = Statement(
    _PRINCIPAL_MAP_SOURCE,
    "NOT is_role",
    render(
        "IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = N'{new_user}') "
        "CREATE USER [{new_user}] FOR LOGIN [{login_name}]{schema};",
        schema=render_optional(" WITH DEFAULT_SCHEMA=[{default_schema}]"),
    ),
)
CREATE_ROLE = Statement(
    _CAPTURED_SOURCE,
    "role_type = 'R'",
    render(
        "IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = N'{role}' AND type = 'R') "
        "CREATE ROLE [{role}] AUTHORIZATION [dbo]",
        role="original_user",
    ),
)
# Snapshots do not store application role passwords. The statement fails until the placeholder is given a value.
CREATE_APP_ROLE = Statement(
    _CAPTURED_SOURCE,
    "role_type = 'A' AND user_key IS NULL",
    render(
        "IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = N'{role}' AND type = 'A') "
        "CREATE APPLICATION ROLE [{role}] WITH PASSWORD = $(APP_ROLE_PASSWORD) {schema}",
        role="original_user",
        schema=render_optional(", DEFAULT_SCHEMA=[{role_schema}]"),
    ),
)
ADD_ROLE_MEMBER = Statement(
    _MAPPED_FACTS_SOURCE,
    "fact = 'membership'",
    render(
        "IF IS_ROLEMEMBER('{role_name}','{new_user}') = 0 "
        "EXEC sp_addrolemember @RoleName = '{role_name}', @membername = '{new_user}'"
    ),
)

_IF_NOT_GRANTED = (
    "IF NOT EXISTS (SELECT * FROM sys.database_permissions WHERE class_desc = '{class_desc}' "
    "AND grantee_principal_id = DATABASE_PRINCIPAL_ID('{new_user}') "
    "AND Permission_Name = '{permission_name}' AND State_Desc = '{state_desc}' "
)
_GRANT_PARTS = {
    "verb": "if(state = 'W', 'GRANT', state_desc)",
    "option": "if(state = 'W', ' WITH GRANT OPTION', '')",
}
_OBJECT = render("[{schema_name}].[{object_name}]")
_COLUMN_ID = render(
    "columnproperty(object_id(N'{object}'),N'{column_name}', 'columnid')",
    object=_OBJECT,
)

OBJECT_GRANT = Statement(
    _MAPPED_FACTS_SOURCE,
    "class_desc = 'OBJECT_OR_COLUMN' AND schema_name IS NOT NULL AND object_name IS NOT NULL",
    render(
        _IF_NOT_GRANTED
        + "AND major_id = OBJECT_ID(N'{object}') AND minor_id = {minor_id} ) "
        "{verb} {permission_name} ON {object} {column}TO [{new_user}]{option}",
        object=_OBJECT,
        minor_id=f"if(column_name IS NULL, '0', {_COLUMN_ID})",
        column=render_optional("([{column_name}])"),
        **_GRANT_PARTS,
    ),
)
SCHEMA_GRANT = Statement(
    _MAPPED_FACTS_SOURCE,
    "class_desc = 'SCHEMA' AND schema_name IS NOT NULL",
    render(
        _IF_NOT_GRANTED + "AND major_id = SCHEMA_ID(N'{schema_name}')) "
        "{verb} {permission_name} ON SCHEMA :: [{schema_name}] TO [{new_user}]{option};",
        **_GRANT_PARTS,
    ),
)
DATABASE_GRANT = Statement(
    _MAPPED_FACTS_SOURCE,
    "class_desc = 'DATABASE'",
    render(
        _IF_NOT_GRANTED
        + "AND major_id = 0) {verb} {permission_name} TO [{new_user}]{option};",
        **_GRANT_PARTS,
    ),
)

HEADER_LINES = (
    "-- Database: {source_database}",
    "-- Snapshot ID: {snapshot_id}",
    "",
    "USE [{database_name}];",
    "",
)
SECTION_TITLE = "-- ### {} ###"
USE_DATABASE_TEMPLATE = "USE [{database_name}]; {statement}"

# Sections are in dependency order: each depends only on objects created by earlier sections.
SECTIONS = {
    "LOGINS": (CREATE_LOGIN, DISABLE_LOGIN),
    "REPAIR USERS": (REPAIR_USER,),
    "USERS": (CREATE_USER,),
    "ROLES": (CREATE_ROLE, CREATE_APP_ROLE),
    "ROLE ASSIGNMENTS": (ADD_ROLE_MEMBER,),
    "OBJECT PERMISSIONS": (OBJECT_GRANT,),
    "SCHEMA PERMISSIONS": (SCHEMA_GRANT,),
    "DATABASE PERMISSIONS": (DATABASE_GRANT,),
}


def get_statement_source_rows(
    batch: TaskBatch, *statement_types: Statement
) -> DataFrame:
    """Return the source rows matching any of ``statement_types``, which must share the same source."""
    (source,) = {statement_type.source for statement_type in statement_types}
    return source(batch).where(
        " OR ".join(
            f"({statement_type.condition})" for statement_type in statement_types
        )
    )


def render_statements(batch: TaskBatch, statement_type: Statement) -> DataFrame:
    """Render the statements of one type as unordered rows of ``request_id``, ``statement`` and ``status``."""
    rendered = get_statement_source_rows(batch, statement_type).selectExpr(
        "request_id", f"{statement_type.text} AS statement"
    )
    return rendered.selectExpr("*", f"{STATUS_EXPR} AS status")
