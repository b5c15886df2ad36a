"""Plans that remove access: drop all users from a database, or drop a login and its users from a server."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, is_blank, name_key, union_all
from grantbook.functions.joins import flag_matches, join_on, salted_join
from grantbook.functions.tsql import render
from grantbook.plans.lines import (
    Stage,
    as_lines,
    number_plan_lines,
    build_rejection_lines,
)
from grantbook.plans.requests import (
    DATABASE_KEY_EXPR,
    USER_KEY_EXPR,
    filter_by_request_type,
)
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, DBO_ID, FIRST_ORDINARY_PRINCIPAL
from grantbook.sources.tables import Catalog

# T-SQL templates for removal plans.
RESET_SCHEMA_OWNER = "ALTER AUTHORIZATION ON SCHEMA:: [{name}] TO dbo;"
_REVOKE_ACCESS = "exec sp_revokedbaccess '{name}'"
_DROP_USER = "USE [{database_name}]; DROP USER [{user_name}];"
_DROP_LOGIN = "DROP LOGIN [{login_name}]"

# Lower IDs are built-in schemas; higher IDs belong to the fixed roles.
_USER_SCHEMA_FILTER = "major_id BETWEEN 5 AND 1000"

_SERVER_USER_KEYS = ("server_name", "user_key")


def schema_ownership_resets(catalog: Catalog) -> DataFrame:
    """Return the schemas to transfer to dbo first, since a user that owns a schema cannot be dropped."""
    user_owned_schemas = catalog.securables("SCHEMA").where(
        f"{_USER_SCHEMA_FILTER} AND principal_id <> {DBO_ID}"
    )
    return _with_statement(user_owned_schemas, RESET_SCHEMA_OWNER)


def droppable_users(catalog: Catalog) -> DataFrame:
    """Return the users and application roles to drop, excluding system users and certificate owners."""
    non_system_users = _users_with_certificate_flag(catalog).where(
        f"principal_id >= {FIRST_ORDINARY_PRINCIPAL}"
    )
    return _with_statement(
        non_system_users.where("NOT owns_certificate"), _REVOKE_ACCESS
    )


def protected_users(catalog: Catalog) -> DataFrame:
    """Return the names of certificate owners and system users across all databases of each server."""
    return aggregate(
        _users_with_certificate_flag(catalog).where(
            f"owns_certificate OR principal_id < {FIRST_ORDINARY_PRINCIPAL}"
        ),
        ["server_name", "name AS user_name"],
        reason="if(bool_or(owns_certificate), 'certificate_owner', 'system_user')",
    )


def empty_database_lines(
    catalog: Catalog, requests: DataFrame, name_column: str
) -> DataFrame:
    """Build the plan lines that remove all droppable users from each request's database.

    ``name_column`` selects the database name used in the output: ``catalog_name`` or ``requested_name``.
    """
    steps = union_all(
        df.selectExpr(
            "server_name",
            DATABASE_KEY_EXPR,
            "database_name AS catalog_name",
            f"{step} AS step",
            "statement",
        )
        for step, df in enumerate(
            [schema_ownership_resets(catalog), droppable_users(catalog)]
        )
    )
    keyed_requests = requests.selectExpr(
        "request_id",
        "server_name",
        DATABASE_KEY_EXPR,
        "database_name AS requested_name",
    )
    matched = salted_join(keyed_requests, steps, ["server_name", "database_key"])
    return as_lines(
        matched,
        Stage.EMPTY_DATABASE,
        database_name=name_column,
        place="NULL",
        step="step",
        subject="catalog_name",
    )


def remove_all_users_lines(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Build the unordered lines for :func:`remove_all_users_plan`."""
    removal_requests = filter_by_request_type(requests, "remove_all_users")
    is_name_blank = is_blank("database_name")
    removal_lines = empty_database_lines(
        catalog, removal_requests.where(f"NOT {is_name_blank}"), "catalog_name"
    )
    return removal_lines.union(
        build_rejection_lines(
            removal_requests.where(is_name_blank), "'invalid_request'"
        )
    )


def remove_all_users_plan(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Build a plan per request that transfers the database's schemas to dbo and then drops its users."""
    return number_plan_lines(remove_all_users_lines(catalog, requests))


def find_login_databases(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Find the databases containing the principal named in each login removal request."""
    removal_requests = filter_by_request_type(requests, "remove_login").selectExpr(
        "request_id", "server_name", USER_KEY_EXPR
    )
    return _join_matching_principals(catalog, removal_requests).selectExpr(
        "request_id", *DATABASE, "user_name"
    )


def validate_login_removals(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return login removal requests with their ``user_key`` and a ``status`` of ``ok`` or the rejection reason."""
    removal_requests = filter_by_request_type(requests, "remove_login")
    removal_requests = removal_requests.selectExpr(
        "request_id", "requested_at", "server_name", USER_KEY_EXPR, "drop_login"
    )
    # certificate_owner sorts first, so it takes precedence when names with the same key have different reasons.
    protected = aggregate(
        protected_users(catalog), ["server_name", USER_KEY_EXPR], reason="min(reason)"
    )
    return join_on(removal_requests, protected, _SERVER_USER_KEYS, "left").selectExpr(
        "*",
        f"if({is_blank('user_key')}, 'invalid_request', coalesce(reason, 'ok')) AS status",
    )


def remove_login_lines(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Build the unordered lines for :func:`remove_login_plan`."""
    validated = materialize(validate_login_removals(catalog, requests))
    accepted = validated.where("status = 'ok'")
    unmatched = join_on(accepted, _principal_names(catalog), _SERVER_USER_KEYS, "anti")
    logins = catalog.logins.selectExpr(
        "server_name", f"{name_key('name')} AS user_key", "name AS login_name"
    )
    logins = join_on(
        accepted.where("coalesce(drop_login, true)"),
        logins.distinct(),
        _SERVER_USER_KEYS,
        "left",
    )
    server_level_kwargs = {"database_name": "NULL", "place": "NULL"}
    return union_all(
        [
            build_rejection_lines(validated.where("status <> 'ok'")),
            as_lines(
                _join_matching_principals(catalog, accepted),
                Stage.DROP_USERS,
                statement=render(_DROP_USER),
                subject="user_name",
            ),
            as_lines(
                unmatched,
                Stage.DROP_USERS,
                statement="NULL",
                status="'no_databases'",
                **server_level_kwargs,
            ),
            as_lines(
                logins,
                Stage.DROP_LOGINS,
                statement=render(_DROP_LOGIN),
                status="if(login_name IS NULL, 'no_login', 'ok')",
                subject="login_name",
                **server_level_kwargs,
            ),
        ]
    )


def remove_login_plan(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Build a plan per request that drops the user from every database and then drops its login.

    If the name is protected in any database on the server, the entire request is rejected, so a login is
    never partially removed.
    """
    return number_plan_lines(remove_login_lines(catalog, requests))


def _users_with_certificate_flag(catalog: Catalog) -> DataFrame:
    users = catalog.database_principals.where("type <> 'R'")
    return flag_matches(
        users,
        catalog.securables("CERTIFICATE"),
        [*DATABASE, "principal_id"],
        "owns_certificate",
    )


def _principal_names(catalog: Catalog) -> DataFrame:
    return catalog.database_principals.selectExpr(
        *DATABASE, "name AS user_name"
    ).selectExpr("*", USER_KEY_EXPR)


def _join_matching_principals(catalog: Catalog, requests: DataFrame) -> DataFrame:
    principals = join_on(
        _principal_names(catalog), requests, _SERVER_USER_KEYS, "semi"
    ).distinct()
    return salted_join(requests, principals, _SERVER_USER_KEYS)


def _with_statement(df: DataFrame, template: str) -> DataFrame:
    return (
        df.selectExpr(*DATABASE, "name")
        .distinct()
        .selectExpr("*", f"{render(template)} AS statement")
    )
