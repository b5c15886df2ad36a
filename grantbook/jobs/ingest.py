"""Load exported catalog files into typed tables and quarantine invalid rows.

Tables are exported one at a time from live servers, so a row may reference something that was
created or dropped in between. Referential integrity is checked against all exported rows, not only the
valid ones, so that one missing database does not cause cascading rejections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import flag_matches
from grantbook.scratch import materialize
from grantbook.session import map_concurrently
from grantbook.sources.exports import RAW_LINE, read_export
from grantbook.sources.schemas import CATALOG_TABLES, DATABASE
from grantbook.sources.tables import Catalog, table_path

_REFERENCED_TABLES = ("sys_databases", "sys_principals", "sys_securables")
# Nullable foreign key columns that reference a principal.
_PRINCIPAL_IDS = {
    "sys_role_members": ("role_principal_id", "member_principal_id"),
    "sys_permissions": ("grantee_principal_id",),
    "sys_securables": ("principal_id",),
}
# The kind and id of the securable that a row references. Negative ids are system objects, which are never exported.
_SECURABLE_IDS = {
    "sys_permissions": (
        """CASE WHEN class_desc = 'OBJECT_OR_COLUMN' AND major_id > 0 THEN 'OBJECT'
                WHEN class_desc = 'SCHEMA' THEN 'SCHEMA' END""",
        "major_id",
    ),
    "sys_securables": ("if(kind = 'OBJECT', 'SCHEMA', NULL)", "schema_id"),
}


def load_catalog_exports(
    spark: SparkSession,
    export_dir: str,
    catalog_dir: str,
    quarantine_dir: str,
    text_format: str = "json",
) -> DataFrame:
    """Write valid rows to the catalog, quarantine the rest, and return row counts by table, server and verdict.

    ``catalog_dir`` can then be read with :meth:`Catalog.read`. Neither output directory may already contain tables.
    """
    exports = {
        table: read_export(spark, export_dir, table, text_format)
        for table in CATALOG_TABLES
    }
    # Referenced tables are read several times, so materialize them to parse their text only once.
    exports |= map_concurrently(
        spark, lambda table: materialize(exports[table]), _REFERENCED_TABLES
    )

    def load_table(table: str) -> DataFrame:
        checked_df = materialize(validate_export_rows(Catalog(exports.get), table))
        valid_df = checked_df.where("verdict = 'ok'").drop("verdict", RAW_LINE)
        valid_df = materialize(valid_df, table_path(catalog_dir, table)).selectExpr(
            "*", "'ok' AS verdict"
        )
        invalid_df = materialize(
            checked_df.where("verdict <> 'ok'"), table_path(quarantine_dir, table)
        )
        return union_all([valid_df, invalid_df]).selectExpr(
            f"'{table}' AS table_name", "server_name", "verdict"
        )

    results_df = union_all(map_concurrently(spark, load_table, CATALOG_TABLES).values())
    return aggregate(
        results_df, ["table_name", "server_name", "verdict"], n_rows="count(*)"
    )


def validate_export_rows(exports: Catalog, table: str) -> DataFrame:
    """Validate one table's rows from :func:`read_export`, adding the first applicable ``verdict`` to each.

    The verdicts are ``malformed``, ``unknown_database``, ``unknown_principal``, ``unknown_securable``
    and ``ok``.
    """
    parsed_catalog = exports.where(f"{RAW_LINE} IS NULL")
    df = exports.table(table)
    columns = df.columns
    checks = [(f"{RAW_LINE} IS NOT NULL", "malformed")]

    if table != "sys_databases":
        df = flag_matches(df, parsed_catalog.databases, DATABASE, "has_database")
        checks.append(
            ("database_name IS NOT NULL AND NOT has_database", "unknown_database")
        )
    for column in _PRINCIPAL_IDS.get(table, ()):
        principals = parsed_catalog.principals.selectExpr(
            *DATABASE, f"principal_id AS {column}"
        )
        df = flag_matches(df, principals, [*DATABASE, column], f"has_{column}")
        checks.append(
            (f"{column} IS NOT NULL AND NOT has_{column}", "unknown_principal")
        )
    if table in _SECURABLE_IDS:
        kind_expr, id_column = _SECURABLE_IDS[table]
        securables = parsed_catalog.table("sys_securables").where(
            "kind IN ('OBJECT', 'SCHEMA')"
        )
        df = flag_matches(
            df.selectExpr(
                "*", f"{kind_expr} AS needed_kind", f"{id_column} AS needed_id"
            ),
            securables.selectExpr(
                *DATABASE, "kind AS needed_kind", "major_id AS needed_id"
            ),
            [*DATABASE, "needed_kind", "needed_id"],
            "has_securable",
        )
        checks.append(
            ("needed_kind IS NOT NULL AND NOT has_securable", "unknown_securable")
        )

    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'" for condition, verdict in checks
    )
    return df.selectExpr(*columns, f"CASE {when_clauses} ELSE 'ok' END AS verdict")
