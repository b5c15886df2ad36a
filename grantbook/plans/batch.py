"""Resolve the principals and permissions that a batch of tasks includes in its plans.

A *task* applies one snapshot to one database. Apply and restore requests produce one task each and a clone
request produces one per database, so all three share this code. Task columns:

``request_id``, ``request_type``, ``server_name``, ``snapshot_id``, ``source_database``
    The originating request and the snapshot to apply.
``database_name``
    The destination database.
``user_key``
    The principal to script, or null for all principals.
``create_logins``, ``copy_sid``
    The request's flags, never null.
``renames``
    The entries of the request's mapping document, or null.
``status``
    Any value other than ``ok`` marks the task as rejected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import limits
from grantbook.functions.expressions import (
    aggregate,
    name_key,
    login_type_code,
    union_all,
)
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.snapshots import fetch_snapshots
from grantbook.scratch import materialize
from grantbook.session import run_concurrently
from grantbook.sources.schemas import PERMISSION_ENTRY_COLUMNS
from grantbook.sources.tables import History

_TASK_COLUMNS = (
    "request_id",
    "request_type",
    "server_name",
    "database_name",
    "snapshot_id",
    "create_logins",
    "copy_sid",
)
_MAPPING_COLUMNS = (
    "original_user",
    "new_user",
    "default_schema",
    "login_name",
    "login_type",
)
_ORIGINAL_USER_KEY = ("snapshot_id", "original_key")
# Upper bound on the number of names that one task maps a principal to.
_MAX_NAMES_EXPR = f"""1 + coalesce(size(renames) - size(array_distinct(
    transform(renames, entry -> {name_key("entry.original_user")}))), 0)"""


class TaskBatch:
    """The source DataFrames used to generate statements for a set of tasks."""

    def __init__(self, history: History, tasks: DataFrame):
        tasks = materialize(tasks)
        self.tasks = tasks.where("status = 'ok'")
        self.refused = tasks.where("status <> 'ok'")
        # Both task-to-snapshot joins are skewed only when many tasks or renames share a snapshot.
        snapshot_counts = aggregate(
            self.tasks, ["snapshot_id"], n=f"sum({_MAX_NAMES_EXPR})"
        )
        skewed_snapshots = snapshot_counts.where(
            f"n > {limits.MAX_UNSALTED_ROWS.for_session_of(tasks)}"
        )
        self._history, is_balanced = run_concurrently(
            tasks.sparkSession,
            lambda: fetch_snapshots(history, self.tasks),
            lambda: skewed_snapshots.isEmpty(),
        )
        self._join = join_on if is_balanced else salted_join

    @cached_property
    def captured(self) -> DataFrame:
        """The snapshot's user and role rows that each task covers, before any renaming."""
        users = self._history.users.selectExpr(
            "snapshot_id",
            "user_name AS original_user",
            "default_schema",
            "login_name",
            "login_type",
            "is_disabled",
        )
        roles = self._history.roles.selectExpr(
            "snapshot_id",
            "role_name AS original_user",
            "role_type",
            "default_schema AS role_schema",
        )
        # Emit each principal with its own join key and with a null key, which matches all-principal tasks.
        # This avoids joining a single-user task to the other users in its snapshot.
        principals = (
            union_all([users, roles])
            .selectExpr("*", f"{name_key('original_user')} AS original_key")
            .selectExpr("*", "explode(array(original_key, NULL)) AS user_key")
        )
        tasks = self.tasks.selectExpr(*_TASK_COLUMNS, "user_key")
        return materialize(self._join(tasks, principals, ["snapshot_id", "user_key"]))

    @cached_property
    def principal_map(self) -> DataFrame:
        """Each principal's destination name, taken from a rename entry or defaulting to the original name.

        Rename entries apply only to users, so roles always keep their names.
        """
        renames = self._renames()
        unchanged = self.captured.selectExpr(
            "*", "original_user AS new_user", "role_type IS NOT NULL AS is_role"
        )
        unchanged = join_on(
            unchanged, renames, ["request_id", *_ORIGINAL_USER_KEY, "is_role"], "anti"
        )
        mapped = union_all([unchanged, self._with_defaults(renames)])
        return materialize(
            mapped.selectExpr(
                *_TASK_COLUMNS, "original_key", *_MAPPING_COLUMNS, "is_role"
            ).distinct()
        )

    @cached_property
    def mapped_facts(self) -> DataFrame:
        """The principal map joined to each original principal's snapshot records.

        ``fact`` is the record type: ``credential``, ``membership`` or ``grant``. The three tables are
        unioned first so that only one join is needed.
        """

        def select_facts(df: DataFrame, fact_type: str, *columns: str) -> DataFrame:
            key_expr = f"{name_key('user_name')} AS original_key"
            return df.selectExpr(
                "snapshot_id", key_expr, f"'{fact_type}' AS fact", *columns
            )

        facts = union_all(
            [
                select_facts(self._history.users, "credential", "sid", "password_hash"),
                select_facts(self._history.memberships, "membership", "role_name"),
                select_facts(
                    self._history.permissions,
                    "grant",
                    "state_desc",
                    *PERMISSION_ENTRY_COLUMNS,
                ),
            ]
        )
        return self._join(self.principal_map, facts, _ORIGINAL_USER_KEY)

    def census(self, fixed_lines: int) -> DataFrame:
        """Return each task's ``request_id`` and ``n_rows``, an upper bound on its lines from snapshot row counts."""
        history = self._history
        roles = history.roles.withColumnRenamed("role_name", "user_name")
        lines_per_row = [
            (history.users, 4),
            (roles, 1),
            (history.memberships, 1),
            (history.permissions, 1),
        ]
        key_expr = f"{name_key('user_name')} AS user_key"
        line_counts = union_all(
            df.selectExpr("snapshot_id", key_expr, f"{n} AS n")
            for df, n in lines_per_row
        )
        # The rollup's per-snapshot subtotal has a null user key, so it matches all-principal tasks.
        line_totals = line_counts.rollup("snapshot_id", "user_key").agg(
            F.sum("n").alias("n")
        )
        tasks_with_totals = join_on(
            self.tasks, line_totals, ["snapshot_id", "user_key"], "left"
        )
        overhead_expr = f"{fixed_lines} + 2 * greatest(size(renames), 0)"
        return tasks_with_totals.selectExpr(
            "request_id",
            f"({_MAX_NAMES_EXPR}) * coalesce(n, 0) + {overhead_expr} AS n_rows",
        )

    def _renames(self) -> DataFrame:
        return (
            self.tasks.selectExpr(*_TASK_COLUMNS, "user_key", "inline(renames)")
            .selectExpr(
                "*", f"{name_key('original_user')} AS original_key", "false AS is_role"
            )
            .where("user_key IS NULL OR user_key = original_key")
        )

    def _with_defaults(self, renames: DataFrame) -> DataFrame:
        """Default missing rename fields to the original user's schema and a Windows login with the new name."""
        original_schemas = aggregate(
            self._history.users,
            ["snapshot_id", f"{name_key('user_name')} AS original_key"],
            original_schema="min(default_schema)",
        )
        return join_on(
            renames, original_schemas, _ORIGINAL_USER_KEY, "left"
        ).selectExpr(
            *_TASK_COLUMNS,
            "original_key",
            "original_user",
            "new_user",
            "coalesce(default_schema, original_schema) AS default_schema",
            "coalesce(login_name, new_user) AS login_name",
            f"coalesce({login_type_code('login_type')}, 'U') AS login_type",
            "is_role",
        )


def resolve_principal_map(batch: TaskBatch) -> DataFrame:
    """Return each task's mapping from snapshot users and roles to their destination names."""
    return batch.principal_map.selectExpr(
        "request_id", "snapshot_id", *_MAPPING_COLUMNS, "is_role"
    )
