"""Restore a database's access from a snapshot: remove all users, then recreate the recorded access."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import is_blank
from grantbook.plans.apply import executable_lines, finalize_plan
from grantbook.plans.batch import TaskBatch
from grantbook.plans.lines import Stage
from grantbook.plans.mappings import RENAMES_TYPE
from grantbook.plans.removal import empty_database_lines
from grantbook.plans.requests import filter_by_request_type, with_snapshot
from grantbook.sources.tables import Catalog, History

PHASE_EXPR = f"CASE stage WHEN {Stage.REFUSAL} THEN NULL WHEN {Stage.APPLY} THEN 'apply' ELSE 'remove' END AS phase"


def build_restore_tasks(history: History, requests: DataFrame) -> DataFrame:
    """Build one task per restore request, covering all principals with their original names, logins and SIDs."""
    restore_requests = filter_by_request_type(requests, "restore").selectExpr(
        "*", f"{is_blank('database_name')} AS is_unnamed"
    )
    return with_snapshot(history.headers, restore_requests).selectExpr(
        "request_id",
        "request_type",
        "server_name",
        "snapshot_id",
        "database_name AS source_database",
        "database_name",
        "string(NULL) AS user_key",
        "true AS create_logins",
        "true AS copy_sid",
        f"CAST(NULL AS {RENAMES_TYPE}) AS renames",
        "if(is_unnamed, 'invalid_request', status) AS status",
    )


def restore_plan(catalog: Catalog, history: History, requests: DataFrame) -> DataFrame:
    """Build the plan for each restore request. Nothing is removed if there is no snapshot to restore from."""
    batch = TaskBatch(history, build_restore_tasks(history, requests))
    return finalize_plan(
        batch,
        executable_lines,
        [empty_database_lines(catalog, batch.tasks, "requested_name")],
        [PHASE_EXPR],
    )
