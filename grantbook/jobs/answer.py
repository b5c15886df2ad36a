"""Process a batch of mixed request types, storing each request's plan and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.expressions import aggregate, is_one_of, union_all
from grantbook.functions.joins import join_on
from grantbook.plans import apply, clone, removal, restore
from grantbook.plans.batch import TaskBatch
from grantbook.plans.requests import filter_by_request_type
from grantbook.sources.schemas import REQUEST_SCHEMA
from grantbook.sources.store import TableStore
from grantbook.sources.tables import Catalog, History

_PLANNED_TYPES = ("apply", "clone", "remove_all_users", "remove_login", "restore")
_SCHEMAS = {
    "plans": """
        request_id bigint, server_name string, database_name string, seq bigint, phase string,
        section string, statement string, status string""",
    "outcomes": """
        request_id bigint, request_type string, server_name string, outcome string, n_statements bigint,
        n_problems bigint""",
    "set_aside": f"{REQUEST_SCHEMA}, outcome string",
}


def open_answer_store(spark: SparkSession, store_dir: str) -> TableStore:
    """Open the store for ``plans``, ``outcomes`` and ``set_aside`` (requests that need manual review)."""
    return TableStore(spark, store_dir, _SCHEMAS)


def answer_requests(
    store: TableStore, catalog: Catalog, history: History, requests: DataFrame
) -> DataFrame:
    """Plan all non-snapshot requests, upsert the results and return the outcomes.

    Reprocessing a request replaces its plan and outcome in a single commit. The outcome is
    ``ok``, ``nothing_to_do``, ``unknown_type``, or the plan's first non-``ok`` status.
    """
    requests = requests.where("request_type <> 'snapshot'")
    staged = {"plans": store.stage("plans", plan_requests(catalog, history, requests))}
    staged["outcomes"] = store.stage(
        "outcomes", _build_outcomes(requests, store.read("plans", [staged["plans"]]))
    )
    outcomes = store.read("outcomes", [staged["outcomes"]])
    failed_outcomes = outcomes.where(
        "outcome NOT IN ('ok', 'nothing_to_do')"
    ).selectExpr("request_id", "outcome")
    staged["set_aside"] = store.stage(
        "set_aside", join_on(requests, failed_outcomes, ["request_id"])
    )
    store.upsert(staged, replacing=outcomes.selectExpr("request_id"))
    return outcomes


def plan_requests(catalog: Catalog, history: History, requests: DataFrame) -> DataFrame:
    """Build the plans for all request types as a single DataFrame.

    Apply, clone and restore requests share one task batch, so the history is read once for all three.
    Clone plans keep their human-readable layout; the others consist of self-contained statements.
    """
    tasks = [
        apply.build_apply_tasks(history, requests),
        clone.build_clone_tasks(catalog, history, requests),
        restore.build_restore_tasks(history, requests),
    ]
    batch = TaskBatch(history, union_all(tasks))
    other_lines = [
        clone.build_clone_rejections(requests),
        removal.empty_database_lines(
            catalog, filter_by_request_type(batch.tasks, "restore"), "requested_name"
        ),
        removal.remove_all_users_lines(catalog, requests),
        removal.remove_login_lines(catalog, requests),
    ]
    return apply.finalize_plan(
        batch, _build_task_plans, other_lines, [restore.PHASE_EXPR, "section"]
    )


def _build_task_plans(batch: TaskBatch) -> DataFrame:
    statements = apply.build_statement_lines(
        batch, self_contained_if="request_type <> 'clone'"
    )
    return statements.union(
        apply.build_layout_lines(filter_by_request_type(batch.tasks, "clone"))
    )


def _build_outcomes(requests: DataFrame, plans: DataFrame) -> DataFrame:
    line_counts = aggregate(plans, ["request_id"], n_lines="count(*)")
    problem_stats = aggregate(
        plans.where("status <> 'ok'"),
        ["request_id"],
        n_problems="count(*)",
        first_problem="min_by(status, seq)",
    )
    joined_df = join_on(
        join_on(requests, line_counts, ["request_id"], "left"),
        problem_stats,
        ["request_id"],
        "left",
    )
    return joined_df.selectExpr(
        "request_id",
        "request_type",
        "server_name",
        f"""CASE WHEN NOT {is_one_of("request_type", _PLANNED_TYPES)} THEN 'unknown_type'
                 WHEN n_lines IS NULL THEN 'nothing_to_do'
                 ELSE coalesce(first_problem, 'ok') END AS outcome""",
        "coalesce(n_lines, 0) - coalesce(n_problems, 0) AS n_statements",
        "coalesce(n_problems, 0) AS n_problems",
    )
