"""Build plans that recreate a snapshot's access: unchanged, for one user, with renames or on another database."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from grantbook.functions.expressions import union_all
from grantbook.functions.numbering import GroupRowNumberer
from grantbook.functions.tsql import render
from grantbook.plans import statements
from grantbook.plans.batch import TaskBatch
from grantbook.plans.lines import (
    Stage,
    as_lines,
    census_of,
    number_plan_lines,
    build_rejection_lines,
)
from grantbook.plans.mappings import with_renames
from grantbook.plans.requests import (
    USER_KEY_EXPR,
    filter_by_request_type,
    with_snapshot,
)
from grantbook.plans.statements import Statement
from grantbook.session import run_concurrently
from grantbook.sources.tables import History


def build_apply_tasks(history: History, requests: DataFrame) -> DataFrame:
    """Build one task per apply request; see :mod:`grantbook.plans.batch` for the schema."""
    return with_snapshot(
        history.headers, with_renames(filter_by_request_type(requests, "apply"))
    ).selectExpr(
        "request_id",
        "request_type",
        "server_name",
        "snapshot_id",
        "database_name AS source_database",
        "destination_database AS database_name",
        USER_KEY_EXPR,
        "coalesce(create_logins, true) AS create_logins",
        "coalesce(copy_sid, true) AS copy_sid",
        "renames",
        "if(status = 'ok' AND is_broken, 'invalid_mapping', status) AS status",
    )


def build_apply_batch(history: History, requests: DataFrame) -> TaskBatch:
    """Build the task batch for all apply requests."""
    return TaskBatch(history, build_apply_tasks(history, requests))


def apply_plan(history: History, requests: DataFrame) -> DataFrame:
    """Build a human-readable plan for each apply request, with a header and titled sections."""
    return finalize_plan(build_apply_batch(history, requests), readable_lines)


def executable_statements(history: History, requests: DataFrame) -> DataFrame:
    """Build an executable plan for each apply request, with one self-contained statement per row."""
    return finalize_plan(build_apply_batch(history, requests), executable_lines)


def finalize_plan(
    batch: TaskBatch,
    build_lines: Callable[[TaskBatch], DataFrame],
    other_lines: Sequence[DataFrame] = (),
    label_columns: Sequence[str] = ("section",),
) -> DataFrame:
    """Number a batch's lines together with ``other_lines``, including ``label_columns`` in the output.

    An upper bound on each plan's length is computed without rendering it, so no lines are materialized.
    """

    def build_numberer() -> GroupRowNumberer:
        line_counts = batch.census(fixed_lines=len(list(_iter_layout())))
        return GroupRowNumberer(
            union_all([line_counts, *map(census_of, other_lines)]), ["request_id"]
        )

    lines, numberer = run_concurrently(
        batch.tasks.sparkSession, lambda: build_lines(batch), build_numberer
    )
    return number_plan_lines(
        union_all([lines, *other_lines]), *label_columns, numbering=numberer
    )


def readable_lines(batch: TaskBatch) -> DataFrame:
    """Return the batch's statements formatted with comments and blank lines."""
    return build_statement_lines(batch).union(build_layout_lines(batch.tasks))


def executable_lines(batch: TaskBatch) -> DataFrame:
    """Return the batch's statements without layout lines, each switching to its database first."""
    return build_statement_lines(batch, self_contained_if="true")


def build_statement_lines(
    batch: TaskBatch, self_contained_if: str = "false"
) -> DataFrame:
    """Build the statements for all tasks, plus one line per rejected task. Each source is read once.

    Statements for tasks that match ``self_contained_if`` do not depend on the connection's current database.
    """
    statement_expr = f"if({self_contained_if}, {render(statements.USE_DATABASE_TEMPLATE)}, statement)"
    exprs_by_source = defaultdict(dict)
    for step, (section, entry) in enumerate(_iter_layout()):
        if isinstance(entry, Statement):
            exprs_by_source[entry.source][
                entry
            ] = f"if({entry.condition}, {_line_struct_expr(step, section, entry.text)}, NULL)"

    line_dfs = [build_rejection_lines(batch.refused, database_name="database_name")]
    for line_exprs in exprs_by_source.values():
        source_rows = statements.get_statement_source_rows(batch, *line_exprs)
        rendered = source_rows.selectExpr(
            "*", f"inline(array({', '.join(line_exprs.values())}))"
        )
        line_dfs.append(
            _as_apply_lines(rendered.where("step IS NOT NULL"), statement_expr)
        )
    return union_all(line_dfs)


def build_layout_lines(tasks: DataFrame) -> DataFrame:
    """Build the header, section titles and blank lines for every task, even one with no statements."""
    line_exprs = [
        _line_struct_expr(step, section, render(entry))
        for step, (section, entry) in enumerate(_iter_layout())
        if isinstance(entry, str)
    ]
    return _as_apply_lines(
        tasks.selectExpr("*", f"inline(array({', '.join(line_exprs)}))")
    )


def _iter_layout() -> Iterator[tuple[str, str | Statement]]:
    """Yield ``(section, entry)`` pairs in plan order, where each entry is a fixed line or a statement type."""
    for text in statements.HEADER_LINES:
        yield "HEADER", text
    for section_number, (section, statement_types) in enumerate(
        statements.SECTIONS.items(), start=1
    ):
        yield section, statements.SECTION_TITLE.format(section)
        for statement_type in statement_types:
            yield section, statement_type
        if section_number < len(statements.SECTIONS):
            yield section, ""


def _line_struct_expr(step: int, section: str, statement_expr: str) -> str:
    return f"named_struct('step', {step}, 'section', '{section}', 'statement', {statement_expr})"


def _as_apply_lines(df: DataFrame, statement_expr: str = "statement") -> DataFrame:
    return as_lines(
        df,
        Stage.APPLY,
        statement=statement_expr,
        section="section",
        step="step",
        status=statements.STATUS_EXPR,
    )
