"""The row schema and ordering shared by all plans.

A plan starts as unordered *lines* that include their own sort key. Lines of any request type can be
unioned and filtered freely; they are numbered once, at the end. A line whose ``status`` is not ``ok``
has no statement and its status gives the reason, so one invalid request never fails a batch.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.numbering import GroupRowNumberer


class Stage(IntEnum):
    """Plan stages in execution order: access is removed before any is granted."""

    REFUSAL = 0
    EMPTY_DATABASE = 1
    DROP_USERS = 2
    DROP_LOGINS = 3
    APPLY = 4


def as_lines(
    rows: DataFrame,
    stage: Stage,
    *,
    statement: str = "statement",
    status: str = "'ok'",
    database_name: str = "database_name",
    section: str = "NULL",
    place: str = "database_name",
    step: str = "0",
    subject: str = "NULL",
) -> DataFrame:
    """Convert each row to a plan line. The keyword arguments are SQL expressions over ``rows``.

    A request's lines sort by ``stage``, ``place``, ``step``, ``subject`` and finally ``statement``.
    """
    return rows.selectExpr(
        "request_id",
        "server_name",
        f"string({database_name}) AS database_name",
        f"{stage.value} AS stage",
        f"string({place}) AS place",
        f"{step} AS step",
        f"string({subject}) AS subject",
        f"string({section}) AS section",
        f"string({statement}) AS statement",
        f"{status} AS status",
    )


def build_rejection_lines(
    requests: DataFrame, status: str = "status", database_name: str = "NULL"
) -> DataFrame:
    """Build a single status line in place of each rejected request's plan."""
    return as_lines(
        requests,
        Stage.REFUSAL,
        statement="NULL",
        status=status,
        database_name=database_name,
        place="NULL",
    )


def census_of(lines: DataFrame) -> DataFrame:
    """Return a row count of 1 per line, for lines that are cheap to compute. Column pruning skips statement rendering."""
    return lines.selectExpr("request_id", "1L AS n_rows")


def number_plan_lines(
    lines: DataFrame, *extra_columns: str, numbering: GroupRowNumberer | None = None
) -> DataFrame:
    """Return the final plan, with a 1-based line number ``seq`` per request and any ``extra_columns``.

    Without a per-request ``numbering``, the lines are evaluated twice, first to count them without rendering statements.
    """
    order_by = ["stage", "place", "step", "subject", F.asc_nulls_last("statement")]
    numbered = (numbering or GroupRowNumberer(census_of(lines), ["request_id"])).apply(
        lines, order_by, "seq"
    )
    return numbered.selectExpr(
        "request_id",
        "server_name",
        "database_name",
        "seq",
        *extra_columns,
        "statement",
        "status",
    )
