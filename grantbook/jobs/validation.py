"""Validate the history against constraints that Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import flag_matches
from grantbook.scratch import materialize
from grantbook.sources.schemas import FACT_TABLES
from grantbook.sources.tables import History

_GRANT_VIOLATION_CONDITIONS = {
    "missing_name": """(class_desc IN ('SCHEMA', 'OBJECT_OR_COLUMN') AND schema_name IS NULL)
                       OR (class_desc = 'OBJECT_OR_COLUMN' AND object_name IS NULL)""",
    "bad_state": "state NOT IN ('G', 'W', 'D', 'R')",
}


def find_invalid_rows(history: History) -> DataFrame:
    """Return each invalid row once per ``problem``, with its ``table_name`` and original columns."""

    def find_violations(
        table: str, reference_df: DataFrame, checks: dict[str, str]
    ) -> DataFrame:
        violation_exprs = ", ".join(
            f"if({condition}, '{problem}', NULL)"
            for problem, condition in checks.items()
        )
        return (
            flag_matches(
                history.table(table), reference_df, ["snapshot_id"], "has_partner"
            )
            .where(" OR ".join(f"({condition})" for condition in checks.values()))
            .selectExpr(
                f"'{table}' AS table_name",
                f"explode(array({violation_exprs})) AS problem",
                "* EXCEPT (has_partner)",
            )
            .where("problem IS NOT NULL")
        )

    fact_snapshot_ids = union_all(
        history.table(table).selectExpr("snapshot_id") for table in FACT_TABLES
    )
    violation_dfs = [
        find_violations(
            "snapshot_headers", fact_snapshot_ids, {"no_facts": "NOT has_partner"}
        )
    ]
    for table in FACT_TABLES:
        table_checks = (
            _GRANT_VIOLATION_CONDITIONS if table == "snapshot_permissions" else {}
        )
        violation_dfs.append(
            find_violations(
                table, history.headers, {"no_header": "NOT has_partner", **table_checks}
            )
        )
    return union_all(violation_dfs)


def validate_history(history: History, quarantine_dir: str | None = None) -> DataFrame:
    """Copy invalid rows to ``quarantine_dir`` and count them. The history is not modified.

    Quarantined user rows retain their password hashes, so the directory needs the same access controls as the history.
    """
    quarantined_df = materialize(find_invalid_rows(history), quarantine_dir)
    return aggregate(
        quarantined_df, ["snapshot_id", "table_name", "problem"], n_rows="count(*)"
    )
