"""Render plans as scripts for review. Scripts of any length are stored in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from grantbook.functions.expressions import aggregate, text_literal
from grantbook.functions.joins import join_on

_LINE_BREAK = "\r\n"
_SCRIPT_KEYS = ("request_id", "server_name", "database_name")


def build_script_parts(plan: DataFrame, lines_per_part: int = 10_000) -> DataFrame:
    """Concatenate the statements in ``plan`` into numbered parts, counting non-``ok`` lines in ``n_problems``."""
    return aggregate(
        plan,
        [*_SCRIPT_KEYS, f"(seq - 1) div {lines_per_part} AS part"],
        text=f"listagg(statement, {text_literal(_LINE_BREAK)}) WITHIN GROUP (ORDER BY seq)",
        n_problems="count_if(status <> 'ok')",
    ).sortWithinPartitions("request_id", "part")


def assemble_scripts(parts: DataFrame) -> DataFrame:
    """Concatenate parts into one ``script`` per request and database.

    A single Spark value is limited to 2 GB; :func:`read_script` has no such limit.
    """
    continuation_parts = parts.where("part > 0")
    multipart_scripts = aggregate(
        join_on(parts, continuation_parts, ["request_id"], "semi"),
        _SCRIPT_KEYS,
        script=f"listagg(text, {text_literal(_LINE_BREAK)}) WITHIN GROUP (ORDER BY part)",
        n_problems="sum(n_problems)",
    )
    return multipart_scripts.union(
        join_on(parts, continuation_parts, ["request_id"], "anti").selectExpr(
            *_SCRIPT_KEYS, "text", "n_problems"
        )
    )


def read_script(spark: SparkSession, path: str, request_id: int) -> Iterator[str]:
    """Yield one request's script part by part from the :func:`build_script_parts` output stored at ``path``."""
    parts = spark.read.parquet(path).where(
        f"request_id = {int(request_id)} AND text IS NOT NULL"
    )
    for index, part in enumerate(
        parts.orderBy("part", "database_name").select("text").toLocalIterator()
    ):
        yield (_LINE_BREAK if index else "") + part.text
