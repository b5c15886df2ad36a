"""Helpers that build Spark SQL expression strings for ``selectExpr``, ``where`` and :func:`aggregate`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In a packed record, the escape character is followed by "e" (literal escape), "s" (separator) or "n" (null).
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
# This sequence never occurs inside a packed record, so it is safe as a record delimiter.
PACKED_RECORD_SEPARATOR = f"{_ESCAPE}r"


def name_key(name: str) -> str:
    """Normalize a name the way the server compares names: lowercase, with trailing spaces trimmed."""
    return f"lower(rtrim({name}))"


def is_blank(name: str) -> str:
    """Build a predicate that is true if the name is null, empty or only spaces."""
    return f"(coalesce(rtrim({name}), '') = '')"


def login_type_code(text: str) -> str:
    """Convert a user-supplied login type such as ``sql`` to its one-letter code, or null if null or empty."""
    return f"nullif(upper(left({text}, 1)), '')"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Build a predicate that is true if ``column`` exactly matches one of ``values``."""
    return f"{column} IN ({', '.join(map(text_literal, values))})"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"capture times have no zone, but {timestamp} has one")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def week_bucket(timestamp_expr: str) -> str:
    """Bucket a timestamp by week, for use as the join key in point-in-interval range joins."""
    return f"unix_date(to_date({timestamp_expr})) div 7"


def row_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Build a 64-bit hash of ``columns``. Spark's hash functions skip nulls, so null flags are hashed too."""
    return f"xxhash64({seed}, {', '.join(f'{column} IS NULL, {column}' for column in columns)})"


def set_fingerprint(columns: Sequence[str], condition: str = "true") -> str:
    """Build an aggregate that computes a 128-bit fingerprint of the set of rows matching ``condition``.

    It is order-independent and supports map-side aggregation, so a set of any size is fingerprinted without
    collecting it in one task. Input rows must be distinct.
    """
    hash_exprs = [
        f"bit_xor({row_hash(columns, seed)}) FILTER (WHERE {condition}) AS half{seed}"
        for seed in (1, 2)
    ]
    return f"struct({', '.join(hash_exprs)})"


def pack_columns(columns: Sequence[str]) -> str:
    """Serialize ``columns`` into one delimited string to reduce shuffle size.

    Two packed records are equal only if all of their columns are equal.
    """
    escaped_exprs = (
        f"replace(replace(string({column}), '{_ESCAPE}', '{_ESCAPE}e'), '{_SEPARATOR}', '{_ESCAPE}s')"
        for column in columns
    )
    fields = ", ".join(f"coalesce({expr}, '{_ESCAPE}n')" for expr in escaped_exprs)
    return f"concat_ws('{_SEPARATOR}', {fields})"


def unpack_columns(
    rows: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Replace ``column``, as serialized by :func:`pack_columns`, with one string column per field."""
    field_exprs = (
        f"""replace(replace(nullif(_fields[{index}], '{_ESCAPE}n'), '{_ESCAPE}s', '{_SEPARATOR}'),
                    '{_ESCAPE}e', '{_ESCAPE}') AS {name}"""
        for index, name in enumerate(field_names)
    )
    split_df = rows.selectExpr("*", f"split({column}, '{_SEPARATOR}') AS _fields")
    return split_df.selectExpr(f"* EXCEPT ({column}, _fields)", *field_exprs)


def aggregate(rows: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute each SQL aggregate in ``measures``, aliased to its keyword."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
