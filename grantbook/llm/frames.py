"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.joins import join_on
from grantbook.llm.sessions import with_tuned_session
from grantbook.scratch import scratch_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def to_utf8_bytes(name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit("")).cast("binary")


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def wrap_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols`` and rename the input columns by position to avoid name collisions."""
    return rows.select("*", *temp_cols.values()).toDF(
        *(f"input_{i}" for i in range(len(rows.columns))), *temp_cols
    )


def get_wrapped_name(rows: DataFrame, name: str) -> str:
    """Return the positional name that :func:`wrap_columns` gives a column of ``rows``."""
    return f"input_{rows.columns.index(name)}"


def unwrap_columns(
    wrapped_df: DataFrame, rows: DataFrame, **results: Column
) -> DataFrame:
    """Restore the columns of ``rows`` from ``wrapped_df`` and add ``results``, replacing columns of the same name."""
    input_cols = [
        F.col(f"input_{i}").alias(name)
        for i, name in enumerate(rows.columns)
        if name.lower() not in results
    ]
    return wrapped_df.select(
        *input_cols, *(value.alias(name) for name, value in results.items())
    )


def look_up(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have at most one row per join key. Skewed keys are split."""
    return join_on(rows, lookup_df, keys, "left")


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new ``path`` or the checkpoint directory, release upstream shuffles and read it back."""
    path = path or scratch_path(rows.sparkSession)
    with_tuned_session(rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` on a narrow auxiliary table, writing at most one file per cluster core.

    Uses repartition because coalesce would run many partitions of a join in one task, which holds every
    partition's hash table until it finishes and cannot spill them.
    """
    return materialize(
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def spread(rows: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` using the session's shuffle partition count, or ``min_partitions`` if larger."""
    has_enough_partitions = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        >= min_partitions
    )
    return (
        rows.repartition(*keys)
        if has_enough_partitions
        else rows.repartition(min_partitions, *keys)
    )
