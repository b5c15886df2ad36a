"""Skew-tolerant joins for data where one snapshot, role or grantee accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook import limits
from grantbook.functions.expressions import aggregate
from grantbook.scratch import materialize


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left``, ``semi`` or ``anti`` join on the shared columns ``keys``.

    Null is meaningful in most join keys here: server-level rows have no database, and table grants have no
    column. Where null means "unknown", as for a SID, filter it out of one side first.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream depends on the join's partitioning. A plain join adjacent to an aggregation or
    another join on the same keys does not qualify, so a single task processes the hot key. To avoid this, the
    condition includes a redundant predicate unique to this join, so adjacent operators cannot share its shuffle.

    ``strategy`` is a join hint for the right side.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    plan_hash = right.semanticHash()
    predicates.append(
        f"hash({keys[0]}, '{plan_hash}') = hash({aliases[keys[0]]}, '{plan_hash}')"
    )
    condition = F.expr(" AND ".join(predicates))
    if how in ("inner", "left"):
        aliased_right = right.withColumnsRenamed(aliases)
    else:
        # AQE can split only the left side of semi and anti joins, so deduplicate the keys on the right.
        aliased_right = right.selectExpr(
            *(f"{key} AS {alias}" for key, alias in aliases.items())
        ).distinct()
    joined_df = left.join(
        aliased_right.hint(strategy) if strategy else aliased_right, condition, how
    )
    return joined_df.drop(*aliases.values()) if how in ("inner", "left") else joined_df


class LookupTable:
    """A materialized lookup table that is broadcast when small enough. Join keys must be non-null.

    By default, Spark discovers that such a table is small only after shuffling the large side too, so the size
    is measured once up front unless ``n_bytes`` is given. The table is broadcast if it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise uses a shuffle hash join via :func:`join_on`.
    The strategy is always hinted because Spark estimates from file size, which can be 100x below the in-memory size.
    """

    def __init__(self, rows: DataFrame, n_bytes: int | None = None):
        threshold = (
            rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        self._rows = rows
        self._is_small = (
            threshold >= 0
            and (_size_in_bytes(rows) if n_bytes is None else n_bytes) <= threshold
        )

    def join(
        self, left: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self._is_small:
            return left.join(F.broadcast(self._rows), list(keys), how)
        return join_on(left, self._rows, keys, how, strategy="shuffle_hash")


def lookup_join(
    left: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df).join(left, keys, how)


def _size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size in Spark's row format: 8 bytes per row and per field, plus padded variable-length data."""
    fixed_width_types = (
        "bigint",
        "int",
        "double",
        "boolean",
        "date",
        "timestamp",
        "timestamp_ntz",
    )
    length_exprs = [
        f"coalesce(octet_length(string({name})) + 7, 0)"
        for name, dtype in rows.dtypes
        if dtype not in fixed_width_types
    ]
    row_size_expr = " + ".join([f"{8 * (1 + len(rows.columns))}L", *length_exprs])
    return rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def flag_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` to ``left`` indicating whether each row has a match in ``right``."""
    right_keys = right.selectExpr(*keys, "true AS _found").distinct()
    return join_on(left, right_keys, keys, "left").selectExpr(
        "* EXCEPT (_found)", f"_found IS NOT NULL AS {flag_col}"
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, such as role members to role grants, salting the hot keys.

    Such a join can have small inputs and a huge output, which AQE does not detect as skew. Rows per key are
    therefore counted first on ``left``, which should be materialized or cheap to compute. Each hot key's rows
    are hashed into small salt buckets, and its ``right`` rows are replicated to every bucket. This keeps each
    task's output proportional to its input. Other keys are not replicated.
    """
    rows_per_bucket = limits.MAX_UNSALTED_ROWS.for_session_of(left)
    hot_keys = aggregate(
        left, keys, _chunks=f"ceil(count(*) / {rows_per_bucket})"
    ).where("_chunks > 1")
    if hot_keys.isEmpty():
        return join_on(left, right, keys)
    hot_keys = materialize(hot_keys)
    salted_left = join_on(left, hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_chunks)", "pmod(xxhash64(*), coalesce(_chunks, 1)) AS _salt"
    )
    replicated_right = join_on(right, hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_chunks)", "explode(sequence(0L, coalesce(_chunks, 1) - 1)) AS _salt"
    )
    # Force a sort-merge join: a broadcast would skip the shuffle that spreads the salt buckets across tasks.
    return join_on(salted_left.hint("merge"), replicated_right, [*keys, "_salt"]).drop(
        "_salt"
    )
