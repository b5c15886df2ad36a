"""Split a table into consecutive batches to load a backlog in multiple commits."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame


def build_range_predicates(df: DataFrame, column: str, n_batches: int) -> list[str]:
    """Build predicates that split ``df`` into ascending ranges of an integer ``column`` with similar row counts.

    Every value matches exactly one predicate, and the predicates can be pushed down to Parquet.
    """
    if n_batches < 1:
        raise ValueError(f"batches must be at least 1, got {n_batches}")
    percentiles = ", ".join(f"{index / n_batches}D" for index in range(n_batches))
    boundaries = (
        df.selectExpr(f"percentile_approx({column}, array({percentiles}))").first()[0]
        or [0] * n_batches
    )
    boundary_predicates = [
        "true",
        *(f"{column} > {boundary}L" for boundary in boundaries[1:]),
        "false",
    ]
    return [
        f"({above_lower}) AND NOT ({above_upper})"
        for above_lower, above_upper in pairwise(boundary_predicates)
    ]
