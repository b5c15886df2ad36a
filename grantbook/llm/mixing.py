"""Mix sources to target weights by systematic sampling (Madow, 1949).

Within a source, the cumulative sum of expected copy counts, shifted by one random offset, assigns each document
an interval. A document is emitted once per integer in its interval, so its copy count is always the expected
value rounded up or down, and each source's total is off by less than one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on, lookup_join
from grantbook.functions.numbering import number_rows
from grantbook.llm.frames import (
    WORD_PATTERN,
    to_utf8_bytes,
    quoted_col,
    materialize,
    sanitize_text,
    unwrap_columns,
    wrap_columns,
)

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so rounding errors cannot give a document an extra copy.
_COPIES_TYPE = "decimal(20, 14)"
_SLICE_KEYS = ["key", "slice"]
# A slice is skewed if its row count exceeds this multiple of the target row count.
_SLICE_SKEW_FACTOR = 4


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Sources missing from ``weights`` are not sampled."""
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), value)
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [F.asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight",
            F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)],
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scale: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    slice_rows: int = 2048,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``scale`` times the corpus word count is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source's word count, and the excess is redistributed to the others by weight. Adds
    ``size`` (the document's word count), ``source_size``, ``target``, ``copies``, and ``taken`` (copies times size).

    Null or blank text has size 0, and null is treated as its own source. Sources with no words or no positive
    weight are not sampled. Duplicate rows and rows with a null id count as separate documents. Sampling depends
    only on ``seed``, ids, sources and texts. Output columns overwrite input columns of the same name.

    Each source is hash-partitioned into slices of about ``slice_rows`` rows to avoid summing it in a single task,
    and slices skewed by duplicate rows are split further. Rows within a slice are sorted by size, so long and
    short documents are sampled proportionally.
    """
    if scale < 0 or max_repeats < 0:
        raise ValueError("scale and max_repeats must not be negative")
    wrapped_docs = wrap_columns(
        docs,
        # The struct is never null, so it works as a join key even when the source is null.
        key=F.struct(quoted_col(source_col).alias("source")),
        size=F.regexp_count(sanitize_text(text_col), F.lit(WORD_PATTERN)).cast("long"),
        lot=F.xxhash64(F.lit(seed), quoted_col(id_col), to_utf8_bytes(text_col)),
    )
    totals = aggregate(
        wrapped_docs,
        ["key"],
        source_size="sum(size)",
        n_slices=f"ceil(count(*) / {slice_rows})",
    )
    sources = materialize(weight_fn(totals.withColumn("source", F.col("key.source"))))
    sources = sources.withColumn(
        "target", _compute_target_words(sources, scale, max_repeats)
    ).selectExpr(
        *("key", "source_size", "n_slices", "target"),
        f"CAST(least(coalesce(try_divide(target, source_size), 0), {max_repeats}D) AS {_COPIES_TYPE}) AS expected",
        f"CAST(pmod(xxhash64({seed}, key), 1000000000) / 1000000000 AS {_COPIES_TYPE}) AS offset",
    )
    sliced_docs = lookup_join(wrapped_docs, sources, ["key"]).withColumn(
        "slice", F.pmod("lot", "n_slices")
    )
    prefix_sums = _with_prefix_sums(sliced_docs, slice_rows)
    copies = F.expr(
        "CAST(floor(offset + reached) - floor(offset + reached - expected) AS long)"
    )
    output_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unwrap_columns(
        prefix_sums, docs, **output_cols, copies=copies, taken=copies * F.col("size")
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scale: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by :func:`plan_mix`."""
    wrapped_docs = wrap_columns(
        docs,
        doc_id=quoted_col(id_col),
        source=quoted_col(source_col),
        text=quoted_col(text_col),
    )
    plan = plan_mix(wrapped_docs, weight_fn, scale, max_repeats, seed)
    return unwrap_columns(
        plan.selectExpr("*", "explode(array_repeat(0, int(copies)))"), docs
    )


def _compute_target_words(
    sources: DataFrame, scale: float, max_repeats: float
) -> Column:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        n_capped, next_words_per_weight = sources.select(
            F.count_if(is_capped), F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped <= prev_n_capped or next_words_per_weight is None:
            return F.least(weight * words_per_weight, max_words)
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _with_prefix_sums(sliced_docs: DataFrame, slice_rows: int) -> DataFrame:
    """Add ``reached``, the inclusive prefix sum of ``expected`` copies within each source."""
    slice_offsets = _compute_slice_offsets(sliced_docs)
    skewed_slices = slice_offsets.where(f"n_rows > {_SLICE_SKEW_FACTOR * slice_rows}")
    if not skewed_slices.isEmpty():
        resliced_docs = _split_slices(
            join_on(sliced_docs, skewed_slices, _SLICE_KEYS, "semi"), slice_rows
        )
        sliced_docs = join_on(
            sliced_docs, skewed_slices, _SLICE_KEYS, "anti"
        ).unionByName(resliced_docs)
        slice_offsets = _compute_slice_offsets(sliced_docs)
    # Slices are balanced, so the join and the window can safely share one shuffle.
    window_spec = "PARTITION BY key, slice ORDER BY size, lot ROWS UNBOUNDED PRECEDING"
    return sliced_docs.join(slice_offsets, _SLICE_KEYS).selectExpr(
        "*", f"start + sum(expected) OVER ({window_spec}) AS reached"
    )


def _compute_slice_offsets(sliced_docs: DataFrame) -> DataFrame:
    """Return each slice's ``n_rows`` and ``start``, the sum of expected copies in its source's preceding slices."""
    running_total = "CAST(sum(total) OVER (PARTITION BY key ORDER BY slice ROWS UNBOUNDED PRECEDING) AS decimal(32, 14))"
    totals = aggregate(
        sliced_docs, _SLICE_KEYS, n_rows="count(*)", total="sum(expected)"
    )
    return materialize(
        totals.selectExpr(*_SLICE_KEYS, "n_rows", f"{running_total} - total AS start")
    )


def _split_slices(sliced_docs: DataFrame, slice_rows: int) -> DataFrame:
    """Split slices into chunks of ``slice_rows`` rows by row number, since hashing cannot separate duplicates."""
    with_tiebreaker = sliced_docs.withColumn("tie", F.monotonically_increasing_id())
    numbered = number_rows(
        with_tiebreaker, _SLICE_KEYS, ["size", "lot", "tie"], "place"
    )
    new_slice_id = F.expr(f"slice + n_slices * ((place - 1) div {slice_rows})")
    return numbered.withColumn("slice", new_slice_id).drop("tie", "place")
