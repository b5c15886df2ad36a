"""Train a context-tree weighting (CTW) model on every byte of a corpus.

The weights depend only on how often each byte follows each context, not on the order of the texts. Spark
therefore counts these byte n-grams and partitions them by their two most recent context bytes. Branches below
that depth are weighted locally, and only their partial sums for the top two levels are aggregated globally. A
branch stores each distinct n-gram once, so its size is bounded by the alphabet rather than the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import join_on
from grantbook.llm.arrays import get_bytes_and_offsets, find_runs
from grantbook.llm.frames import materialize
from grantbook.llm.scoring.items import ItemModel, count_items, select_most_common
from grantbook.llm.scoring.weighting import (
    BRANCH_DEPTH,
    TopLevels,
    compute_top_level_partials,
    log10_probabilities,
)

# Pads the context at the start of a text and serves as the end-of-text symbol. Never occurs in valid UTF-8.
BOUNDARY_SYMBOL = 0xFF
# At this depth a branch has at most 256 ** 3 n-grams.
MAX_DEPTH = 4


def count_ngrams(docs: DataFrame, depth: int, text_col: str = "text") -> DataFrame:
    """Count (``n``) each ASCII-lowercased n-gram (``item``): ``depth`` context bytes plus a byte or end-of-text."""
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}, got {depth}"
        )
    return count_items(docs, text_col, partial(grams_of, depth), "long")


def build_context_tree(
    counts: DataFrame, depth: int, n_common_items: int, ngrams_per_shard: int = 2**16
) -> ItemModel:
    """Build a model from materialized :func:`count_ngrams` output, weighting about ``ngrams_per_shard`` n-grams at a time."""
    n_bytes, n_distinct = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    top_levels = _aggregate_top_levels(
        _group_by_shard(counts, depth, n_distinct // ngrams_per_shard), depth
    )

    def score_distinct(query_items: DataFrame) -> DataFrame:
        ngrams = union_all([counts, query_items.selectExpr("item", "0L AS n")])
        return _score_shards(
            _group_by_shard(
                ngrams, depth, (n_distinct + query_items.count()) // ngrams_per_shard
            ),
            depth,
            top_levels,
        )

    def score_rows(df: DataFrame) -> DataFrame:
        return join_on(
            df,
            materialize(score_distinct(materialize(df.select("item").distinct()))),
            ["item"],
        )

    common_scores = materialize(
        score_distinct(select_most_common(counts, n_common_items)).drop("n")
    )
    return ItemModel(
        partial(grams_of, depth),
        score_rows,
        common_scores.toArrow().combine_chunks(),
        n_bytes,
    )


def grams_of(depth: int, texts: pa.Array) -> pa.LargeListArray:
    """Return each text's n-grams: one per byte, plus one for the end-of-text symbol."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    symbols = np.concatenate(
        [
            np.full(7, BOUNDARY_SYMBOL, dtype=np.uint8),
            np.insert(data, offsets[1:], BOUNDARY_SYMBOL),
        ]
    )
    offsets = offsets + np.arange(len(offsets))
    # Read each eight-byte window as a little-endian integer, so its last byte is the most significant.
    words = np.ndarray(len(symbols) - 7, dtype="<u8", buffer=symbols, strides=1)
    ngrams = (words >> 8 * (6 - depth)).view(np.int64)
    ngrams &= 256 ** (depth + 1) - 256
    ngrams |= symbols[7:]
    for position in range(depth - 1):
        pad_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[pad_indices] |= 256 ** (depth + 1 - position) - 256
    return pa.LargeListArray.from_arrays(offsets, ngrams)


def _group_by_shard(ngrams: DataFrame, depth: int, n_shards: int) -> GroupedData:
    """Group whole branches into shards. Repartition explicitly so Spark does not coalesce these small, CPU-heavy groups."""
    branch = F.shiftright("item", 8 * (depth + 1 - BRANCH_DEPTH))
    sharded = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(branch), F.lit(n_shards + 1))
    )
    return sharded.repartition(
        min(n_shards // 4 + 1, 256**BRANCH_DEPTH), "shard"
    ).groupBy("shard")


def _aggregate_top_levels(shards: GroupedData, depth: int) -> list[np.ndarray]:
    """Aggregate the depth-1 nodes across shards into the arrays that :class:`TopLevels` expects."""

    def compute_partials(shard: pa.Table) -> pa.Table:
        ngrams, counts, _ = _aggregate_ngrams(shard)
        levels = compute_top_level_partials(ngrams, counts, depth)
        names = ["key", "zeros", "ones", "below"]
        return pa.concat_tables(
            pa.table([level.keys, level.zeros, level.ones, level.below], names)
            for level in levels
        )

    partials = shards.applyInArrow(
        compute_partials, "key long, zeros long, ones long, below double"
    )
    nodes = aggregate(
        partials, ["key"], zeros="sum(zeros)", ones="sum(ones)", below="sum(below)"
    )
    return [values.to_numpy() for values in materialize(nodes).toArrow().columns]


def _score_shards(
    shards: GroupedData, depth: int, top_levels: list[np.ndarray]
) -> DataFrame:
    def score_shard(shard: pa.Table) -> pa.Table:
        ngrams, counts, is_queried = _aggregate_ngrams(shard)
        log10_p = log10_probabilities(
            ngrams, counts, is_queried, depth, TopLevels(*top_levels)
        )
        return pa.table(
            {"item": ngrams[is_queried], "n": counts[is_queried], "log10_p": log10_p}
        )

    return shards.applyInArrow(score_shard, "item long, n long, log10_p double")


def _aggregate_ngrams(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their counts, and a mask of those to score (marked by a zero-count row)."""
    ngrams = shard["item"].to_numpy()
    counts = shard["n"].to_numpy()
    order = np.argsort(ngrams)
    starts, _ = find_runs(ngrams[order])
    counts = counts[order]
    return (
        ngrams[order[starts]],
        np.add.reduceat(counts, starts),
        np.minimum.reduceat(counts, starts) == 0,
    )
