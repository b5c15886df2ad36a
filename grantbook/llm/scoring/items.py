"""Count and score text items for models in which a text's log probability is the sum over its items.

A model table grows with its corpus, so it is never broadcast. Each task receives only a bounded number of the
most frequent items, which cover most of every text and would be the hot keys of a join. These are scored
map-side, and all other items are shuffled to the model table. The cutoff affects performance, never the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantbook.functions.expressions import aggregate
from grantbook.llm.arrays import get_bytes_and_offsets, slice_by_size
from grantbook.llm.frames import quoted_col, look_up, materialize, sanitize_text

# Splits each text in a non-null string array into a non-empty list of items.
Splitter = Callable[[pa.Array], pa.LargeListArray]

_SPLIT_BATCH_BYTES = 2**20
# A task aggregates and flushes its buffered counts once they exceed this size.
_COUNT_BUFFER_BYTES = 2**24


@dataclass(frozen=True)
class ItemModel:
    """A model trained on ``n_items`` items.

    ``rate`` adds the training count ``n`` and the ``log10_p`` of each row's ``item``. ``common`` holds the
    ``log10_p`` of the most frequent items.
    """

    split: Splitter
    rate: Callable[[DataFrame], DataFrame]
    common: pa.Table
    n_items: int


def count_items(
    docs: DataFrame, text_col: str, splitter: Splitter, item_type: str
) -> DataFrame:
    """Return each distinct ``item`` with its corpus count ``n``, pre-aggregating in each task before the shuffle."""

    def sum_counts(count_tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(count_tables)
            .group_by("item", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in _split_batches(batches):
            buffer.append(
                pa.table(
                    splitter(batch["text"]).flatten().value_counts().flatten(),
                    ["item", "n"],
                )
            )
            if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
                yield from sum_counts(buffer).to_batches(2**16)
                buffer = []
        if buffer:
            yield from sum_counts(buffer).to_batches(2**16)

    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_partition, f"item {item_type}, n long"
    )
    return aggregate(partial_counts, ["item"], n="sum(n)")


def select_most_common(counts: DataFrame, max_items: int) -> DataFrame:
    """Return at most ``max_items`` of the most frequent items, using a threshold from a histogram of ``n``."""
    bucket_expr = F.floor(8 * F.log2("n"))
    histogram = sorted(counts.groupBy(bucket_expr).count().collect(), reverse=True)
    running_totals = np.cumsum([n_items for _, n_items in histogram])
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > max_items
        ),
        -1,
    )
    return counts.where(bucket_expr > cutoff)


def score_items(
    docs: DataFrame, models: Mapping[str, ItemModel], id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id`` and, under each model's name, a struct of ``n_items``, ``n_known``, ``log10_p``."""
    texts = docs.select(
        quoted_col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = texts.drop("text").schema.toNullable()
    for name, model in models.items():
        rare_type = (
            f"array<{from_arrow_type(model.common['item'].type).simpleString()}>"
        )
        schema = schema.add(
            name,
            schema.fromDDL(
                f"n_items long, n_known long, log10_p double, rare {rare_type}"
            ),
        )
    lookup_args = {name: (model.split, model.common) for name, model in models.items()}

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = {
            name: _CommonItemLookup(*args).score for name, args in lookup_args.items()
        }
        for batch in _split_batches(batches):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    **{name: scorer(batch["text"]) for name, scorer in scorers.items()},
                }
            )

    partial_scores = scores = materialize(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    for name, model in models.items():
        rare_scores = model.rate(
            partial_scores.selectExpr("row", f"explode({name}.rare) AS item")
        )
        rare_totals = materialize(
            aggregate(
                rare_scores,
                ["row"],
                rare_known="count_if(n > 0)",
                rare_log10_p="sum(log10_p)",
            )
        )
        total_sql = f"""named_struct('n_items', {name}.n_items, 'n_known', {name}.n_known + coalesce(rare_known, 0),
                                 'log10_p', {name}.log10_p + coalesce(rare_log10_p, 0))"""
        scores = (
            look_up(scores, rare_totals, "row")
            .withColumn(name, F.expr(total_sql))
            .drop("rare_known", "rare_log10_p")
        )
    return scores.drop("row")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(
                get_bytes_and_offsets(batch["text"])[1], _SPLIT_BATCH_BYTES
            )
        )


class _CommonItemLookup:
    """Hash index of a model's ``common`` items. Built once per task, as that costs more than scoring a batch."""

    def __init__(self, splitter: Splitter, common: pa.Table):
        self._split = splitter
        self._items = _as_index(common["item"])
        # Lookup misses return index -1, which selects the trailing zero.
        self._log10_p = np.append(common["log10_p"].to_numpy(), 0.0)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's item count, the totals over its common items, and its remaining ``rare`` items."""
        items_by_text = self._split(texts)
        items = items_by_text.flatten()
        offsets = items_by_text.offsets.to_numpy()
        indices = self._places_of(items)
        n_items = np.diff(offsets)
        log10_p = np.add.reduceat(self._log10_p.take(indices), offsets[:-1])
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        rare_items = pa.ListArray.from_arrays(rare_offsets, items.take(rare_positions))
        return pa.StructArray.from_arrays(
            [n_items, n_items - np.diff(rare_offsets), log10_p, rare_items],
            ["n_items", "n_known", "log10_p", "rare"],
        )

    def _places_of(self, items: pa.Array) -> np.ndarray:
        if pa.types.is_integer(items.type):
            return self._items.get_indexer(_as_index(items))
        # Dictionary-encode so that only the batch's distinct strings are converted to Python objects.
        encoded = items.dictionary_encode()
        return self._items.get_indexer(_as_index(encoded.dictionary)).take(
            encoded.indices.to_numpy()
        )


def _as_index(items: pa.Array | pa.ChunkedArray) -> pd.Index:
    values = items.to_numpy(zero_copy_only=False)
    return pd.Index(values, dtype=values.dtype, copy=False)
