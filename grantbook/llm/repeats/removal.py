"""Remove substrings that already occur in an earlier document, following Lee et al., "Deduplicating Training
Data Makes Language Models Better" (2022).

Passages that may share a window are routed to the same bucket. Each bucket is split into shards, each shard
gets a suffix array and an LCP array, and the shards are merged by binary search. The number of buckets
grows with the corpus while their size stays constant, so the job scales linearly. Every removal is verified
by an exact byte comparison.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import join_on
from grantbook.llm.frames import (
    WORD_PATTERN,
    to_utf8_bytes,
    quoted_col,
    look_up,
    spread,
    materialize,
    unwrap_columns,
    wrap_columns,
    get_wrapped_name,
)
from grantbook.llm.repeats import passages as tasks
from grantbook.llm.repeats.passages import (
    ECHO,
    FIRST,
    CLASSIFIED_PASSAGE_SCHEMA,
    PASSAGE_SCHEMA,
    REPEAT,
    find_repeats_in_bucket,
)
from grantbook.llm.repeats.routing import SizeLimits, route_passages

_TEXT_KEY = ("doc_id", "text_hash")


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Substrings are compared as unmodified UTF-8 input bytes and never cross document boundaries. Adds:

    - ``removed_spans``: the sorted maximal removed spans, as byte offsets ``start`` and ``end`` (exclusive);
    - ``kept_bytes``: the remaining bytes, which may include partial characters.

    Nothing is removed from null or empty texts or those shorter than ``length``, and repetition within a text
    does not count. Ids are integers. Rows with equal ids are not deduplicated against each other, and rows with
    a null id are excluded from matching. Input columns with the same names as the outputs are overwritten.
    """
    deduplicated = _remove_spans(
        F.col(get_wrapped_name(docs, text_col)), F.col("spans"), whole_characters=False
    )
    with_spans = _with_repeated_spans(docs, length, id_col, text_col, sizes)
    return unwrap_columns(
        with_spans,
        docs,
        removed_spans=F.coalesce("spans", F.array()),
        kept_bytes=F.coalesce(deduplicated, F.lit(b"")),
    )


def strip_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Strip the spans found by :func:`remove_repeats` from the text column, without adding columns.

    Spans are expanded to character boundaries to keep the UTF-8 valid. Rows that stripping leaves with no words are dropped.
    """
    wrapped_col = get_wrapped_name(docs, text_col)
    deduplicated = _remove_spans(
        F.col(wrapped_col), F.col("spans"), whole_characters=True
    ).cast("string")
    stripped_docs = _with_repeated_spans(
        docs, length, id_col, text_col, sizes
    ).withColumn(wrapped_col, deduplicated)
    return unwrap_columns(
        stripped_docs.where(F.isnull("spans") | F.col(wrapped_col).rlike(WORD_PATTERN)),
        docs,
    )


def _with_repeated_spans(
    docs: DataFrame, length: int, id_col: str, text_col: str, sizes: SizeLimits
) -> DataFrame:
    if length < 1:
        raise ValueError(f"length must be at least 1, got {length}")
    doc_id = quoted_col(id_col).cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"), to_utf8_bytes(text_col).alias("bytes")
    ).where("doc_id IS NOT NULL")
    passages = find_candidate_passages(texts, length, sizes)
    spans = materialize(
        _merge_overlapping_runs(_find_repeated_runs(passages, length, sizes))
    )
    return look_up(
        wrap_columns(
            docs, doc_id=doc_id, text_hash=F.xxhash64(to_utf8_bytes(text_col))
        ),
        spans,
        *_TEXT_KEY,
    )


def find_candidate_passages(
    texts: DataFrame, length: int, sizes: SizeLimits
) -> DataFrame:
    """Return the passages of ``texts`` (``doc_id``, ``bytes``) that may occur elsewhere. Duplicate rows count once."""
    keyed_texts = _assign_unique_ids(texts).where(f"length(bytes) >= {length}")
    routed = route_passages(
        keyed_texts.selectExpr("name AS doc_id", "bytes"), length, sizes
    )
    spans = materialize(
        aggregate(
            routed,
            ["doc_id AS name"],
            stretches="collect_list(struct(start, n_windows, route))",
        )
    )
    with_spans = join_on(keyed_texts, spans, ["name"]).withColumn(
        "text_hash", F.xxhash64("bytes")
    )
    return materialize(
        with_spans.mapInArrow(partial(tasks.cut_out, length, sizes), PASSAGE_SCHEMA)
    )


def _assign_unique_ids(texts: DataFrame) -> DataFrame:
    """Give each distinct row a surrogate key, ``name``, so that grouping by it does not mix different texts.

    Ids that are already unique are reused as the key. Only rows with duplicate ids are shuffled and hashed.
    """
    keyed_texts = texts.withColumn("name", F.col("doc_id"))
    duplicate_ids = materialize(
        aggregate(texts, ["doc_id"], n_rows="count(*)").where("n_rows > 1")
    )
    if duplicate_ids.isEmpty():
        return keyed_texts
    rekeyed = (
        join_on(texts, duplicate_ids, ["doc_id"], "semi")
        .distinct()
        .withColumn("name", F.xxhash64("doc_id", "bytes"))
    )
    return join_on(keyed_texts, duplicate_ids, ["doc_id"], "anti").unionByName(
        materialize(rekeyed)
    )


def _find_repeated_runs(
    passages: DataFrame, length: int, sizes: SizeLimits
) -> DataFrame:
    """Return the runs of windows that also occur in an earlier document.

    Passages with hot anchors would overflow any bucket, so they are sorted to colocate similar passages and
    deduplicated locally. Only each window's first local occurrence is compared with the rest of the corpus.
    """
    sort_keys = [F.xxhash64(F.substring("bytes", 1, length)), "doc_id", "start"]
    hot_passages = (
        passages.where("route IS NULL")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    classified = materialize(
        hot_passages.mapInArrow(
            partial(tasks.judge_neighbours, length, sizes), CLASSIFIED_PASSAGE_SCHEMA
        )
    )
    first_occurrences, self_repeats, local_repeats = (
        classified.where(f"verdict = {label}").drop("verdict")
        for label in (FIRST, ECHO, REPEAT)
    )
    global_repeats = _find_repeats_by_bucket(
        passages.where("route IS NOT NULL").unionByName(first_occurrences),
        length,
        sizes,
    )
    if self_repeats.isEmpty():
        return union_all([local_repeats, global_repeats])

    # An ECHO window is a repeat if its first occurrence is. Use that occurrence as a proxy for the earlier document.
    proxies = join_on(
        global_repeats.where("route IS NULL"), self_repeats, ["doc_id"], "semi"
    ).selectExpr(
        "doc_id - 1 AS doc_id",
        "CAST(NULL AS long) AS text_hash",
        "xxhash64(doc_id) AS route",
        "start",
        "bytes",
    )
    proxy_matches = _find_repeats_by_bucket(
        self_repeats.withColumn("route", F.xxhash64("doc_id")).unionByName(proxies),
        length,
        sizes,
    )
    return union_all(
        [local_repeats, global_repeats, proxy_matches.where("text_hash IS NOT NULL")]
    )


def _find_repeats_by_bucket(
    passages: DataFrame, length: int, sizes: SizeLimits
) -> DataFrame:
    shuffle_bytes_sql = (
        f"if(route IS NULL, (length(bytes) - {length} + 1L) * {length}, length(bytes))"
    )
    n_buckets = (
        passages.selectExpr(f"coalesce(sum({shuffle_bytes_sql}), 0)").first()[0]
        // sizes.bucket_bytes
        + 1
    )

    def find_repeats(bucket: pa.Table) -> pa.Table:
        return find_repeats_in_bucket(bucket, length, sizes)

    bucketed = passages.mapInArrow(
        partial(tasks.deal, length, n_buckets, sizes),
        f"bucket long, passages array<struct<{PASSAGE_SCHEMA}>>",
    )
    partitioned = spread(
        bucketed, n_buckets * sizes.bucket_bytes // sizes.task_bytes, "bucket"
    )
    return materialize(
        partitioned.groupBy("bucket")
        .applyInArrow(find_repeats, CLASSIFIED_PASSAGE_SCHEMA)
        .drop("verdict")
    )


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``runs`` into a sorted list of ``spans`` per text."""
    window_sql = f"PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_span_ids = (
        runs.selectExpr(*_TEXT_KEY, "start", "start + length(bytes) AS end")
        .distinct()
        .selectExpr(
            "*", f"start > max(end) OVER ({window_sql} 1 PRECEDING) AS follows_gap"
        )
        .selectExpr(
            "*", f"count_if(follows_gap) OVER ({window_sql} CURRENT ROW) AS span"
        )
    )
    spans = aggregate(
        with_span_ids, [*_TEXT_KEY, "span"], start="min(start)", end="max(end)"
    )
    return aggregate(
        spans, _TEXT_KEY, spans="sort_array(collect_list(struct(start, end)))"
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Only texts that have spans are sent to the Python UDF."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            (
                _remove_byte_spans(data.as_py(), row_spans.as_py(), whole_characters)
                for data, row_spans in pairs
            ),
            pa.binary(),
        )

    data = text.cast("string").cast("binary")
    # Marked nondeterministic only to stop the optimiser from evaluating the UDF for both a filter and the output.
    return F.coalesce(
        remove_spans_udf.asNondeterministic()(F.when(spans.isNotNull(), data), spans),
        data,
    )


def _remove_byte_spans(
    data: bytes | None, spans: list[dict] | None, whole_characters: bool
) -> bytes | None:
    if data is None:
        return None

    def align_to_char_boundary(offset: int, step: int) -> int:
        while (
            whole_characters and 0 < offset < len(data) and data[offset] & 0xC0 == 0x80
        ):
            offset += step
        return offset

    slice_starts = [0, *(align_to_char_boundary(span["end"], 1) for span in spans)]
    slice_ends = [
        *(align_to_char_boundary(span["start"], -1) for span in spans),
        len(data),
    ]
    return b"".join(data[start:end] for start, end in zip(slice_starts, slice_ends))
