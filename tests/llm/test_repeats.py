"""Tests for suffix arrays and substring deduplication against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm import queries
from grantbook.llm.arrays import lengths_to_offsets
from grantbook.llm.repeats.removal import (
    find_candidate_passages,
    strip_repeated_spans,
    remove_repeats,
)
from grantbook.llm.repeats.routing import SizeLimits, route_passages
from grantbook.llm.repeats.suffix_array import (
    build_lcp_array,
    find_first_occurrences,
    build_suffix_array,
)
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
)

SMALL_SIZES = SizeLimits(shard_bytes=300, bucket_bytes=4_000, crowd_in_batch=3, crowd=5)

repetitive_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 9, b"\x00" * 11]), max_size=40
).map(b"".join)


def brute_force_remove_repeats(docs, length):
    """Yield each document's ID, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1) if doc_id is not None else []:
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, docs, length, sizes):
    result = remove_repeats(
        make_documents_df(spark, docs), length, sizes=sizes
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    )
    assert actual == Counter(brute_force_remove_repeats(docs, length))


def make_overlapping_docs(seed):
    """Generate documents that share full and partial passages, including duplicate, negative and null IDs."""
    rng = random.Random(seed)
    passage_pool = [
        generate_text(n, 25, language) for n in range(3) for language in ("aa", "cc")
    ] + ["ab" * 70, "\x00" * 80]

    def sample_fragment():
        passage = rng.choice(passage_pool)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(80) : -rng.randrange(1, 80)],
                generate_text(rng.random(), 9),
            ]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 5))) for _ in range(70)
    ] + EDGE_CASE_TEXTS * 2
    docs = [(rng.choice([None, *range(-5, 60)]), text) for text in texts]
    return docs + docs[:5]


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(repetitive_bytes.filter(len), min_size=1, max_size=8),
    st.integers(1, 30),
    st.integers(1, 300),
)
def test_finds_first_occurrence_of_each_window_across_shards(
    passages, length, shard_bytes
):
    offsets = lengths_to_offsets(list(map(len, passages)))
    seen = {}
    expected = [
        (
            seen.setdefault(passage[start : start + length], offset + start)
            if start + length <= len(passage)
            else -1
        )
        for offset, passage in zip(offsets, passages)
        for start in range(len(passage))
    ]
    text = np.frombuffer(b"".join(passages), np.uint8)
    assert (
        find_first_occurrences(text, offsets, length, shard_bytes).tolist() == expected
    )


def test_sample_corpus_deduplication_matches_brute_force(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(
        read_rows(data_dir, "documents", "doc_id", "text"), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(queries.repeated_passages(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "length, sizes", [(50, SizeLimits()), (50, SMALL_SIZES), (7, SMALL_SIZES)]
)
def test_result_is_independent_of_size_limits(spark, configure, length, sizes):
    configure(
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        7 if sizes is SMALL_SIZES else 1000,
    )
    assert_matches_brute_force(spark, make_overlapping_docs(length), length, sizes)


def test_handles_long_texts_and_high_frequency_passages(spark):
    long_text = generate_text(1, 60_000)
    shared_passage = generate_text(2, 30)
    docs = [
        (n, f"{generate_text(n, 10)} {shared_passage} {generate_text(-n - 0.5, 10)}")
        for n in range(10, 400)
    ]
    docs += [
        (1, long_text),
        (2, f"{long_text[:200_000]}!{long_text[200_000:]}"),
        (3, "ha" * 50_000),
        (4, "ha" * 50_000),
    ]
    assert_matches_brute_force(spark, docs, 50, SizeLimits())


def test_removal_requires_full_window_match_in_one_earlier_document(spark):
    text = generate_text(3, 40)
    docs = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text[30:90]),
        (4, f"[{text[:49]}]"),
        (5, f"<{text[:50]}>"),
    ]
    docs.append((6, text[130:190] * 3))
    modified_docs = remove_repeats(make_documents_df(spark, docs)).where(
        "size(removed_spans) > 0"
    )
    assert rows(modified_docs, "doc_id", "kept_bytes") == [(5, b"<>")]


def test_stripping_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared_passage = generate_text(4, 12)
    docs = [
        (1, f"é{shared_passage}é"),
        (2, f"x©{shared_passage}èy"),
        (3, f" {shared_passage}\n"),
        (4, None),
        (5, " "),
    ]
    assert rows(
        strip_repeated_spans(make_documents_df(spark, docs)), "doc_id", "text"
    ) == [docs[0], (2, "xy"), (4, None), (5, " ")]


def test_duplicate_doc_ids_do_not_fan_out_candidate_passages(spark):
    originals = [(n, generate_text(n, 40, "bb")) for n in range(100)]
    docs = (
        originals
        + [(500, text) for _, text in originals]
        + [(600, originals[0][1])] * 300
    )
    texts = make_documents_df(spark, docs).selectExpr("doc_id", "binary(text) AS bytes")
    [(n_windows,)] = rows(
        find_candidate_passages(texts, 100, SizeLimits()), "sum(length(bytes) - 99)"
    )
    assert n_windows == sum(len(text.encode()) - 99 for _, text in set(docs))


def test_routing_shuffles_only_candidates_and_does_not_split_exact_duplicates(spark):
    docs = [(n, generate_text(n, 100, "bb")) for n in range(20)] + [
        (20, generate_text(0, 100, "bb"))
    ]
    texts = make_documents_df(spark, docs).selectExpr("doc_id", "binary(text) AS bytes")
    n_windows = len(docs[0][1].encode()) - 99
    routed = route_passages(texts, 100, SizeLimits())
    assert rows(routed, "doc_id", "start", "n_windows") == [
        (0, 0, n_windows),
        (20, 0, n_windows),
    ]


def test_partition_count_scales_with_input_size(spark):
    def count_partitions(n_docs):
        docs = make_documents_df(
            spark, [(n, generate_text(n // 2, 200)) for n in range(n_docs)]
        )
        texts = docs.selectExpr("doc_id", "binary(text) AS bytes")
        return route_passages(
            texts, 50, SizeLimits(task_bytes=10_000)
        ).rdd.getNumPartitions()

    assert 8 < count_partitions(100) < count_partitions(400) / 3
