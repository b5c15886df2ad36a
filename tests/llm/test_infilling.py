"""Tests for fill-in-the-middle examples, checked against a reference that slices Python strings."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantbook.definitions import build_definition_query
from grantbook.llm import queries
from grantbook.llm.arrays import get_bytes_and_offsets
from grantbook.llm.infilling.chunks import (
    ChunkedTexts,
    SummaryCache,
    find_chunk_offsets,
)
from grantbook.llm.infilling.transformation import (
    FimSentinels,
    fill_in_middle,
    restore_text,
)
from tests.checks import assert_matches_sql, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    generate_text,
    read_rows,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
TEXTS_WITH_SENTINELS = [
    "a <P> b",
    "<S>",
    "<M><M>",
    "<<<<SSS>>>" * 9,
    "<P <S <M P> S> M>" * 9,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *TEXTS_WITH_SENTINELS,
    generate_text(1, 300_000, "cc"),
    "😀" * 5_000,
    "\n" * 5_000,
    generate_text(2, 900).replace("a ", "\n"),
]


def reference_infill(doc_id, text, unit="code_point", seed=1):
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_hash_a, split_hash_b, sample_hash, format_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if format_hash % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.sampled_from(list(UNIT_PATTERNS)),
    st.lists(
        st.tuples(st.text("aé漢😀 \n"), st.sampled_from([1, 40, 700]), st.floats(0, 1)),
        min_size=1,
        max_size=6,
    ),
)
def test_chunk_summary_offsets_match_linear_scan(unit, cases):
    texts = [text * repeats for text, repeats, _ in cases]
    cache = SummaryCache(unit, max_bytes=5_000)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    positions = [
        round(fraction * len(units))
        for units, (*_, fraction) in zip(units_per_text, cases)
    ]
    prefixes = ["".join(units[:n]) for units, n in zip(units_per_text, positions)]
    for _ in ("unknown", "remembered"):
        chunked = ChunkedTexts(pa.array(texts), cache)
        assert chunked.n_units.tolist() == list(map(len, units_per_text))
        assert list(zip(*chunked.locate(np.array(positions)))) == [
            (len(prefix.encode()), len(prefix)) for prefix in prefixes
        ]


def test_shared_passage_reuses_cached_summaries_at_any_offset():
    passage = generate_text(1, 5_000, "bb")
    cache = SummaryCache("word")
    ChunkedTexts(pa.array([passage]), cache)
    n_chunks = cache.n_summarised
    ChunkedTexts(
        pa.array(
            [
                f"{generate_text(n, n)} {passage} {generate_text(-n, n)}"
                for n in range(1, 11)
            ]
        ),
        cache,
    )
    assert (
        n_chunks > 100
        and cache.n_asked > 10 * n_chunks
        and cache.n_summarised < n_chunks + 10 * 4
    )


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 20_000), *(chr(code) * 50_000 for code in range(0, 128, 9))],
    ids=len,
)
def test_chunk_sizes_are_within_bounds(text):
    lengths = np.diff(find_chunk_offsets(*get_bytes_and_offsets(pa.array([text]))))
    assert lengths.sum() == len(text) and lengths.mean() > 100 and lengths.max() <= 2048


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_infilling_query_matches_reference(spark, data_root, tmp_path, source):
    folder = (
        str(data_root / "sf0.01")
        if source == "sample"
        else write_data_folder(tmp_path, enumerate(TEXTS * 3, -20))
    )
    expected = []
    for doc_id, text in read_rows(folder, "documents", "doc_id", "text"):
        *metadata, example = reference_infill(doc_id, text or "")
        expected.append((doc_id, *metadata, sha256(example), sha256(text or "")))
    examples_df = queries.infilling_examples(spark, folder)
    assert rows(examples_df) == sorted(expected)
    assert_matches_sql(
        examples_df, folder, build_definition_query("infilling_examples"), ["documents"]
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["word", "line"])
def test_word_and_line_units_with_null_or_duplicate_ids(spark, unit):
    docs = [
        *enumerate(TEXTS),
        (None, generate_text(3, 50)),
        (7, generate_text(4, 50)),
        (7, generate_text(4, 50)),
    ]
    actual_df = fill_in_middle(make_documents_df(spark, docs), unit, seed=5)
    columns = "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "example"
    expected = [
        (doc_id, *reference_infill(doc_id, text or "", unit, 5))
        for doc_id, text in docs
    ]
    assert sorted(map(repr, rows(actual_df, *columns))) == sorted(map(repr, expected))


def test_text_round_trips_with_custom_sentinels(spark):
    markers = FimSentinels("<|fim_prefix|>", "<|fim_suffix|>", "▷")
    examples_df = fill_in_middle(
        make_documents_df(spark, enumerate(TEXTS)),
        percent=100,
        suffix_first_percent=50,
        markers=markers,
    )
    restored_df = examples_df.withColumn(
        "restored", restore_text(F.col("example"), F.col("form"), markers)
    )
    expected = [(doc_id, text or "", not text) for doc_id, text in enumerate(TEXTS)]
    assert rows(restored_df, "doc_id", "restored", "form = 'plain'") == expected


@pytest.mark.parametrize(
    "markers",
    [("", "b", "c"), ("a", "a", "c"), ("<a>", "a", "c"), ("ab", "bc", "d"), ("||",)],
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="marker"):
        FimSentinels(*markers)
