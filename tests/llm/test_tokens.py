"""Tests for token counting and encoding against SentencePiece and Hugging Face tokenizers."""

import base64
import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantbook.llm import queries
from grantbook.llm.tokens import counting, encoding
from grantbook.llm.tokens.counting import count_tokens, count_symbols_after_merges
from grantbook.llm.tokens.encoding import decode, encode, encode_and_decode
from grantbook.llm.tokens.merges import MergeTable, merge_sequences
from grantbook.llm.tokens.pairs import PairTable
from grantbook.llm.tokens.piece_model import PieceModel
from grantbook.llm.tokens.vocabulary import Vocabulary
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    generate_text,
    read_rows,
)

LONG_TEXTS = [
    generate_text(1, 200_000),
    "a" * 30_000,
    " " * 10_000,
    generate_text(2, 3_000).replace(" ", ""),
    "=-" * 5_000,
]
TEXTS = EDGE_CASE_TEXTS + LONG_TEXTS

symbols = st.integers(0, 3)
merge_rules = st.dictionaries(
    st.tuples(symbols, symbols), st.tuples(st.integers(0, 4), symbols)
)


def reference_bpe_merge(sequence, rules):
    while candidates := [
        (rules[pair][0], pos)
        for pos, pair in enumerate(zip(sequence, sequence[1:]))
        if pair in rules
    ]:
        _, pos = min(candidates)
        sequence = [
            *sequence[:pos],
            rules[sequence[pos], sequence[pos + 1]][1],
            *sequence[pos + 2 :],
        ]
    return sequence


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sample", "odd"])
def data(request, data_root, tmp_path):
    return (
        str(data_root / "sf0.001")
        if request.param == "sample"
        else write_data_folder(tmp_path, enumerate(TEXTS))
    )


@settings(deadline=None, database=None)
@given(
    merge_rules,
    st.lists(st.lists(symbols, min_size=1, max_size=40), min_size=1),
    st.sampled_from([1, 20]),
)
def test_tree_and_vectorized_bpe_merge_leftmost_lowest_rank_pair_first(
    rules, sequences, n_copies
):
    expected = [
        reference_bpe_merge(sequence, rules) for sequence in sequences
    ] * n_copies
    symbol_ids = np.concatenate(sequences * n_copies).astype(np.int32)
    lengths = np.array(list(map(len, sequences)) * n_copies)

    merged, merged_lengths = merge_sequences(symbol_ids, lengths, MergeTable(rules))
    assert merged.tolist() == sum(expected, []) and merged_lengths.tolist() == list(
        map(len, expected)
    )
    assert count_symbols_after_merges(
        symbol_ids, lengths, PairTable(rules)
    ).tolist() == list(map(len, expected))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("aab", min_size=2, max_size=4), st.integers(0, 3), min_size=3
    ),
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab", "a" * 9]), min_size=1).map("".join),
        min_size=1,
    ),
)
def test_vectorized_bpe_preserves_merge_order_for_arbitrary_ranks(ranks, texts):
    ids = {piece: symbol for symbol, piece in enumerate(["a", "b", *ranks])}
    rules = {
        (ids[a], ids[b]): (ranks[a + b], ids[a + b])
        for a in ids
        for b in ids
        if a + b in ranks
    }
    sequences = [list(map(ids.get, text)) for text in texts]
    counts = count_symbols_after_merges(
        np.concatenate(sequences), np.array(list(map(len, texts))), PairTable(rules)
    )
    assert counts.tolist() == [
        len(reference_bpe_merge(sequence, rules)) for sequence in sequences
    ]


@pytest.fixture(scope="module")
def piece_model():
    return PieceModel(queries.tokenizer_path(queries.COUNTING_MODEL))


@pytest.mark.parametrize("kind", ["base64", "prose", "rule", "spaces", "period"])
def test_merge_passes_are_bounded_for_megabyte_pre_token(
    piece_model, monkeypatch, kind
):
    text = {
        "base64": base64.b64encode(random.Random(1).randbytes(750_000)).decode(),
        "prose": generate_text(1, 170_000).replace(" ", ""),
        "rule": "x" + "=" * 1_000_003,
        "spaces": " " * 1_000_003 + "word",
        "period": "=-" * 250_000 + "the" * 170_000,
    }[kind]
    pass_sizes = []
    original_next_merges = counting._next_merges
    monkeypatch.setattr(
        counting,
        "_next_merges",
        lambda *args: pass_sizes.append(len(args[1])) or original_next_merges(*args),
    )
    symbol_ids = piece_model.symbol_of_code_point[
        list(map(ord, piece_model.normalise(text)))
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.COUNTING_MODEL)
    )
    assert count_symbols_after_merges(
        symbol_ids, np.array([len(symbol_ids)]), piece_model.pairs
    ).tolist() == [len(reference_tokenizer.encode(text))]
    assert len(pass_sizes) < 200 and sum(pass_sizes) < 40 * len(symbol_ids)


def test_token_counts_match_sentencepiece(spark, data):
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.COUNTING_MODEL)
    )
    texts = sorted(
        (doc_id, text or "")
        for doc_id, text in read_rows(data, "documents", "doc_id", "text")
    )
    counts = [
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert rows(queries.token_counts(spark, data)) == [
        (*row, row[2] > 4096) for row in counts
    ]


def test_token_counts_are_independent_of_batch_size(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model_path = queries.tokenizer_path(queries.COUNTING_MODEL)
    assert rows(count_tokens(docs, model_path, batch_bytes=1)) == rows(
        count_tokens(docs, model_path)
    )


def test_token_ids_and_decoded_texts_match_hf_tokenizers(spark, data):
    reference_tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    expected = []
    for doc_id, text in read_rows(data, "documents", "doc_id", "text"):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert rows(queries.token_round_trip(spark, data)) == sorted(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unicode_bmp_and_emoji_encodings_match_hf_tokenizers(spark, name):
    characters = [
        chr(code_point)
        for code_point in [
            *range(0xD800),
            *range(0xE000, 0x10000),
            *range(0x1F000, 0x1FC00),
        ]
    ]
    texts = [
        f"a{character}b {character}{character}̣́ 1{character}."
        for character in characters
    ]
    path = queries.tokenizer_path(name)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = rows(
        encode(make_documents_df(spark, enumerate(texts)), Vocabulary(path)),
        "doc_id",
        "token_ids",
    )
    assert [
        text
        for text, (_, ids), reference in zip(texts, actual, expected, strict=True)
        if ids != reference.ids
    ] == []


def test_byte_level_bpe_round_trip_is_lossless(spark):
    vocabulary = Vocabulary(queries.tokenizer_path("byte_bpe_50k.json"))
    decoded = decode(
        encode(make_documents_df(spark, enumerate(TEXTS)), vocabulary, batch_bytes=100),
        vocabulary,
    )
    assert rows(decoded, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in enumerate(TEXTS)
    ]


def test_duplicate_texts_are_encoded_once(spark, monkeypatch):
    def encode_with_duplicate_check(
        texts, vocabulary, encode_batch=encoding._encode_batch
    ):
        if len(texts.unique()) < len(texts):
            raise ValueError("a text is encoded twice")
        return encode_batch(texts, vocabulary)

    vocabulary = Vocabulary(queries.tokenizer_path("byte_bpe_50k.json"))
    monkeypatch.setattr(encoding, "_encode_batch", encode_with_duplicate_check)
    docs = [(n, generate_text(n // 3, 20)) for n in range(30)]
    assert (
        rows(
            encode_and_decode(make_documents_df(spark, docs), vocabulary),
            "doc_id",
            "decoded",
        )
        == docs
    )


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(spark):
    vocabulary = Vocabulary(queries.tokenizer_path("byte_bpe_50k.json"))
    letter_id = int(vocabulary.inner_symbol[ord("a")])
    lead_byte_id = int(vocabulary.inner_symbol[0xC3])
    input_rows = [
        (1, None),
        (2, []),
        (3, [letter_id, None, -5, 10**6, letter_id]),
        (4, [lead_byte_id, letter_id]),
    ]
    decoded = decode(
        spark.createDataFrame(input_rows, "id int, token_ids array<int>"), vocabulary
    )
    assert rows(decoded, "id", "decoded") == [(1, ""), (2, ""), (3, "aa"), (4, "�a")]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(
        Path(queries.tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Vocabulary(str(tmp_path / "other.json"))
