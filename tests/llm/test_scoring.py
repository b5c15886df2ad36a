"""Tests for text scoring against an exact-arithmetic context tree and a unigram reference model."""

import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from grantbook.llm import queries
from grantbook.llm.frames import materialize
from grantbook.llm.scoring.context_tree import (
    build_context_tree,
    count_ngrams,
    grams_of,
)
from grantbook.llm.scoring.items import score_items
from grantbook.llm.scoring.likelihood import TextModel, fit_text_model, score_texts
from grantbook.llm.scoring.words import tokens_of
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
)

TRAINING_TEXTS = [
    generate_text(1, 25),
    generate_text(2, 6, "cc"),
    "Ab" * 150,
    "",
    None,
    "k",
    "k",
]
HELD_OUT_TEXTS = [generate_text(3, 5).upper(), "ab😀", "\x00z"]


def bits_with_context(text, depth):
    """Yield (context, bit) for each bit of the text and its end marker.

    The context is the current byte's bit prefix, then the previous `depth` bytes, most recent first.
    """
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            ((bits[:n], *data[pos - depth : pos][::-1]), int(bits[n])) for n in range(8)
        )


class ReferenceContextTree:
    """Reference implementation of the standard context tree weighting (CTW) recursion.

    A bit's probability is the ratio of the root's weighted probability with and without that bit added.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.children = defaultdict(set)
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated = defaultdict(lambda: Fraction(1))
        for leaf, bit in (
            observation
            for text in texts
            for observation in bits_with_context(text, depth)
        ):
            for node in (leaf[:n] for n in range(1, depth + 2)):
                self.estimated[node] *= self.chance(node, bit)
                self.counts[node][bit] += 1
                self.children[node[:-1]].add(node)
        self.weighted = cache(self.weighted)

    def chance(self, node, bit):
        return (self.counts[node][bit] + Fraction(1, 2)) / (sum(self.counts[node]) + 1)

    def weighted(self, node, leaf=(), bit=0):
        node_prob = self.estimated[node] * (self.chance(node, bit) if leaf else 1)
        if len(node) > self.depth:
            return node_prob
        path_child = leaf[: len(node) + 1]
        off_path_prob = math.prod(
            self.weighted(child) for child in self.children[node] - {path_child}
        )
        return (
            node_prob
            + off_path_prob * (self.weighted(path_child, leaf, bit) if leaf else 1)
        ) / 2

    def log10_p(self, text):
        bit_counts = Counter(bits_with_context(text, self.depth)).items()
        return sum(
            n * math.log10(self.weighted(leaf[:1], leaf, bit) / self.weighted(leaf[:1]))
            for (leaf, bit), n in bit_counts
        )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_tokenizer_splits_on_ascii_whitespace():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert tokens_of(pa.array(texts)).to_pylist() == [
        [(token or b"").decode() for token in tokenize(text)] for text in texts
    ]


@pytest.mark.parametrize(
    "depth, common_items, shard_grams", [(2, 0, 10**6), (3, 10**6, 10**6), (4, 20, 30)]
)
def test_scores_match_reference_context_tree(spark, depth, common_items, shard_grams):
    counts = materialize(
        count_ngrams(make_documents_df(spark, enumerate(TRAINING_TEXTS)), depth)
    )
    tree = build_context_tree(counts, depth, common_items, shard_grams)
    scored = score_items(
        make_documents_df(spark, enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS)),
        {"tree": tree},
        "doc_id",
        "text",
    )
    reference_tree = ReferenceContextTree(TRAINING_TEXTS, depth)
    assert len(tree.common) <= common_items
    assert [row[1] for row in rows(scored, "id", "tree.log10_p")] == pytest.approx(
        list(map(reference_tree.log10_p, TRAINING_TEXTS + HELD_OUT_TEXTS)), rel=1e-9
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    tree = fit_text_model(
        make_documents_df(spark, [(1, generate_text(1, 100_000))])
    ).tree
    contexts = np.unique(
        grams_of(4, pa.array([generate_text(2, 3) + "?!"])).flatten().to_numpy() >> 8
    )
    ngrams = spark.createDataFrame(
        pa.table({"item": (contexts[:, None] << 8 | np.arange(256)).ravel()})
    )
    probs_by_context = (
        tree.rate(ngrams)
        .selectExpr("shiftright(item, 8) AS context", "pow(10, log10_p) AS p")
        .groupBy("context")
    )
    assert [total for _, total in rows(probs_by_context.sum("p"))] == pytest.approx(
        [1] * len(contexts)
    )


def test_likelihoods_match_unigram_reference_and_beat_zlib_on_held_out_texts(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    texts = dict(sorted(read_rows(data_dir, "documents", "doc_id", "text")))
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not is_held_out[doc_id]
        for token in tokenize(text)
    )
    n_tokens = counts.total()
    smoothed_total = n_tokens + 0.5 * (len(counts) + 1)

    actual = rows(queries.text_likelihoods(spark, data_dir))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            is_held_out[doc_id],
            len(tokenize(text)),
            sum(map(counts.__contains__, tokenize(text))),
            n_tokens,
        )
        for doc_id, text in texts.items()
    ]
    unigram_scores = [
        sum(
            math.log10((counts[token] + 0.5) / smoothed_total)
            for token in tokenize(text)
        )
        for text in texts.values()
    ]
    assert [row[5] for row in actual] == pytest.approx(unigram_scores, rel=1e-9)
    held_out_rows = [row for row in actual if row[1]]
    compressed = zlib.compress(
        "".join(texts[row[0]] for row in held_out_rows).encode().lower(), 9
    )
    assert -sum(row[6] for row in held_out_rows) / math.log10(256) < 0.85 * len(
        compressed
    )


def test_scores_are_independent_of_common_item_limit_and_penalize_scrambled_text(
    spark, tmp_path
):
    training_docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000), "x" * 100_000])
    )
    fluent_text = generate_text(2, 300)
    docs = [
        (1, fluent_text),
        (1, fluent_text),
        (None, re.sub("(.)(.)", r"\2\1", fluent_text)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    models = fit_text_model(
        training_docs, folder=str(tmp_path), common_items=5
    ), TextModel.load(spark, str(tmp_path), 10**6)
    shuffle_scores, in_memory_scores = (
        rows(score_texts(make_documents_df(spark, docs), model)) for model in models
    )
    assert sum(shuffle_scores, ()) == pytest.approx(sum(in_memory_scores, ())) and len(
        in_memory_scores
    ) == len(docs)
    assert (
        in_memory_scores[0][2] > 2 * in_memory_scores[1][2]
        and in_memory_scores[1] == in_memory_scores[2]
    )
    assert (
        models[1].words.common.nbytes < 1_000_000
        and "x" * 100_000 not in models[1].words.common[0].to_pylist()
    )


def test_empty_training_set_gives_uniform_byte_probabilities(spark):
    docs = make_documents_df(spark, [(1, "two words"), (2, None)])
    actual = rows(
        score_texts(docs, fit_text_model(docs.limit(0))),
        "id",
        "round(bits_per_byte, 9)",
        "n_known",
    )
    assert actual == [(1, 8, 0), (2, 8, 0)]
