"""Tests for the quality rules and their evaluation order."""

import re

import pytest
from pyspark.sql import functions as F

from grantbook.definitions import build_definition_query
from grantbook.llm import quality, queries
from grantbook.llm.quality import (
    RULES,
    TOO_SHORT,
    QualityRule,
    apply_cascade,
    plan_cascade,
)
from tests.checks import assert_matches_sql, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    generate_text,
    read_rows,
)

LINES = [generate_text(n, 12) for n in range(10)]
# Each text fails the named rule and passes all earlier rules.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(1, 40)} " * 2,
    "odd_word_length": " ".join(
        generate_text(n, 3).replace(" ", "") for n in range(60)
    ),
    "many_symbols": generate_text(1, 60).replace("a ", "# "),
    "repeated_lines": "\nhome\n".join(LINES),
    "few_letters": " ".join(
        f"{word} {1000 + n}" for n, word in enumerate(generate_text(1, 60).split())
    ),
    "mostly_capitals": generate_text(1, 60, "cc").upper(),
    "bullet_list": "".join(f" • {line}\n" for line in LINES),
    "cut_off_lines": "...\r\n".join(LINES),
}


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_verdicts_match_reference_sql(spark, data_root, tmp_path, corpus):
    edge_case_docs = enumerate(
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            generate_text(1, 100_000),
            "ha " * 100_000,
            "x\n" * 100_000,
            "!" * 10**6,
        ]
    )
    data_dir = (
        str(data_root / "sf0.01")
        if corpus == "sample"
        else write_data_folder(tmp_path, edge_case_docs)
    )
    verdicts = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts, data_dir, build_definition_query("quality_verdicts"), ["documents"]
    )


def test_computes_metrics_for_short_texts(spark):
    texts = [None, "a b c a b c", "a a a a", "a b c d a b e", "A b c x a b c"]
    texts += ["é𝒳 <b>\n \n \né𝒳 <b>\né𝒳 <b>\r\n"]
    metric_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert rows(
        apply_cascade(make_documents_df(spark, enumerate(texts)), [], metric_names),
        "doc_id",
        *metric_names,
        "kept",
    ) == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 6, 6, 0, 0, 6, True),
        (2, 4, 4, 0, 0, 4, True),
        (3, 7, 7, 0, 0, 0, True),
        (4, 7, 7, 0, 0, 0, True),
        (5, 6, 15, 6, 1, 6, True),
    ]


def test_each_rule_rejects_its_example_and_order_does_not_affect_retained_docs(spark):
    docs = make_documents_df(
        spark,
        [
            (0, "\n".join(LINES), None),
            *((1, text, rule) for rule, text in LOW_QUALITY_TEXTS.items()),
        ],
    )
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert (
        rows(
            apply_cascade(docs, RULES).where("NOT rejected_by <=> lang"),
            "lang",
            "rejected_by",
        )
        == []
    )
    assert rows(apply_cascade(docs, RULES[::-1]).where("kept"), "doc_id") == [(0,)]


def test_verdicts_agree_with_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    verdicts = rows(
        queries.quality_verdicts(spark, data_dir).where("n_words >= 50"),
        "doc_id",
        "kept",
    )
    label_matches = [
        is_kept == labels[doc_id] for doc_id, is_kept in verdicts if doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 100


def test_cascade_short_circuits_after_rejection(spark):
    asserting_rule = QualityRule(
        "trap", lambda metrics: F.assert_true(metrics["n_words"] >= 50).isNotNull()
    )
    verdicts = apply_cascade(
        make_documents_df(spark, [(1, "short"), (2, generate_text(1, 50))]),
        [TOO_SHORT, asserting_rule],
    )
    assert rows(verdicts, "doc_id", "rejected_by") == [(1, "too_short"), (2, None)]


def test_rules_are_ordered_by_marginal_rejections_per_second(spark, monkeypatch):
    def make_min_words_rule(min_words):
        return QualityRule(
            f"below {min_words}", lambda metrics: metrics["n_words"] < min_words
        )

    rules = [
        make_min_words_rule(0),
        make_min_words_rule(9),
        make_min_words_rule(4),
        make_min_words_rule(5),
    ]
    rules.append(
        QualityRule("just 8", lambda metrics: F.when(metrics["n_words"] == 8, True))
    )
    timings = iter([1, 2, 101, 2, 2, 3])
    monkeypatch.setattr(quality, "_seconds_to_test", lambda *_: next(timings))
    cascade = plan_cascade(
        make_documents_df(spark, [(n, generate_text(n, n)) for n in range(10)]), rules
    )
    assert [(rule.name, *stats) for rule, *stats in cascade] == [
        ("below 5", 1, 0.5),
        ("just 8", 2, 0.2),
        ("below 9", 100, 0.75),
        ("below 0", 1, 0.0),
        ("below 4", 1, 0.0),
    ]


def test_cascade_plan_has_no_python_udfs_or_exchanges(spark, data_root, capsys):
    queries.quality_verdicts(spark, str(data_root / "sf0.001")).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
