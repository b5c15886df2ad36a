"""Heuristic quality rules, applied as a short-circuit cascade using only built-in functions.

A document is kept if it passes every rule, so rule order affects the cost but not which documents are kept.
:func:`plan_cascade` measures each rule's run time and rejection rate on a sample. :func:`apply_cascade` then
combines the rules into a single ``CASE`` expression, which stops at the first rule a document fails.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.llm.frames import (
    WORD_PATTERN,
    materialize,
    sanitize_text,
    unwrap_columns,
    extract_words,
    wrap_columns,
)

log = logging.getLogger(__name__)

# Minimum cost, for rules whose run time is indistinguishable from job overhead.
_MIN_SECONDS = 0.005


class QualityRule(NamedTuple):
    """A named rule. ``rejects`` builds its condition from :func:`build_text_metrics` columns; null counts as a pass."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class RuleEstimate(NamedTuple):
    """A rule's run time on the full sample, and its rejection rate among the documents that reach it."""

    rule: QualityRule
    seconds: float
    selectivity: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]
)

# Thresholds mostly follow Rae et al., "Scaling Language Models" (2021), omitting the English-specific rules.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "odd_word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"]),
    ),
    QualityRule("many_symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    QualityRule(
        "repeated_lines",
        lambda m: (m["n_dup_lines"] > 1) & (m["n_dup_lines"] > 0.3 * m["n_lines"]),
    ),
    QualityRule("few_letters", lambda m: m["n_letterless_words"] > 0.2 * m["n_words"]),
    QualityRule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    QualityRule(
        "bullet_list",
        lambda m: (m["n_bullet_lines"] > 0)
        & (m["n_bullet_lines"] > 0.9 * m["n_lines"]),
    ),
    QualityRule(
        "cut_off_lines",
        lambda m: (m["n_ellipsis_lines"] > 1)
        & (m["n_ellipsis_lines"] > 0.3 * m["n_lines"]),
    ),
)


def build_text_metrics(text: Column) -> dict[str, Column]:
    """Return the columns available to rules: the non-null ``text`` itself, and counts over the full text.

    Lines are split on line feeds and count only if they contain a word. ``n_dup_lines`` counts duplicates of earlier
    lines. ``n_repeat_words`` counts the words covered by any repeated trigram, including its first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def filter_lines(pattern: str) -> Column:
        return F.filter(F.split(text, "\n"), lambda line: line.rlike(pattern))

    counts = {
        "n_words": count_matches(WORD_PATTERN),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_lines": F.size(filter_lines(WORD_PATTERN)),
        "n_dup_lines": _bind_once(
            filter_lines(WORD_PATTERN),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_bullet_lines": F.size(filter_lines(r"^\s*+[-*•‣◦▪]\s")),
        "n_ellipsis_lines": count_matches(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)"),
        "n_repeat_words": _bind_once(extract_words(text), _count_repeated_words),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    text_col: str = "text",
    sample_rows: int = 1000,
) -> list[RuleEstimate]:
    """Order ``rules`` by rejections per second, as measured on a random sample of about ``sample_rows`` rows.

    Rules are chosen greedily on the documents that passed the earlier ones, so rules that reject the same
    documents do not both come early. The input order is preserved for ties and for an empty table. The
    metrics in ``report`` are computed for every document anyway, so they do not add to a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = materialize(
        _measured(docs.sample(fraction, seed=0), report, text_col).select(
            "text", *report
        )
    )
    metrics = _resolve_metrics(report)
    conditions = [F.coalesce(rule.rejects(metrics), F.lit(False)) for rule in rules]
    # One row per combination of rule results in the sample. This also warms up the code before it is timed.
    outcomes = sample.groupBy(F.array(*conditions).alias("verdicts")).count().collect()
    overhead = _seconds_to_test(sample, F.isnull("text"))
    costs = {
        i: max(_seconds_to_test(sample, condition) - overhead, _MIN_SECONDS)
        for i, condition in enumerate(conditions)
    }

    cascade = []
    while costs:
        rejected = {
            i: sum(n_docs for failed, n_docs in outcomes if failed[i]) for i in costs
        }
        best = max(costs, key=lambda i: rejected[i] / costs[i])
        n_remaining = sum(n_docs for _, n_docs in outcomes)
        cascade.append(
            RuleEstimate(
                rules[best], costs.pop(best), rejected[best] / max(1, n_remaining)
            )
        )
        outcomes = [(failed, n_docs) for failed, n_docs in outcomes if not failed[best]]
    log.info(
        "order of rules: %s", ", ".join(estimate.rule.name for estimate in cascade)
    )
    return cascade


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Add the metrics in ``report``, ``rejected_by`` (the first of ``rules`` that the row fails) and ``kept``.

    A null or blank text has no words or lines, so all its counts are 0. Metrics cover the full text and take
    ``O(n log n)`` time. Rows are evaluated independently and without a shuffle, so duplicate rows and nulls in
    other columns have no effect. Input columns with the same names as the results are replaced.
    """
    metrics = _resolve_metrics(report)
    first_failed_rule = F.when(F.lit(False), "")
    for rule in rules:
        first_failed_rule = first_failed_rule.when(rule.rejects(metrics), rule.name)
    evaluated = _measured(docs, report, text_col).withColumn(
        "rejected_by", first_failed_rule
    )
    results = {name: F.col(name) for name in [*report, "rejected_by"]}
    return unwrap_columns(evaluated, docs, **results, kept=F.isnull("rejected_by"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`apply_cascade` in the order chosen by :func:`plan_cascade`. Timing affects only ``rejected_by``."""
    cascade = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, text_col)
    ]
    return apply_cascade(docs, cascade, report, text_col)


def _measured(docs: DataFrame, report: Sequence[str], text_col: str) -> DataFrame:
    metrics = build_text_metrics(F.col("text"))
    return wrap_columns(docs, text=sanitize_text(text_col)).withColumns(
        {name: metrics[name] for name in report}
    )


def _resolve_metrics(report: Sequence[str]) -> dict[str, Column]:
    return build_text_metrics(F.col("text")) | {name: F.col(name) for name in report}


def _seconds_to_test(sample: DataFrame, condition: Column) -> float:
    count_query = sample.select(F.count_if(condition))
    start_time = time.perf_counter()
    count_query.collect()
    return time.perf_counter() - start_time


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting entries of the form ``first second third position`` makes identical trigrams adjacent.
    """

    def count_covered_words(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            trigram = F.concat(F.substring_index(entry, " ", 3), F.lit(" "))
            return F.get(entries, i - 1).startswith(trigram) | F.get(
                entries, i + 1
            ).startswith(trigram)

        starts = F.transform(
            F.filter(entries, is_duplicate),
            lambda entry: F.substring_index(entry, " ", -1).cast("int"),
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    def build_entry(first_word: Column, i: Column) -> Column:
        return F.concat_ws(
            " ", first_word, words[i + 1], words[i + 2], i.cast("string")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _bind_once(
        F.sort_array(F.transform(first_words, build_entry)), count_covered_words
    )
