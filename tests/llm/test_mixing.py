"""Tests for source mixing: per-source target sizes and per-document copy counts."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from grantbook import limits
from grantbook.llm import queries
from grantbook.llm.mixing import cycling_weights, fixed_weights, mix_sources, plan_mix
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    read_rows,
)


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def make_skewed_source_docs():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "", "ｘ", "𝒳", None]
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), "aa", rng.choice(sources))
        for n in range(1500)
    ]


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_each_source_is_within_one_document_of_target_size(
    spark, data_root, tmp_path, corpus
):
    edge_case_docs = [
        *make_skewed_source_docs(),
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (3000, None, "aa", "blank"),
    ]
    data_dir = (
        str(data_root / "sf0.01")
        if corpus == "sample"
        else write_data_folder(tmp_path, edge_case_docs)
    )
    docs, sizes = {}, Counter()
    for doc_id, text, source in read_rows(
        data_dir, "documents", "doc_id", "text", "source"
    ):
        docs[doc_id] = source, len((text or "").encode().split())
        sizes[source] += docs[doc_id][1]
    targets = reference_mix_targets(sizes)
    plan_by_source = defaultdict(list)

    for row in queries.source_mix(spark, data_dir).collect():
        assert (row.source, row.size) == docs.pop(
            row.doc_id
        ) and row.source_size == sizes[row.source]
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken == row.copies * row.size <= 2 * row.size
        )
        plan_by_source[row.source].append(row)
    assert not docs
    for source, source_rows in plan_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


@pytest.mark.parametrize("slice_rows", [10_000, 40])
def test_sampling_matches_sequential_prefix_sum(spark, slice_rows):
    docs = make_documents_df(spark, make_skewed_source_docs())
    by_source = defaultdict(list)
    hash_exprs = (
        "pmod(xxhash64(7, struct(source)), 1000000000)",
        "xxhash64(7, doc_id, binary(text))",
    )
    for source, offset, row_hash, doc_id, text in rows(
        docs, "source", *hash_exprs, "doc_id", "text"
    ):
        by_source[source, offset].append((len(text.split()), row_hash, doc_id))
    sizes = {
        source: sum(size for size, *_ in source_rows)
        for (source, _), source_rows in by_source.items()
    }

    expected = {}
    for (source, offset), source_rows in by_source.items():
        prefix_sum, n_slices = Fraction(offset, 10**9), math.ceil(
            len(source_rows) / slice_rows
        )
        for *_, doc_id in sorted(source_rows, key=lambda row: (row[1] % n_slices, row)):
            previous_sum = prefix_sum
            prefix_sum = (
                prefix_sum
                + Fraction(reference_mix_targets(sizes)[source]) / sizes[source]
            )
            expected[doc_id] = math.floor(prefix_sum) - math.floor(previous_sum)
    plan_df = plan_mix(
        docs, cycling_weights([3, 1, 2]), 1.5, 2, seed=7, slice_rows=slice_rows
    )
    assert dict(rows(plan_df, "doc_id", "copies")) == expected


def test_prefix_sum_carries_across_slices(spark):
    docs = make_documents_df(spark, make_skewed_source_docs())
    plan_df = plan_mix(docs, cycling_weights([1, 2]), 0.9, 3, slice_rows=16)
    by_source = defaultdict(list)
    for source, rate, copies in rows(
        plan_df, "source", "target / source_size", "copies"
    ):
        by_source[source, rate].append(copies)
    for (_, rate), copies in by_source.items():
        assert (
            set(copies) <= {math.floor(rate), math.ceil(rate)}
            and abs(sum(copies) - rate * len(copies)) < 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def get_copy_counts(docs, seed):
        return rows(
            plan_mix(docs, cycling_weights([1]), seed=seed, slice_rows=100),
            "doc_id",
            "copies",
        )

    docs = make_documents_df(spark, make_skewed_source_docs())
    assert (
        get_copy_counts(docs, 1)
        == get_copy_counts(docs.repartition(7), 1)
        != get_copy_counts(docs, 2)
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(limits.MAX_WINDOW_ROWS.setting, 100)
    docs = make_documents_df(
        spark, [(7, "a b")] * 1500 + [(n, "c d") for n in range(10, 510)]
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(df, cycling_weights([1]), 1.3, slice_rows=16)
        for df in (docs, docs.repartition(7))
    )
    plan_rows = rows(plan_df, "doc_id", "copies", "spark_partition_id()")
    assert max(Counter(partition_id for *_, partition_id in plan_rows).values()) < 500
    assert Counter(copies for _, copies, _ in plan_rows) == {1: 1400, 2: 600}
    assert [row[:2] for row in plan_rows] == rows(
        repartitioned_plan_df, "doc_id", "copies"
    )


def test_output_rows_match_planned_copy_counts(spark):
    small_source_docs = [
        (1, "a b", "aa", None),
        (1, "a b", "aa", None),
        (None, "c d", None, None),
    ]
    large_source_docs = [(n, "w w", "aa", "large") for n in range(10, 34)]
    docs = make_documents_df(
        spark,
        [
            *small_source_docs,
            *large_source_docs,
            (2, "a b c d e f", "aa", "unnamed"),
            (3, None, "aa", "blank"),
        ],
    )
    mixed_df = mix_sources(
        docs, fixed_weights({None: 5, "large": 1, "blank": 1}), scale=0.7, max_repeats=3
    )
    assert mixed_df.columns == docs.columns
    assert Counter(rows(mixed_df.where("source IS NULL"), "doc_id")) == {
        (1,): 6,
        (None,): 3,
    }
    assert Counter(rows(mixed_df.where("source IS NOT NULL").distinct(), "source")) == {
        ("large",): 12
    }


def test_oversized_budget_caps_every_row_at_max_repeats(spark):
    plan_df = plan_mix(
        make_documents_df(spark, make_skewed_source_docs()),
        cycling_weights([1, 9]),
        scale=10,
        max_repeats=2,
    )
    assert set(rows(plan_df, "copies")) == {(2,)}
