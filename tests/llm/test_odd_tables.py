"""Contract tests for all operators and stages: empty tables, nulls, duplicate rows and column name collisions."""

from functools import cache, partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grantbook.llm import queries
from grantbook.llm.infilling.transformation import fill_in_middle
from grantbook.llm.language.identification import (
    train_language_model,
    identify_languages,
)
from grantbook.llm.licenses.scanning import scan_licenses
from grantbook.llm.mixing import cycling_weights, plan_mix
from grantbook.llm.near_copies.embeddings import link_similar_vectors
from grantbook.llm.near_copies.simhash import group_near_copies
from grantbook.llm.quality import evaluate_quality
from grantbook.llm.repeats.removal import remove_repeats
from grantbook.llm.scoring.likelihood import fit_text_model, score_texts
from grantbook.llm.tokens.counting import count_tokens
from grantbook.llm.tokens.encoding import encode_and_decode
from grantbook.llm.tokens.vocabulary import Vocabulary
from tests.checks import rows, run_checks_concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

# Names of output and intermediate columns used by the operators.
CONFLICTING_COLUMN_NAMES = """row id key text_hash node bucket size copies target n_tokens token_ids decoded kept kept_bytes spans
    removed_spans score guess lang_pred rejected_by n_words n_links component_id vector license col
    form example digest cuts item n tree words group name_high""".split()
CONFLICTING_COLUMN_NAMES += ["Taken", "dotted.name", "back`tick"]


@cache
def vocabulary():
    return Vocabulary(queries.tokenizer_path(queries.ENCODING_VOCABULARY))


# Each operator returns one output row per input row.
OPERATORS = {
    "mixing": lambda docs: plan_mix(docs, cycling_weights([1, 2])),
    "embeddings": lambda docs: link_similar_vectors(
        docs, id_col="doc_id", label_col="lang"
    ),
    "counting": lambda docs: count_tokens(
        docs, queries.tokenizer_path(queries.COUNTING_MODEL)
    ),
    "simhash": group_near_copies,
    "licenses": partial(scan_licenses, repo_col="source", path_col="lang"),
    "encoding": lambda docs: encode_and_decode(docs, vocabulary()),
    "repeats": remove_repeats,
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "quality": lambda docs: evaluate_quality(docs, report=["n_words"]).drop(
        "rejected_by"
    ),
    "infilling": fill_in_middle,
    "scoring": lambda docs: score_texts(docs, fit_text_model(docs)),
}
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "unused")
    for name, stage in corpus_pipeline.STAGES
}
STEPS = OPERATORS | STAGES


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (None, None, None, None),
        (None, generate_text(2, 60), None, None),
    ]
    docs += [(90, generate_text(3, 60, "bb"), "bb", "other")] * 3 + [
        (90, generate_text(4, 60)),
        (91, generate_text(4, 60)),
    ]
    return make_documents_df(spark, docs).withColumn(
        "embedding", F.array(F.lit(1.0), F.col("n_chars").cast("double"))
    )


@pytest.fixture(scope="module")
def results(request, odd_docs):
    input_dfs = {
        "odd": odd_docs,
        "empty": odd_docs.limit(0),
        "clashing": odd_docs.select(
            "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        ),
    }
    selected_steps = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    return run_checks_concurrently(
        lambda name, case: STEPS[name](input_dfs[case]).toArrow(),
        [(name, case) for name in selected_steps for case in input_dfs],
    )


def sorted_row_reprs(table):
    return sorted(map(repr, table.to_pylist()))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_all_edge_case_rows(results, odd_docs, name):
    actual = results[name, "odd"].result()
    assert sorted(map(repr, actual[0].to_pylist())) == sorted(
        repr(doc_id) for doc_id, in rows(odd_docs, "doc_id")
    )


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    empty_result = results[name, "empty"].result()
    baseline = results[name, "odd"].result()
    assert (
        len(empty_result) == 0 < len(baseline)
        and empty_result.schema == baseline.schema
    )


@pytest.mark.parametrize("name", STEPS)
def test_extra_columns_are_unmodified_and_do_not_affect_results(results, name):
    actual = results[name, "clashing"].result()
    baseline = results[name, "odd"].result()
    assert len({column.lower() for column in actual.column_names}) == actual.num_columns
    assert sorted_row_reprs(actual.select(baseline.column_names)) == sorted_row_reprs(
        baseline
    )
    assert all(
        set(column.to_pylist()) == {"mine"}
        for column in actual.drop(baseline.column_names).columns
    )
