"""End-to-end tests for the corpus pipeline stages."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from grantbook.llm import queries
from grantbook.llm.language.identification import train_language_model
from tests.checks import rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    write_data_folder,
    make_documents_df,
    generate_text,
)

PASSAGE = generate_text(100, 60)
ORIGINAL = generate_text(101, 3000)
CLEAN_DOCS = [
    (n, generate_text(n, 100, language), language, f"s{n % 2}")
    for n, language in enumerate(["aa", "bb"] * 15)
]
DIRTY_DOCS = [
    (40, "0 1 2 3 4 5 6 7 8 9"),
    (41, None),
    (50, ORIGINAL),
    (51, ORIGINAL),
    (52, f"{ORIGINAL} kaka"),
    (60, f"{generate_text(60, 70)}[{PASSAGE}]"),
    (61, f"({PASSAGE}){generate_text(61, 70)}"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + DIRTY_DOCS)


@pytest.fixture(scope="module")
def outputs(spark, data):
    stage_outputs = {}
    docs = queries.read_documents(spark, data)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data).write.parquet(f"{data}/{name}")
        stage_outputs[name] = docs = spark.read.parquet(f"{data}/{name}")
    return stage_outputs


def test_intermediate_stages_preserve_document_schema(outputs):
    assert all(
        docs.toArrow().schema == DOCUMENT_SCHEMA for docs in list(outputs.values())[:-1]
    )


def test_each_filter_removes_only_targeted_content(outputs):
    texts = {doc_id: text for doc_id, text, *_ in CLEAN_DOCS + DIRTY_DOCS}
    for stage, dropped_ids in [
        ("language_id", [40, 41]),
        ("simhash_near_dedup", [51, 52]),
    ]:
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert rows(outputs[stage], "doc_id", "text") == list(texts.items())
    texts[61] = texts[61].replace(PASSAGE, "")
    deduplicated = rows(outputs["suffix_array_dedup"], "doc_id", "text", "n_chars")
    assert deduplicated == [(doc_id, text, len(text)) for doc_id, text in texts.items()]


def test_language_filter_keeps_texts_with_letters_when_labels_are_insufficient(spark):
    texts = [
        generate_text(n, 30, language) for n, language in enumerate([*SYLLABLES] * 5)
    ] + ["404", None]
    unlabelled = make_documents_df(
        spark, [(n, text, None) for n, text in enumerate(texts)]
    )
    sparsely_labelled = make_documents_df(
        spark,
        [(n, text, f"label {n}" if n < 9 else None) for n, text in enumerate(texts)],
    )
    for docs in (unlabelled, unlabelled.drop("lang"), sparsely_labelled):
        assert rows(
            corpus_pipeline.keep_known_languages(spark, docs, "unused")
        ) == rows(docs.where("doc_id < 15"))


def test_pretrained_language_model_filters_unlabelled_corpus(
    spark, configure, tmp_path
):
    labelled = [
        (n, generate_text(n, 80, language), language)
        for n, language in enumerate([*SYLLABLES] * 8)
    ]
    train_language_model(make_documents_df(spark, labelled)).save(spark, str(tmp_path))
    configure(corpus_pipeline.LANGUAGE_MODEL_CONF, str(tmp_path))
    multilingual_text = " ".join(
        generate_text(5, 400, language).encode()[:1500].decode(errors="ignore")
        for language in SYLLABLES
    )
    docs = make_documents_df(
        spark, [(1, generate_text(1, 50, "bb")), (2, multilingual_text)]
    ).drop("lang")
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]


def test_passage_deduplication_preserves_columns(spark):
    docs = make_documents_df(spark, CLEAN_DOCS[:2]).select("doc_id", "text")
    assert (
        corpus_pipeline.cut_repeated_passages(spark, docs, "unused").columns
        == docs.columns
    )


def test_source_mixing_upsamples_documents_from_previous_stage(outputs):
    input_rows = rows(outputs["suffix_array_dedup"])
    mixed_rows = rows(outputs["source_mixing"])
    assert (
        set(mixed_rows) <= set(input_rows)
        and max(map(mixed_rows.count, mixed_rows)) == 2
    )


def test_full_pipeline_encodes_every_mixed_row(spark, data, outputs):
    reference_tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in rows(outputs["source_mixing"], "doc_id", "text")
    ]
    assert rows(outputs["bpe_encoding"], "doc_id", "token_ids") == expected
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert rows(corpus_pipeline.run(session, data)) == rows(outputs["bpe_encoding"])
    assert session.conf.getAll == original_conf and not session.catalog.listTables(
        "global_temp"
    )
