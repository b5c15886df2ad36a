"""Tests for the language identification model, including gradients and held-out accuracy."""

import math
import pickle
import zlib

import numpy as np
import pyarrow as pa
import pytest

from grantbook.llm import queries
from grantbook.llm.language.identification import (
    LanguageModel,
    train_language_model,
    identify_languages,
    filter_by_language_score,
)
from grantbook.llm.language.network import ByteNetwork, NetworkConfig
from tests.checks import rows
from tests.llm.corpora import (
    SYLLABLES,
    write_data_folder,
    make_documents_df,
    generate_text,
    read_rows,
)

LABELLED_DOCS = [
    (n, generate_text(n, 80, language), language)
    for n, language in enumerate([*SYLLABLES] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        (90, None, "xx"),
        (91, "123", "xx"),
        (92, generate_text(0, 50), None),
    ]
    return train_language_model(
        make_documents_df(spark, LABELLED_DOCS + invalid_docs + LABELLED_DOCS[:1] * 50)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, NetworkConfig(window_bytes=12, filters_per_width=2))
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    windows = rng.integers(97, 123, (5, 16))
    classes = rng.integers(3, size=5)

    def perturbed_loss(name, step):
        network.weights[name] += step
        loss = -np.log(network.probabilities(windows)[range(5), classes]).mean()
        network.weights[name] -= step
        return loss

    for name, gradient in network.gradients(windows, classes).items():
        step = (
            1e-7
            * rng.standard_normal(gradient.shape)
            * (name != "filters" or network.weights[name] != 0)
        )
        assert (
            perturbed_loss(name, step) - perturbed_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), 1e-4)


def reference_predict(model, text):
    config = model.network.design
    weights = {name: values.tolist() for name, values in model.network.weights.items()}
    widths = [
        width for width in config.filter_widths for _ in range(config.filters_per_width)
    ]
    data, totals = text.encode().lower(), [0.0] * len(model.languages)
    for start in range(0, len(data), config.window_bytes):
        chunk = data[start : start + config.window_bytes + max(widths) - 1]
        window, logits = chunk.ljust(config.window_bytes + max(widths), b"\xff"), list(
            weights["output_bias"]
        )
        for filter_idx, width in enumerate(widths):
            responses = []
            for pos in range(config.window_bytes):
                inputs = [
                    value
                    for byte in window[pos : pos + width]
                    for value in weights["embedding"][byte]
                ]
                responses.append(
                    sum(
                        value * row[filter_idx]
                        for value, row in zip(inputs, weights["filters"])
                    )
                )
            feature = max(0, max(responses) + weights["filter_bias"][filter_idx])
            logits = [
                logit + feature * weight
                for logit, weight in zip(logits, weights["output"][filter_idx])
            ]
        n_letters, exp_logits = sum(
            chr(byte).isalpha() or byte > 127 for byte in chunk
        ), list(map(math.exp, logits))
        totals = [
            total + n_letters * exp_logit / sum(exp_logits)
            for total, exp_logit in zip(totals, exp_logits)
        ]
    return model.languages[totals.index(max(totals))], pytest.approx(
        max(totals) / sum(totals), abs=1e-4
    )


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        "k",
        "Ka ber",
        f"{generate_text(1, 30)} 1234 {generate_text(2, 25, 'bb')}",
        f"{generate_text(3, 12, 'cc')} {generate_text(4, 20)}",
    ]
    actual = rows(
        identify_languages(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == [
        reference_predict(model, text) for text in texts
    ]


def test_ties_are_broken_by_language_sort_order():
    network = ByteNetwork(3, NetworkConfig())
    network.weights["output"][:], network.weights["output_bias"][:] = 0, [-50, 0, 0]
    (prediction,) = (
        LanguageModel(("aa", "bb", "cc"), network, 1.0)
        .predict(pa.array([b"any text"]))
        .to_pylist()
    )
    assert prediction == {"language": "bb", "score": pytest.approx(0.5)}


def test_noisy_labels_do_not_reduce_accuracy_or_document_retention(spark, data_root):
    docs = queries.read_documents(spark, str(data_root / "sf0.1")).selectExpr(
        "*", "lang AS truth"
    )
    noisy_ids = ", ".join(
        str(n)
        for n, in rows(docs.where("lang = 'en' AND doc_id % 4 > 0"), "doc_id")[::200][
            :20
        ]
    )
    noisy_label_expr = (
        f"if(doc_id IN ({noisy_ids}), if(doc_id % 2 = 0, 'EN', 'en-US'), truth) AS lang"
    )
    docs = (
        docs.drop("lang")
        .selectExpr("*", noisy_label_expr)
        .where(r"text RLIKE '\\p{L}'")
    )
    model = train_language_model(docs.where("doc_id % 4 > 0"))
    assert {"EN", "en-US"} < set(model.languages)
    assert rows(
        identify_languages(docs.where("doc_id % 4 = 0"), model),
        "avg(int(lang_pred = truth))",
    ) > [(0.995,)]
    assert filter_by_language_score(docs, model).count() > 0.998 * docs.count()


def test_learns_rare_language_despite_class_imbalance(spark):
    languages = ["aa"] * 1500 + ["cc"] * 490 + ["bb"] * 10
    model = train_language_model(
        make_documents_df(
            spark,
            [(n, generate_text(n, 40, lang), lang) for n, lang in enumerate(languages)],
        )
    )
    held_out_df = make_documents_df(
        spark, [(n, generate_text(-n, 20, "bb")) for n in range(1, 50)]
    )
    assert set(
        rows(identify_languages(held_out_df, model), "lang_pred", "score > 0.5")
    ) == {("bb", True)}


def test_training_stops_early_when_validation_plateaus(spark, monkeypatch):
    steps = []
    original_gradients = ByteNetwork.gradients
    monkeypatch.setattr(
        ByteNetwork,
        "gradients",
        lambda *args: steps.append(1) or original_gradients(*args),
    )
    assert train_language_model(make_documents_df(spark, LABELLED_DOCS)).accuracy > 0.98
    assert (
        NetworkConfig().patience * NetworkConfig().steps_per_check
        < len(steps)
        < NetworkConfig().max_steps / 4
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    texts = pa.array([text for _, text, _ in LABELLED_DOCS])
    assert loaded.accuracy == model.accuracy and loaded.predict(texts) == model.predict(
        texts
    )


def test_held_out_documents_are_classified_correctly(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(read_rows(data_dir, "documents", "doc_id", "lang"))
    actual = rows(queries.language_predictions(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [language == labels[n] for n, held_out, language, _ in actual if held_out]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in actual)


def test_training_is_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    mislabelled_docs = [
        (n, text, "zz" if zlib.crc32(str(n).encode()) % 4 == 2 else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    data_dirs = [
        write_data_folder(tmp_path_factory.mktemp("labels"), docs)
        for docs in (LABELLED_DOCS, mislabelled_docs[::-1])
    ]
    baseline_df, mislabelled_df = (
        queries.language_predictions(spark, data_dir) for data_dir in data_dirs
    )
    columns = "doc_id", "lang_pred", "round(score, 5)"
    assert mislabelled_docs != LABELLED_DOCS and rows(baseline_df, *columns) == rows(
        mislabelled_df, *columns
    )


def test_prediction_uses_full_text(spark, model):
    texts = [
        f"{generate_text(1, 2_000)} {generate_text(2, 200_000, 'cc')}",
        f"{'0 ' * 5_000}{generate_text(3, 20, 'bb')}",
        generate_text(4, 9).upper(),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), pickle.loads(pickle.dumps(model))
    )
    assert model.languages == tuple(SYLLABLES)
    assert rows(predictions_df, "doc_id", "lang_pred") == [
        (0, "cc"),
        (1, "bb"),
        (2, "aa"),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate([None, "", " \n", "12 + 3", "😀 ½ € ́"])),
        model,
    )
    assert set(rows(predictions_df, "lang_pred", "score")) == {("und", 0.0)}


def test_filter_drops_documents_with_mixed_languages_or_no_letters(spark, model):
    mixed_text = " ".join(
        generate_text(5, 400, language).encode()[:1500].decode(errors="ignore")
        for language in SYLLABLES
    )
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(6, 60, "bb"), None),
            (2, mixed_text),
            (3, "404"),
            (4, None),
            (5, generate_text(7, 60), "cc"),
        ],
    )
    assert rows(filter_by_language_score(docs, model)) == rows(
        docs.where("doc_id IN (1, 5)")
    )


def test_training_sample_is_capped_and_keeps_rare_languages(spark, monkeypatch):
    captured = []
    monkeypatch.setattr(
        ByteNetwork,
        "fit",
        lambda _, data, offsets, *args: captured.extend([len(data), *args]),
    )
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 50), "aa") for n in range(300)]
        + [(300, generate_text(0, 50, "cc"), "cc")],
    )
    train_language_model(docs, rows_per_language=20, excerpt_bytes=100)
    assert (
        captured[0] == 21 * 100
        and np.bincount(captured[1]).tolist() == [20, 1]
        and captured[2].tolist() == [300, 1]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, generate_text(1, 30), None)])
    assert rows(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0.0)]
