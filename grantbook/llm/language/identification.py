"""Train a language classifier on a bounded sample of labelled texts and predict the language of each full text."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.files import Folder
from grantbook.functions.expressions import aggregate
from grantbook.llm.arrays import get_bytes_and_offsets, apply_in_batches, concat_ranges
from grantbook.llm.frames import quoted_col, sanitize_text, unwrap_columns, wrap_columns
from grantbook.llm.language.network import PADDING, ByteNetwork, NetworkConfig

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Lookup table of the bytes that can be part of a letter.
_IS_WORD_BYTE = np.array(
    [bytes([byte]).isalpha() or 0x80 <= byte < PADDING for byte in range(256)]
)
# Small enough for a batch's filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
_MODEL_FILE = "languages.json"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the language label of each output, and its ``accuracy`` on held-out windows."""

    languages: tuple[str, ...]
    network: ByteNetwork
    accuracy: float

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as JSON to ``folder``, which must not already contain a model."""
        weights = {
            name: values.tolist() for name, values in self.network.weights.items()
        }
        metadata = {
            "languages": self.languages,
            "accuracy": self.accuracy,
            "design": asdict(self.network.design),
        }
        Folder(spark, folder).publish_text(
            _MODEL_FILE, json.dumps(metadata | {"weights": weights})
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        payload = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
        network = ByteNetwork(
            len(payload["languages"]), NetworkConfig(**payload["design"])
        )
        network.weights = {
            name: np.array(values, dtype=np.float32)
            for name, values in payload["weights"].items()
        }
        return cls(tuple(payload["languages"]), network, payload["accuracy"])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` and its ``score`` for each text. Empty texts are undetermined."""
        if not self.languages:
            return pa.array([{"language": UNDETERMINED, "score": 0.0}] * len(texts))
        data, offsets = get_bytes_and_offsets(texts)
        stride = self.network.design.window_bytes
        n_windows = -(-np.diff(offsets) // stride)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_idx] + stride * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        ends = offsets[text_idx + 1]
        weighted_probs = np.empty((len(text_idx), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = self.network.windows(data, starts[batch], ends[batch])
            weighted_probs[batch] = self.network.probabilities(windows) * _IS_WORD_BYTE[
                windows
            ].sum(axis=1, keepdims=True)

        totals = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in weighted_probs.T],
            axis=1,
        )
        languages = np.where(
            totals.any(axis=1),
            np.array(self.languages)[totals.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays(
            [pa.array(languages), pa.array(scores)], ["language", "score"]
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    rows_per_language: int = 1024,
    max_rows: int = 100_000,
    excerpt_bytes: int = 512,
    config: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a classifier on the rows that have a language label and text containing at least one letter.

    Samples at most ``rows_per_language`` rows per language and ``max_rows`` in total, taking one excerpt of
    ``excerpt_bytes`` from a pseudorandom offset in each. Only this sample is collected to the driver. Sampling
    is by text hash, so it is independent of ids and partitioning, and duplicate texts are sampled at most once.
    Language frequencies are counted over all eligible rows. One eighth of the sample is held out for early
    stopping. If there are no labelled rows, the returned model has no languages.
    """
    labelled_df = docs.select(
        quoted_col(language_col).cast("string").alias("language"),
        _bytes_if_has_letter(text_col).alias("text"),
    ).where("language IS NOT NULL AND length(text) > 0")
    start_expr = f"1 + pmod(shiftright(hash, 32), greatest(1, length(text) - {excerpt_bytes} + 1))"
    excerpts_df = labelled_df.selectExpr("*", "xxhash64(text) AS hash").selectExpr(
        "language",
        f"pmod(hash, {rows_per_language}) AS place",
        f"struct(hash, substring(text, {start_expr}, {excerpt_bytes}) AS excerpt) AS entry",
    )
    sampled_df = aggregate(
        excerpts_df,
        ["language", "place"],
        excerpt="min(entry).excerpt",
        n_rows="count(*)",
    )
    with_support_df = sampled_df.selectExpr(
        "*", "sum(n_rows) OVER (PARTITION BY language) AS support"
    )
    sample = (
        with_support_df.orderBy("place", F.desc("support"), "language")
        .limit(max_rows)
        .collect()
    )
    if not sample:
        log.warning(
            "no text has a value in %s, so every language will be undetermined",
            language_col,
        )
        return LanguageModel((), ByteNetwork(0, config), 0.0)

    languages, first_idx, labels = np.unique(
        [row.language for row in sample], return_index=True, return_inverse=True
    )
    support = np.array([sample[i].support for i in first_idx])
    network = ByteNetwork(len(languages), config)
    accuracy = network.fit(
        *get_bytes_and_offsets(pa.array([row.excerpt for row in sample], pa.binary())),
        labels,
        support,
    )
    return LanguageModel(tuple(languages.tolist()), network, accuracy)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, based only on the text.

    The full text is split into windows, whose probabilities are averaged, weighted by letter count. Ties go to
    the language that sorts first. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Rows are scored independently, so duplicate rows and nulls in other
    columns have no effect. Output columns replace input columns of the same name.
    """
    predictions_df = wrap_columns(docs, guess=_predict_language(model, text_col))
    return unwrap_columns(
        predictions_df,
        docs,
        lang_pred=F.col("guess.language"),
        score=F.col("guess.score"),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_accuracy: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`identify_languages` detects a language with at least ``min_score``.

    If the model's accuracy is below ``min_accuracy`` (e.g. too few labels), every text containing a letter is kept.
    """
    if model.accuracy < min_accuracy:
        log.warning(
            "the language model's accuracy is %.2f, so every text with a letter is kept",
            model.accuracy,
        )
        return docs.where(F.length(_bytes_if_has_letter(text_col)) > 0)
    predictions_df = wrap_columns(docs, guess=_predict_language(model, text_col))
    return unwrap_columns(
        predictions_df.where(
            (F.col("guess.language") != UNDETERMINED)
            & (F.col("guess.score") >= min_score)
        ),
        docs,
    )


def _predict_language(model: LanguageModel, text_col: str) -> Column:
    @F.arrow_udf("language string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return apply_in_batches(model.predict, texts, 2**22)

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF in both a filter and the projection.
    return predict_udf.asNondeterministic()(_bytes_if_has_letter(text_col))


def _bytes_if_has_letter(text_col: str) -> Column:
    """Return the text as bytes if it contains a letter, otherwise empty bytes."""
    text = sanitize_text(text_col)
    return F.when(text.rlike(r"\p{L}"), text).otherwise("").cast("binary")
