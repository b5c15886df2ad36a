"""Score texts by code length under a context tree model, with unigram likelihood as a baseline."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Folder
from grantbook.llm.frames import materialize
from grantbook.llm.scoring.context_tree import build_context_tree, count_ngrams
from grantbook.llm.scoring.items import ItemModel, score_items
from grantbook.llm.scoring.words import count_words, build_word_model
from grantbook.scratch import scratch_path

# Written last, so it also serves as the model's success marker.
_DEPTH_FILE = "depth.txt"


@dataclass(frozen=True)
class TextModel:
    """The context tree and unigram models fitted on a corpus."""

    tree: ItemModel
    words: ItemModel

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, common_items: int = 2**18
    ) -> TextModel:
        """Load a model from the counts in ``folder``. Tasks receive at most ``common_items`` entries per table."""
        depth = int(Folder(spark, folder).read_text(_DEPTH_FILE))
        ngram_counts, word_counts = (
            spark.read.parquet(f"{folder}/{table}") for table in ("grams", "words")
        )
        return cls(
            build_context_tree(ngram_counts, depth, common_items),
            build_word_model(word_counts, common_items),
        )


def fit_text_model(
    docs: DataFrame,
    depth: int = 4,
    text_col: str = "text",
    folder: str | None = None,
    common_items: int = 2**18,
) -> TextModel:
    """Fit a model on the full corpus with contexts of up to ``depth`` bytes, without sampling or pruning.

    Counts are written to a new ``folder``, from which later jobs can load the model, or by default to scratch
    storage that lasts as long as the application. Null texts are treated as empty and contribute only an
    end-of-text marker. Rows are not deduplicated. An empty corpus gives a uniform distribution over the 256 symbols.
    """
    folder = folder or scratch_path(docs.sparkSession)
    materialize(count_ngrams(docs, depth, text_col), f"{folder}/grams")
    materialize(count_words(docs, text_col), f"{folder}/words")
    Folder(docs.sparkSession, folder).publish_text(_DEPTH_FILE, f"{depth}\n")
    return TextModel.load(docs.sparkSession, folder, common_items)


def score_texts(
    docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score each row of ``docs``, returning only its ``id`` and the following columns:

    - ``score``: log10 probability of the text and its end-of-text marker under the context tree;
    - ``bits_per_byte``: the corresponding code length in bits, divided by the byte count plus one for the marker;
    - ``n_tokens``: number of words plus the marker, of which ``n_known`` were seen in training;
    - ``base_score``: log10 probability of those tokens under the unigram model.

    The model is not updated during scoring, so rows are independent and ids may be duplicated or null. Null
    texts are treated as empty, and invalid UTF-8 as U+FFFD. Texts are never truncated, and empty input returns
    an empty DataFrame.
    """
    return score_items(
        docs, {"tree": model.tree, "words": model.words}, id_col, text_col
    ).selectExpr(
        "id",
        "tree.log10_p AS score",
        f"tree.log10_p / {math.log10(0.5)}D / tree.n_items AS bits_per_byte",
        "words.n_items AS n_tokens",
        "words.n_known",
        "words.log10_p AS base_score",
    )
