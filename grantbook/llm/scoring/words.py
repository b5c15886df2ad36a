"""A unigram word model, used as a baseline for stronger models."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantbook.llm.arrays import lengths_to_offsets
from grantbook.llm.frames import look_up
from grantbook.llm.scoring.items import ItemModel, count_items, select_most_common

# Longer words are excluded from the common-item table, which bounds its size in bytes as well as in rows.
_MAX_COMMON_WORD_LENGTH = 32


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the count ``n`` of each token (``item``): lowercased words plus one end-of-text marker per text."""
    return count_items(docs, text_col, tokens_of, "string")


def build_word_model(counts: DataFrame, common_items: int) -> ItemModel:
    """Build a smoothed unigram model from the materialized output of :func:`count_words`.

    With ``N`` tokens and vocabulary size ``V``, a token seen ``c`` times has probability
    ``(c + 0.5) / (N + 0.5 * (V + 1))``.
    """
    n_tokens, vocab_size = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    log10_p_sql = f"log10((n + 0.5D) / {n_tokens + 0.5 * (vocab_size + 1)}D) AS log10_p"

    def score_words(df: DataFrame) -> DataFrame:
        return look_up(df, counts, "item").fillna(0, ["n"]).selectExpr("*", log10_p_sql)

    common_words = select_most_common(
        counts.where(f"octet_length(item) <= {_MAX_COMMON_WORD_LENGTH}"), common_items
    )
    return ItemModel(
        tokens_of,
        score_words,
        common_words.selectExpr("item", log10_p_sql).toArrow().combine_chunks(),
        n_tokens,
    )


def tokens_of(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into ASCII-lowercased words, followed by an empty string as the end-of-text marker."""
    # Appending a space makes each text's last piece empty, giving the marker. Other empty pieces are dropped.
    pieces = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    flat_pieces = pieces.flatten()
    offsets = pieces.offsets.to_numpy()
    is_token = pc.binary_length(flat_pieces).to_numpy() > 0
    is_token[offsets[1:] - 1] = True
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_token)[offsets], flat_pieces.filter(is_token)
    )
