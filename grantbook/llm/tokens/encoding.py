"""Encode texts to token ids and decode them, in a single table scan with no shuffle.

Each distinct pre-token in a batch is encoded once, using a segment tree over the ranks of its adjacent
pairs (see :mod:`grantbook.llm.tokens.merges`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantbook.llm.arrays import (
    get_bytes_and_offsets,
    apply_in_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from grantbook.llm.frames import quoted_col, sanitize_text, unwrap_columns, wrap_columns
from grantbook.llm.tokens.merges import GAP, merge_sequences
from grantbook.llm.tokens.vocabulary import Vocabulary

_DECODE_BATCH_SIZE = 2**19


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    batch_bytes: int = 2**21,
) -> DataFrame:
    """Add ``token_ids``, encoding each text as the tokenizers library does with ``add_special_tokens=False``.

    Special-token strings within a text are encoded as those tokens. There is no truncation or padding, and
    null or empty texts give an empty list. Rank ties go to the leftmost pair. Rows are encoded independently,
    so duplicate rows and nulls in other columns have no effect. An existing ``token_ids`` column is
    overwritten.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return apply_in_batches(
            lambda batch: _encode_batch(batch, vocabulary), texts, batch_bytes
        )

    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, decoding each list of ids as the tokenizers library does with ``skip_special_tokens=False``.

    If the tokenizer has no decoder, tokens are joined with spaces. Null lists are treated as empty, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = slice_by_size(ids.offsets.to_numpy(), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [_decode_batch(ids[chunk], vocabulary) for chunk in chunks]
        )

    return rows.withColumn(
        "decoded", decode_udf(F.coalesce(quoted_col(ids_col), F.array()))
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    batch_bytes: int = 2**21,
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker pass, streaming results back in batches.

    ``decoded`` shows each text as a model will see it, revealing what the normaliser removed. Duplicate texts
    within a batch, as is typical in a data mix, are encoded only once.
    """
    wrapped_df = wrap_columns(docs, text=sanitize_text(text_col))
    schema = StructType(
        [
            *wrapped_df.drop("text").schema,
            *StructType.fromDDL("token_ids array<int>, decoded string"),
        ]
    )

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                get_bytes_and_offsets(batch["text"])[1], batch_bytes
            ):
                texts = batch["text"][chunk].dictionary_encode()
                ids = _encode_batch(texts.dictionary, vocabulary)
                results = [
                    values.take(texts.indices)
                    for values in (ids, _decode_batch(ids, vocabulary))
                ]
                yield pa.record_batch(
                    [*batch[chunk].drop_columns("text").columns, *results], schema.names
                )

    return unwrap_columns(
        wrapped_df.mapInArrow(round_trip, schema),
        docs,
        token_ids=F.col("token_ids"),
        decoded=F.col("decoded"),
    )


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pre_tokens_by_text = [
        pa.array(vocabulary.pre_tokens(text), pa.string()) for text in texts.to_pylist()
    ]
    pre_tokens = (
        pa.chunked_array(pre_tokens_by_text, pa.string())
        .combine_chunks()
        .dictionary_encode()
    )
    ids, lengths = _encode_pre_tokens(pre_tokens.dictionary, vocabulary)
    indices = pre_tokens.indices.to_numpy()
    text_offsets = lengths_to_offsets(lengths[indices])[
        lengths_to_offsets([len(array) for array in pre_tokens_by_text])
    ]
    return pa.ListArray.from_arrays(
        text_offsets,
        ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
    )


def _encode_pre_tokens(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(pre_tokens)
    symbols = vocabulary.inner_symbol[data]
    last_positions = offsets[1:] - 1
    symbols[last_positions] = vocabulary.final_symbol[data[last_positions]]
    is_special = pc.is_in(
        pre_tokens, pa.array(list(vocabulary.special_ids), pa.string())
    )
    for index in np.flatnonzero(is_special.to_numpy(zero_copy_only=False)):
        symbols[offsets[index] : offsets[index + 1]] = GAP
        symbols[offsets[index]] = vocabulary.special_ids[pre_tokens[index].as_py()]
    return merge_sequences(symbols, np.diff(offsets), vocabulary.merges)


def _decode_batch(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(GAP).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
        )
    )
    valid_offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
    tokens_by_text = pa.ListArray.from_arrays(
        valid_offsets[lengths_to_offsets(ids.value_lengths())], tokens.drop_null()
    )
    joined = pc.binary_join(tokens_by_text, vocabulary.separator)
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
