"""Count tokens with vectorized, rank-ordered BPE merges over ragged arrays.

The distinct pre-tokens of a batch are concatenated into one array. In each pass, every pre-token merges its
lowest-ranked pair, and those with no merges left are removed. Token ids are not stored: the count is the
number of remaining symbols. This takes a single table scan and no shuffle.

Two optimizations keep the number of passes low, even for a megabyte of text without spaces. Each pass merges
at all positions that sequential BPE would process next. Sequences are also split wherever no token can span a
pair, so the resulting segments merge in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import (
    to_binary_array,
    flag_key_changes,
    get_bytes_and_offsets,
    apply_in_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from grantbook.llm.frames import sanitize_text
from grantbook.llm.tokens.merges import GAP, NO_MERGE
from grantbook.llm.tokens.pairs import DEFERRED_MERGE, PairTable
from grantbook.llm.tokens.piece_model import SPACE, PieceModel

# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def count_tokens(
    docs: DataFrame, model_path: str, text_col: str = "text", batch_bytes: int = 2**21
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under the SentencePiece model at ``model_path``.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null or empty
    texts have 0 tokens, and word length is unlimited. Rank ties go to the leftmost pair. Rows are counted
    independently, so duplicate rows and nulls in other columns have no effect. Empty input returns an empty
    DataFrame, and an existing ``n_tokens`` column is overwritten.
    The model file is read on the driver and need not exist on the executors.
    """
    model = PieceModel(model_path)

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return apply_in_batches(
            lambda batch: _count_batch(batch, model), texts, batch_bytes
        )

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text(text_col)))


def _count_batch(texts: pa.Array, model: PieceModel) -> pa.Array:
    normalised = [model.normalise(text) for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets([len(text) for text in normalised])
    code_points = np.frombuffer(
        "".join(normalised).encode("utf-32-le"), dtype=np.uint32
    )

    # A pre-token is a run of spaces plus the following word. No piece crosses a pre-token boundary.
    is_space = code_points == ord(SPACE)
    is_boundary = np.append(is_space & flag_key_changes(is_space), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = to_binary_array(code_points, boundaries).dictionary_encode()

    data, offsets = get_bytes_and_offsets(pre_tokens.dictionary)
    counts = _count_pre_tokens(data.view(np.uint32), offsets // 4, model)
    cumulative_counts = lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])
    return pa.array(
        np.diff(cumulative_counts[np.searchsorted(boundaries, text_offsets)])
    )


def _count_pre_tokens(
    code_points: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    symbols = model.symbol_of_code_point[code_points]
    counts = count_symbols_after_merges(symbols, np.diff(offsets), model.pairs)
    # An out-of-vocabulary character remains one symbol, but byte fallback encodes it as one token per byte.
    oov_positions = np.flatnonzero(symbols == GAP)
    extra_bytes = np.searchsorted(
        _UTF8_LENGTH_THRESHOLDS, code_points[oov_positions], side="right"
    )
    np.add.at(
        counts, np.searchsorted(offsets, oov_positions, side="right") - 1, extra_bytes
    )
    return counts


def count_symbols_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable
) -> np.ndarray:
    """Return the number of symbols left in each sequence after all merges. Sequences must be non-empty."""
    symbols, counts, sequence_ids = (
        symbols.copy(),
        lengths.copy(),
        np.repeat(np.arange(len(lengths)), lengths),
    )
    # Look up the pair starting at each position. A rank of NO_MERGE marks the end of a segment.
    ranks, results = pairs.find(symbols, np.roll(symbols, -1))
    ranks[lengths_to_offsets(lengths)[1:] - 1] = NO_MERGE
    while len(symbols):
        offsets = np.append(0, np.flatnonzero(ranks == NO_MERGE) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        is_active = min_ranks < DEFERRED_MERGE
        is_min_rank = is_active & (ranks == min_ranks)
        if len(
            split_points := _find_run_boundaries(symbols, offsets, is_min_rank, pairs)
        ):
            ranks[split_points] = NO_MERGE
            continue
        left = _next_merges(
            np.flatnonzero(is_min_rank), symbols, ranks, results, offsets, pairs
        )
        np.subtract.at(counts, sequence_ids[left], 1)
        symbols[left], ranks[left], is_active[left + 1] = (
            results[left],
            ranks[left + 1],
            False,
        )

        active_positions = np.flatnonzero(is_active)
        changed = np.concatenate([left - 1, left])
        changed = np.searchsorted(
            active_positions, changed[is_active[changed] & (ranks[changed] != NO_MERGE)]
        )
        symbols, ranks, results, sequence_ids = (
            values.take(active_positions)
            for values in (symbols, ranks, results, sequence_ids)
        )
        ranks[changed], results[changed] = pairs.find(
            symbols[changed], symbols[changed + 1]
        )
    return counts


def _next_merges(
    places: np.ndarray,
    symbols: np.ndarray,
    ranks: np.ndarray,
    results: np.ndarray,
    offsets: np.ndarray,
    pairs: PairTable,
) -> np.ndarray:
    """Filter each segment's lowest-ranked positions (``places``) to those sequential BPE would merge next.

    Where pairs overlap, every other one is selected. A merge that creates a pair of equal or lower rank is the
    last in its segment for this pass, since the new pair takes priority over positions further right.
    """
    _, run_lengths = find_runs(places - np.arange(len(places)))
    left = places[concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]
    segment_ids = np.searchsorted(offsets, left, side="right")
    non_final = np.flatnonzero(segment_ids[:-1] == segment_ids[1:])
    pos = left[non_final]
    prev_symbols = np.where(
        left[non_final - 1] == pos - 2, results[pos - 2], symbols[pos - 1]
    )
    prev_pair_ranks = np.where(
        ranks[pos - 1] == NO_MERGE, NO_MERGE, pairs.find(prev_symbols, results[pos])[0]
    )
    has_priority = (
        np.minimum(prev_pair_ranks, pairs.find(results[pos], symbols[pos + 2])[0])
        <= ranks[pos]
    )
    cutoffs = offsets.copy()
    np.minimum.at(cutoffs, segment_ids[non_final[has_priority]], pos[has_priority])
    return left[left <= cutoffs[segment_ids]]


def _find_run_boundaries(
    symbols: np.ndarray, offsets: np.ndarray, is_min_rank: np.ndarray, pairs: PairTable
) -> np.ndarray:
    """Return token end positions in repeated-symbol runs that start a segment and are about to merge left to right."""
    starts = offsets[:-1]
    strides = pairs.strides.take(symbols[offsets[:-1]], mode="clip")
    eligible = np.flatnonzero(
        is_min_rank[starts] & (strides > 0) & (np.diff(offsets) > strides)
    )
    if not len(eligible):
        return eligible
    run_ends = np.cumsum(find_runs(symbols)[1])
    ends = np.minimum(
        run_ends[np.searchsorted(run_ends, starts[eligible], side="right")],
        offsets[eligible + 1],
    )
    n_splits = (ends - starts[eligible] - 1) // strides[eligible]
    return np.repeat(starts[eligible] - 1, n_splits) + np.repeat(
        strides[eligible], n_splits
    ) * concat_ranges(np.ones_like(n_splits), n_splits)
