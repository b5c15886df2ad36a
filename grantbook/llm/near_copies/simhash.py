"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Each fingerprint's Hamming distances to a set of reference fingerprints, the *pivots*, are computed once. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own
distance. Pairs whose bound exceeds the threshold are pruned, and the few remaining pairs are verified exactly.

To keep the tables small, fingerprints are first bucketed by blocks of their bits. A pair that differs in few bits
has some identical blocks (Manku et al., 2007), so every linked pair shares a bucket and none is missed.
In a hot bucket, sorted neighbours are compared first. Pairs within the resulting components are then skipped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate
from grantbook.functions.graphs import connected_components
from grantbook.functions.joins import join_on
from grantbook.llm.frames import (
    to_utf8_bytes,
    quoted_col,
    materialize,
    unwrap_columns,
    wrap_columns,
)
from grantbook.llm.near_copies.tiles import (
    HashBuckets,
    Matcher,
    link_neighbours,
    link_tiles,
    with_components,
)

# Long texts are split into words in chunks of about 1 MB, each ending on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_pivots: int = 32,
    block_rows: int = 512,
) -> DataFrame:
    """Return the near-duplicate group of each row of ``docs``. Other input columns are dropped.

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits. The output columns are ``id``,
    ``text_hash``, ``fingerprint``, ``root`` (the group's minimum fingerprint) and ``component_id`` (its minimum id).

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Every row is grouped by its
    own text, even if its id is duplicated or null; ``component_id`` is null if all ids in a group are null.
    Fingerprints are deduplicated before comparison. ``n_pivots`` and ``block_rows`` affect only performance.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingles need a word, and the distance must be from 0 to 31 bits"
        )
    fingerprints = materialize(
        docs.select(
            quoted_col(id_col).alias("id"),
            F.xxhash64(to_utf8_bytes(text_col)).alias("text_hash"),
            compute_simhash(to_utf8_bytes(text_col), shingle_words).alias("node"),
        )
    )
    nodes = materialize(
        aggregate(fingerprints, ["node"], least_id="min(id)", n_rows="count(*)")
    )
    masks = _build_bucket_masks(nodes.count(), max_distance, block_rows)
    bucket_keys = F.transform(
        F.lit(masks), lambda mask: F.xxhash64(mask, F.col("node").bitwiseAND(mask))
    )
    buckets = HashBuckets(
        nodes.select("node", "n_rows", bucket_keys.alias("buckets")), block_rows
    )
    pivots = np.random.default_rng(0).integers(2**64, size=n_pivots, dtype=np.uint64)
    matcher = partial(_pivot_matcher, pivots, max_distance)
    cores = buckets.cores(partial(_find_connected_cores, block_rows, matcher))
    links = (
        link_tiles(buckets.tiles(cores).drop("core"), matcher)
        .select("node", "root")
        .unionByName(cores)
    )
    grouped = join_on(fingerprints, with_components(nodes, links), ["node"])
    return grouped.selectExpr(
        "id", "text_hash", "node AS fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_near_copies`.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by text hash.
    """
    groups = group_near_copies(docs, shingle_words, max_distance, id_col, text_col)
    candidates = aggregate(groups, ["root", "id", "text_hash"], n_rows="count(*)")
    canonical = aggregate(
        candidates, ["root"], winner="min(struct(id IS NULL, id, text_hash, n_rows))"
    )
    canonical = materialize(
        canonical.select("winner.id", "winner.text_hash", "winner.n_rows")
    )
    keys = ["id", "text_hash"]
    retained = join_on(
        wrap_columns(
            docs, id=quoted_col(id_col), text_hash=F.xxhash64(to_utf8_bytes(text_col))
        ),
        canonical,
        keys,
        "semi",
    )
    return unwrap_columns(
        (
            retained
            if canonical.where("n_rows > 1").isEmpty()
            else retained.dropDuplicates(keys)
        ),
        docs,
    )


def compute_simhash(text_bytes: Column, shingle_words: int) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by spaces. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = np.fromiter(
            (_simhash_text(text.as_py(), shingle_words) for text in texts), np.uint64
        )
        return pa.array(fingerprints.view(np.int64))

    return hash_texts(text_bytes)


def _simhash_text(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view("<u8")[0]


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches of bounded size."""
    words, n_words = [], 0
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(0, len(words) - shingle_words + 1) :
        ] + new_words, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def _build_bucket_masks(
    n_fingerprints: int, max_distance: int, block_rows: int
) -> np.ndarray:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More bit blocks give more and wider masks. Uses the fewest blocks for which a typical bucket fits in one tile.
    """
    required_bits = (n_fingerprints // block_rows).bit_length()
    n_blocks = next(
        (
            n
            for n in range(max_distance + 1, 64)
            if 64 * (n - max_distance) // n >= required_bits
        ),
        64,
    )
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64)


def _find_connected_cores(
    block_rows: int, matcher: Matcher, crowd: DataFrame
) -> DataFrame:
    """Return the connected components formed by linking sorted neighbours. Further links within one are redundant."""
    return connected_components(
        link_neighbours(crowd, block_rows, matcher).selectExpr("node AS a", "root AS b")
    )


def _pivot_matcher(
    pivots: np.ndarray, max_distance: int, items: pa.RecordBatch
) -> Callable:
    fingerprints = items["node"].to_numpy().view(np.uint64)
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)

    def match_blocks(first: slice, second: slice) -> np.ndarray:
        linked = (
            np.abs(distances[:, first, None] - distances[:, None, second]).max(axis=0)
            <= max_distance
        )
        rows, columns = np.nonzero(linked)
        linked[rows, columns] = (
            np.bitwise_count(fingerprints[first][rows] ^ fingerprints[second][columns])
            <= max_distance
        )
        return linked

    return match_blocks
