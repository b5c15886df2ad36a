"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from grantbook.llm import queries
from grantbook.llm.near_copies import embeddings
from grantbook.llm.near_copies.embeddings import link_similar_vectors, sample_distances
from grantbook.llm.near_copies.hashing import LshTables
from grantbook.llm.near_copies.simhash import drop_near_duplicates, group_near_copies
from grantbook.llm.near_copies.tiles import HashBuckets
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    min_component_ids,
    generate_text,
    read_rows,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_text_groups(docs, max_distance):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [simhash(text) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return list(zip(ids, fingerprints, min_component_ids(ids, links)))


def make_near_duplicate_chains():
    """Build chains of near-duplicate texts by changing one word at a time, so each chain's endpoints are dissimilar."""
    rng, texts = random.Random(1), []
    for chain_id in range(6):
        words = generate_text(chain_id, 150).split()
        for _ in range(60):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def make_vectors_df(spark, entries):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in entries], schema)
    )


def reference_vector_groups(entries, min_cosine):
    ids, vectors, labels = map(np.array, zip(*entries))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = min_component_ids(ids.tolist(), zip(*np.nonzero(adjacency)))
    return sorted(
        (vec_id, n_links, root, vec_id == root)
        for vec_id, n_links, root in zip(ids.tolist(), adjacency.sum(axis=1), roots)
    )


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_simhash_fingerprints_and_groups_match_reference(
    spark, data_root, tmp_path, corpus
):
    edge_case_docs = enumerate(
        [
            *EDGE_CASE_TEXTS,
            "TWO words",
            "a b c d",
            "a b c d e",
            "É x",
            "é x",
            generate_text(1, 330_000),
            "x" * 2**21,
        ]
    )
    data_dir = (
        str(data_root / "sf0.01")
        if corpus == "sample"
        else write_data_folder(tmp_path, edge_case_docs)
    )
    expected = reference_text_groups(
        read_rows(data_dir, "documents", "doc_id", "text"), 4
    )
    assert rows(queries.simhash_duplicates(spark, data_dir)) == sorted(
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    )


@pytest.mark.parametrize(
    "max_distance, n_pivots, block_rows",
    [(4, 32, 512), (6, 1, 4), (0, 8, 4), (7, 8, 1)],
)
def test_groups_match_reference_across_pivot_and_tile_settings(
    spark, configure, max_distance, n_pivots, block_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    docs = make_near_duplicate_chains()
    docs += [
        docs[0],
        (docs[1][0], "another text under a used id"),
        (None, docs[2][1]),
        (None, "no id at all"),
    ]
    grouped_df = group_near_copies(
        make_documents_df(spark, docs),
        4,
        max_distance,
        n_pivots=n_pivots,
        block_rows=block_rows,
    )
    assert Counter(rows(grouped_df, "id", "component_id")) == Counter(
        row[::2] for row in reference_text_groups(docs, max_distance)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    docs = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (9, None),
        (8, ""),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, docs))
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (3, f"{text} more"),
        (7, other_text),
        (8, ""),
    ]


@pytest.mark.parametrize("core_from", [300, 100, 1])
def test_large_bucket_splits_into_bounded_tiles_covering_each_non_core_pair_once(
    spark, core_from
):
    buckets = HashBuckets(
        spark.range(300).selectExpr(
            "id AS node", "array(if(id = 0, 1L, 2L)) AS buckets"
        ),
        20,
    )
    tiles_df = buckets.tiles(
        spark.range(core_from, 300).selectExpr("id AS node", f"{core_from}L AS root")
    )
    members = rows(tiles_df, "tile", "is_diagonal", "is_second", "node")
    pairs = [
        {a[3], b[3]}
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[1] or a[2] != b[2])
    ]
    assert sorted(map(sorted, pairs)) == [
        [a, b] for a, b in combinations(range(1, 300), 2) if a < core_from
    ]
    assert all(size < 70 for size in Counter(tile for tile, *_ in members).values())


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many tile rows an operator generates, with and without pruning pairs inside cores."""
    counts, original_tiles = {}, HashBuckets.tiles

    def spy_tiles(buckets, cores_df):
        counts.update(
            made=original_tiles(buckets, cores_df).count(),
            without_cores=original_tiles(buckets, cores_df.limit(0)).count(),
        )
        return original_tiles(buckets, cores_df)

    monkeypatch.setattr(HashBuckets, "tiles", spy_tiles)
    return counts


def test_dense_text_cluster_skips_internal_comparisons(spark, tile_rows):
    text = generate_text(1, 150)
    docs = [
        (n, f"{text} {generate_text(n, 3)}" if n % 10 else generate_text(n, 20))
        for n in range(2000)
    ]
    grouped_df = group_near_copies(make_documents_df(spark, docs), block_rows=16)
    assert rows(grouped_df, "id", "component_id") == [
        row[::2] for row in reference_text_groups(docs, 4)
    ]
    assert tile_rows["made"] < tile_rows["without_cores"] / 2


@pytest.fixture
def shipped(monkeypatch):
    """Record how many sketches and full vectors are shuffled to tiles."""
    counts = {}
    original_link_tiles = embeddings.link_tiles

    def spy_link_tiles(tiles_df, matcher):
        counts["vectors" if "vector" in tiles_df.columns else "sketches"] = (
            tiles_df.count()
        )
        return original_link_tiles(tiles_df, matcher)

    monkeypatch.setattr(embeddings, "link_tiles", spy_link_tiles)
    return counts


def make_anisotropic_unit_vectors(n_vectors, mean_cosine, seed):
    """Generate unit vectors biased toward a common direction, like real encoder embeddings."""
    noise = np.random.default_rng(seed).standard_normal((n_vectors, 64)) * math.sqrt(
        (1 - mean_cosine) / 64
    )
    vectors = noise + math.sqrt(mean_cosine / 64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_dense_vector_cluster_counts_core_links_and_compares_only_boundary_vectors(
    spark, shipped
):
    rng = np.random.default_rng(3)
    noise = np.repeat([0.03, 0.18, 9], [1500, 10, 90])[:, None] * rng.standard_normal(
        (1600, 32)
    )
    vectors = (np.ones(32) + noise)[rng.integers(1600, size=2400)]
    entries = list(
        zip(
            range(2400), vectors.tolist(), (rng.random(2400) < 0.2).astype(int).tolist()
        )
    )
    linked_df = link_similar_vectors(
        make_vectors_df(spark, entries),
        label_col="label",
        recall=1 - 1e-7,
        block_rows=16,
    )
    assert rows(
        linked_df, "vec_id", "n_links", "component_id", "kept"
    ) == reference_vector_groups(entries, 0.98)
    # Without pruning, block_rows=16 would replicate each of the larger label's 1,100 vectors to 70 tiles per LSH table.
    assert shipped["sketches"] < 10 * 2400 and shipped["vectors"] < 2400


def test_loose_clusters_and_adjacent_cores_are_compared_once_across_lsh_tables(
    spark, shipped
):
    rng = np.random.default_rng(4)
    centroids = make_anisotropic_unit_vectors(3, 0.9, seed=4)
    vectors = np.repeat(centroids, 600, axis=0) + np.repeat([3, 3, 19], 600)[
        :, None
    ] * rng.normal(0, 1e-3, (1800, 64))
    entries = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    linked_df = link_similar_vectors(
        make_vectors_df(spark, entries), recall=1 - 1e-7, block_rows=50
    )
    assert rows(
        linked_df, "vec_id", "n_links", "component_id", "kept"
    ) == reference_vector_groups(entries, 0.98)
    assert shipped["sketches"] < 10 * 1800 and shipped["vectors"] < 1800 * 1800 / 50


def test_finds_all_anisotropic_near_duplicates_with_bounded_shuffle(spark, shipped):
    unit_vectors = make_anisotropic_unit_vectors(4000, 0.7, seed=5)
    vectors = np.vstack(
        [
            unit_vectors,
            unit_vectors[:200]
            + np.random.default_rng(5).normal(0, 0.021, (200, 64))[::-1],
        ]
    )
    entries = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = rows(
        link_similar_vectors(make_vectors_df(spark, entries)),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert (
        actual == reference_vector_groups(entries, 0.98)
        and sum(row[1] for row in actual) > 300
    )
    assert shipped["vectors"] < 1000


@pytest.mark.parametrize("mean_cosine", [0, 0.7, 0.8])
def test_candidate_pairs_grow_subquadratically(spark, mean_cosine):
    def count_candidate_pairs(n_vectors):
        unit_vectors = make_anisotropic_unit_vectors(n_vectors, mean_cosine, seed=6)
        sample_df = make_vectors_df(
            spark,
            [(n, vector, 0) for n, vector in enumerate(unit_vectors[:1000].tolist())],
        ).selectExpr(
            "0L AS group",
            "embedding AS vector",
            "xxhash64(vec_id) AS name_high",
            "vec_id AS name_low",
        )
        _, distances = sample_distances(sample_df, 1024)
        plans = [
            LshTables.plan(0.98, 0.999, n_vectors, seed, distances) for seed in range(3)
        ]
        bucket_sizes = [
            np.unique(keys, return_counts=True)[1]
            for plan in plans
            for keys in plan.keys(unit_vectors).T
        ]
        return (
            sum((sizes * (sizes - 1)).sum() for sizes in bucket_sizes) / 2 / len(plans)
        )

    n_pairs_small = count_candidate_pairs(10_000)
    n_pairs_large = count_candidate_pairs(40_000)
    assert n_pairs_large < 6 * n_pairs_small and n_pairs_large < 200 * 40_000


@pytest.mark.parametrize("block_rows", [512, 16])
def test_vector_links_are_counted_once_in_large_cluster(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 32))[
        np.minimum(rng.integers(90, size=500), 59)
    ]
    vectors = centroids + rng.standard_normal(centroids.shape) * rng.choice(
        [0, 0.05, 0.14], (500, 1)
    )
    entries = list(
        zip(
            rng.permutation(500).tolist(),
            vectors.tolist(),
            rng.integers(2, size=500).tolist(),
        )
    )
    linked_df = link_similar_vectors(
        make_vectors_df(spark, entries),
        label_col="label",
        recall=1 - 1e-7,
        block_rows=block_rows,
    )
    assert rows(
        linked_df, "vec_id", "n_links", "component_id", "kept"
    ) == reference_vector_groups(entries, 0.98)


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng, entries = np.random.default_rng(2), []
    for pair_id in range(1000):
        base_vector, orthogonal_vector = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.98 + (1e-9 if pair_id < 500 else -1e-9)
        paired_vector = 7 * (
            cosine * base_vector + math.sqrt(1 - cosine**2) * orthogonal_vector
        )
        entries += [
            (2 * pair_id, base_vector.tolist(), 1),
            (2 * pair_id + 1, paired_vector.tolist(), 1),
        ]
    linked_ids = [
        vec_id
        for vec_id, in rows(
            link_similar_vectors(make_vectors_df(spark, entries)).where("n_links = 1"),
            "vec_id",
        )
    ]
    assert len(linked_ids) >= 990 and max(linked_ids) < 1000


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    entries = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    entries += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in entries]
    entries += [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    linked_df = link_similar_vectors(make_vectors_df(spark, entries), label_col="label")
    assert rows(linked_df, "vec_id", "n_links", "component_id", "kept") == [
        *((None, 3, 30, False), *singletons),
        *((30, 3, 30, True), (31, 3, 30, False), (31, 3, 30, False)),
    ]


def test_sample_embedding_groups_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = reference_vector_groups(
        read_rows(data_dir, "embeddings", "vec_id", "embedding", "label"), 0.98
    )
    assert rows(queries.embedding_duplicates(spark, data_dir)) == expected


def test_lsh_plan_uses_more_hashes_and_tables_for_larger_inputs():
    small_plan, large_plan = (
        LshTables.plan(0.98, 0.999, n_vectors, seed=0) for n_vectors in (10**3, 10**9)
    )
    assert (
        small_plan.n_hashes < large_plan.n_hashes
        and small_plan.n_tables < large_plan.n_tables < 100
    )
