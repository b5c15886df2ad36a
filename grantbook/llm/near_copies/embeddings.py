"""Near-duplicate detection for embeddings. For unit vectors, high cosine similarity means low Euclidean distance.

1. Deduplicate identical vectors into one *node*, with its LSH buckets and sketch
   (:mod:`~grantbook.llm.near_copies.hashing`).
2. Collapse each dense cluster of near duplicates into one item per bucket. Members within half the threshold angle
   of the centroid form its *core*: the triangle inequality links them all, so they are counted, not compared.
3. Select items that share a bucket and have similar sketches as *candidates*. No full vectors are shuffled to buckets.
4. Join the candidates to their vectors and compute the exact cosine similarity, once per pair
   (:mod:`~grantbook.llm.near_copies.homes`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, union_all
from grantbook.functions.joins import join_on, lookup_join
from grantbook.llm.arrays import lengths_to_offsets, concat_ranges
from grantbook.llm.frames import (
    quoted_col,
    look_up,
    materialize,
    materialize_narrow,
    unwrap_columns,
    wrap_columns,
)
from grantbook.llm.near_copies.hashing import LshTables
from grantbook.llm.near_copies.homes import assign_tiles
from grantbook.llm.near_copies.tiles import HashBuckets, link_tiles, with_components

# Two hashes of a vector and its label, used in their place as a composite join key.
_VECTOR_KEY_COLUMNS = ("name_high", "name_low")
# Distances are sampled from this many of the largest groups of comparable vectors.
_SAMPLED_GROUPS = 4
# Well above the rounding error of a cosine, so no pair in a core can fall below the threshold.
_CORE_MARGIN = 1e-9
# Angular radius of a cluster, as a multiple of the threshold angle.
_CLUSTER_ANGLE_FACTOR = 1.5
# Clustering stops once this many attempts have each clustered less than one block of nodes.
_MAX_FAILED_ATTEMPTS = 2


def link_similar_vectors(
    rows: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = 256,
    sample_rows: int = 1024,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``. Adds:

    - ``n_links``: the number of other rows linked directly to this one;
    - ``component_id``: the minimum id in the row's connected component, including its own;
    - ``kept``: whether ``component_id`` is the row's own id.

    Pairs below the threshold are never linked. A pair at the threshold is found with probability ``recall`` at
    any table size, and closer pairs with higher probability. Identical vectors are deduplicated before comparison
    and always linked. Every row is hashed. The number of hashes is tuned on the pairwise distances of at most
    ``sample_rows`` vectors.

    Vectors are compared only if they have the same dimension and, with ``label_col``, the same label. A row
    has no links if that label is null, or its vector is null, empty or zero, or has a null or
    non-finite component. Duplicate rows are linked to each other, and a row with a null id is never kept.
    Empty input returns empty output, and input columns with the same names as the results are replaced.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    label = quoted_col(label_col) if label_col else F.lit(0)
    vector = quoted_col(vector_col)
    is_comparable = label.isNotNull() & _is_finite_nonzero(vector)
    keyed = wrap_columns(
        rows,
        id=quoted_col(id_col),
        group=F.xxhash64(label, F.size(vector)),
        vector=F.when(is_comparable, vector),
    )
    keyed = keyed.withColumns(
        {key_col: _hash_vector_key(key_col) for key_col in _VECTOR_KEY_COLUMNS}
    )
    vectors = keyed.where("vector IS NOT NULL").select(
        "id", "group", "vector", *_VECTOR_KEY_COLUMNS
    )

    n_vectors, distances = sample_distances(vectors, sample_rows)
    tables = LshTables.plan(min_cosine, recall, n_vectors, seed, distances)
    nodes = _build_hashed_nodes(vectors, tables)
    candidates, cooccurrences = _find_candidates(
        nodes, vectors, tables, min_cosine, block_rows
    )
    candidates = materialize(
        _with_vectors(
            join_on(
                nodes.select("node", "n_rows", *_VECTOR_KEY_COLUMNS),
                candidates,
                ["node"],
            ),
            vectors,
        )
    )
    verified_links = link_tiles(
        assign_tiles(candidates, cooccurrences, block_rows),
        partial(_cosine_matcher, min_cosine),
    )
    links = verified_links.unionByName(_link_within_cores(candidates))

    weights = nodes.select("node", "least_id", "n_rows", *_VECTOR_KEY_COLUMNS)
    linked = look_up(
        with_components(weights, links),
        aggregate(links, ["node"], n_links="sum(n_links)"),
        "node",
    )
    component_id = F.coalesce("component_id", "id")
    return unwrap_columns(
        look_up(keyed, linked, *_VECTOR_KEY_COLUMNS),
        rows,
        n_links=F.expr("coalesce(n_links, 0) + coalesce(n_rows - 1, 0)"),
        component_id=component_id,
        kept=F.coalesce(F.col("id") == component_id, F.lit(False)),
    )


def sample_distances(vectors: DataFrame, sample_rows: int) -> tuple[int, np.ndarray]:
    """Return the approximate size of the largest ``group`` and a sample of pairwise distances.

    Distances are computed within each of the largest groups, using at most ``sample_rows`` vectors in total.
    """
    sizes = aggregate(
        vectors, ["group"], n=f"approx_count_distinct({_VECTOR_KEY_COLUMNS[0]})"
    ).orderBy(F.desc("n"), "group")
    largest = dict(sizes.take(_SAMPLED_GROUPS))
    per_group = max(1, sample_rows // _SAMPLED_GROUPS)
    predicates = [
        f"group = {group}L AND pmod({_VECTOR_KEY_COLUMNS[0]}, {n // per_group + 1}) = 0"
        for group, n in largest.items()
    ]
    sample = (
        vectors.where(" OR ".join(predicates) or "false")
        .select("group", _VECTOR_KEY_COLUMNS[1], "vector")
        .distinct()
    )
    sample = sample.orderBy(_VECTOR_KEY_COLUMNS[1]).limit(sample_rows).toArrow()
    distances = [np.empty(0)]
    for group in sample["group"].unique().to_pylist():
        members = (
            sample["vector"]
            .filter(sample["group"].to_numpy() == group)
            .combine_chunks()
        )
        unit_vectors = _normalise_vectors(members)[0].reshape(len(members), -1)
        distances.append(
            np.sqrt(
                (2 - 2 * unit_vectors @ unit_vectors.T)[
                    np.triu_indices(len(unit_vectors), 1)
                ].clip(0)
            )
        )
    return max(largest.values(), default=0), np.concatenate(distances)


def _build_hashed_nodes(vectors: DataFrame, tables: LshTables) -> DataFrame:
    """Materialize ``node``, ``least_id``, ``n_rows`` and the hashes of each distinct vector, dropping the vector."""
    distinct = aggregate(
        vectors,
        ["group", *_VECTOR_KEY_COLUMNS],
        least_id="min(id)",
        n_rows="count(*)",
        vector="first(vector)",
    )
    return materialize(
        distinct.withColumn("hashes", _compute_lsh_hashes("vector", tables)).selectExpr(
            *(
                "monotonically_increasing_id() AS node",
                "least_id",
                "n_rows",
                *_VECTOR_KEY_COLUMNS,
                "hashes.sketch",
            ),
            "transform(hashes.keys, (key, pos) -> xxhash64(group, pos, key)) AS buckets",
        )
    )


def _with_vectors(nodes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the ``vector`` column to ``nodes`` by joining on the vector key."""
    joined = lookup_join(
        vectors.select(*_VECTOR_KEY_COLUMNS, "vector"),
        materialize_narrow(nodes),
        _VECTOR_KEY_COLUMNS,
    )
    return joined.drop(*_VECTOR_KEY_COLUMNS).dropDuplicates(["node"])


def _find_candidates(
    nodes: DataFrame,
    vectors: DataFrame,
    tables: LshTables,
    min_cosine: float,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate ``node`` with its ``home`` group and ``is_core``, and the groups' co-occurrences."""
    items = nodes.selectExpr("node", "n_rows", "sketch", "0F AS reach", "buckets")
    buckets = HashBuckets(items, block_rows)
    clusters = []
    n_failed_attempts = 0
    # Each attempt extracts one cluster from every hot bucket.
    while (
        n_failed_attempts < _MAX_FAILED_ATTEMPTS
        and (members := buckets.crowded_members()) is not None
    ):
        clusters.append(
            _build_clusters(
                _assign_leaders(nodes, members, len(clusters)),
                vectors,
                tables,
                min_cosine,
            )
        )
        n_failed_attempts += clusters[-1].count() < block_rows
        clustered = materialize_narrow(join_on(items, clusters[-1], ["node"]))
        buckets = buckets.replacing(clustered, _collapse_clusters(clustered))
    sketch_links = link_tiles(
        buckets.tiles().drop("pos", "core"),
        partial(_sketch_matcher, tables.sketch_distance),
    )

    # Clusters have negative ids and form their own groups. Other nodes use their minimum non-cluster root.
    groups = aggregate(
        sketch_links, ["node"], home="if(node < 0, node, min(if(root < 0, node, root)))"
    )
    candidates = union_all(
        [groups.where("node >= 0").selectExpr("*", "false AS is_core"), *clusters]
    ).drop("centre")
    return candidates, join_on(sketch_links, groups, ["node"]).select("root", "home")


def _assign_leaders(nodes: DataFrame, members: DataFrame, attempt: int) -> DataFrame:
    """Assign each hot-bucket member a ``leader``: the node with the minimum salted hash across its hot buckets.

    Near duplicates almost always get the same leader, even when individual tables split them across buckets.
    """
    node_keys = nodes.select("node", *_VECTOR_KEY_COLUMNS)
    members = materialize_narrow(
        join_on(members.select("node", "bucket"), node_keys, ["node"])
    )
    leaders = aggregate(
        members,
        ["bucket"],
        first=f"min(struct(xxhash64({attempt}, {_VECTOR_KEY_COLUMNS[0]}), node))",
    )
    return aggregate(
        join_on(members, leaders, ["bucket"]),
        node_keys.columns,
        leader="min(first).node",
    )


def _build_clusters(
    members: DataFrame, vectors: DataFrame, tables: LshTables, min_cosine: float
) -> DataFrame:
    """Return the ``members`` that are close to their leader, with the centroid's sketch as ``centre``.

    A cluster's core is assigned a separate ``home`` group.
    """

    @F.arrow_udf("array<double>")
    def normalise(vectors: pa.Array) -> pa.Array:
        components, offsets = _normalise_vectors(vectors)
        return pa.ListArray.from_arrays(offsets, components)

    angle = math.acos(min_cosine)
    unit_vectors = materialize(
        _with_vectors(members, vectors).select(
            "node", "leader", normalise("vector").alias("unit")
        )
    )
    dot = F.expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
    with_leader = join_on(
        unit_vectors,
        unit_vectors.selectExpr("node AS leader", "unit AS centre"),
        ["leader"],
    )
    neighbours = materialize(
        with_leader.where(dot > max(math.cos(_CLUSTER_ANGLE_FACTOR * angle), 0)).drop(
            "centre"
        )
    )
    centroids = _compute_centroids(neighbours)
    is_core = dot > F.col("norm") * (math.cos(angle / 2) + _CORE_MARGIN)
    group_id = -1 - 2 * F.col("leader") - is_core.cast("int")
    sketches = centroids.select(
        "leader", _compute_lsh_hashes("centre", tables).sketch.alias("centre")
    )
    assigned = join_on(neighbours, centroids, ["leader"]).select(
        "node", "leader", group_id.alias("home"), is_core.alias("is_core")
    )
    return materialize(join_on(assigned, sketches, ["leader"]).drop("leader"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return the sum of the unit vectors for each leader, and its norm. Singleton clusters are dropped."""
    components = members.selectExpr("leader", "posexplode(unit)")
    sums = aggregate(
        components, ["leader", "pos"], total="sum(col)", n="count(*)"
    ).where("n > 1")
    centroid_expr = "sort_array(collect_list(struct(pos, total))).total"
    return materialize_narrow(
        aggregate(
            sums, ["leader"], centre=centroid_expr, norm="sqrt(sum(total * total))"
        )
    )


def _collapse_clusters(members: DataFrame) -> DataFrame:
    """Collapse each cluster into one representative item in each of its members' buckets.

    The item has the centroid's sketch and a radius, ``reach``, that covers the sketches of all members.
    """
    squared_distance = "aggregate(zip_with(sketch, centre, (a, b) -> pow(int(a) - b, 2)), 0D, (total, term) -> total + term)"
    representatives = aggregate(
        members,
        ["home", "centre AS sketch"],
        reach=f"float(sqrt(max({squared_distance})))",
    )
    cluster_buckets = members.selectExpr(
        "home", "explode(buckets) AS bucket"
    ).distinct()
    cluster_items = join_on(cluster_buckets, representatives, ["home"]).selectExpr(
        "home AS node", "1L AS n_rows", "sketch", "reach", "array(bucket) AS buckets"
    )
    return materialize_narrow(cluster_items)


def _link_within_cores(candidates: DataFrame) -> DataFrame:
    cores = candidates.where("is_core").select("node", "n_rows", "home")
    totals = aggregate(cores, ["home"], root="min(node)", core_rows="sum(n_rows)")
    return join_on(cores, totals, ["home"]).selectExpr(
        "node", "root", "core_rows - n_rows AS n_links"
    )


def _hash_vector_key(salt: str) -> Column:
    return F.when(F.isnotnull("vector"), F.xxhash64(F.lit(salt), "group", "vector"))


def _is_finite_nonzero(vector: Column) -> Column:
    """Return true for a finite, non-zero vector, otherwise false or null. Spark orders NaN above infinity."""
    max_abs = F.greatest(
        F.abs(F.array_max(vector).cast("double")),
        F.abs(F.array_min(vector).cast("double")),
    )
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & F.forall(vector, lambda component: component.isNotNull())
    )


def _normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened L2-normalised vectors and their offsets. Rescales before squaring to avoid overflow."""
    sizes = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    offsets = lengths_to_offsets(sizes)
    components /= np.repeat(
        np.maximum.reduceat(np.abs(components), offsets[:-1]), sizes
    )
    components /= np.repeat(
        np.sqrt(np.add.reduceat(components**2, offsets[:-1])), sizes
    )
    return components, offsets


def _compute_lsh_hashes(vector: str, tables: LshTables) -> Column:
    @F.arrow_udf("keys array<long>, sketch array<tinyint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        components, offsets = _normalise_vectors(vectors)
        sizes = np.diff(offsets)
        keys = np.empty((len(vectors), tables.n_tables), dtype=np.int64)
        sketches = np.empty((len(vectors), tables.sketch_bytes), dtype=np.int8)
        for size in np.unique(sizes):
            indices = np.flatnonzero(sizes == size)
            unit_vectors = components[
                concat_ranges(offsets[indices], sizes[indices])
            ].reshape(-1, size)
            keys[indices], sketches[indices] = tables.keys(
                unit_vectors
            ), tables.sketches(unit_vectors)
        return pa.StructArray.from_arrays(
            [_to_list_array(keys), _to_list_array(sketches)], ["keys", "sketch"]
        )

    return hash_vectors(vector)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _sketch_matcher(max_distance: float, items: pa.RecordBatch) -> Callable:
    sketches = (
        items["sketch"].flatten().to_numpy().reshape(len(items), -1).astype(np.float32)
    )
    squared_norms = (sketches**2).sum(axis=1)
    radii = items["reach"].to_numpy() + max_distance / 2

    def match_blocks(first: slice, second: slice) -> np.ndarray:
        squared_distances = (
            squared_norms[first, None]
            + squared_norms[second]
            - 2 * sketches[first] @ sketches[second].T
        )
        return squared_distances <= (radii[first, None] + radii[second]) ** 2

    return match_blocks


def _cosine_matcher(min_cosine: float, items: pa.RecordBatch) -> Callable:
    components, offsets = _normalise_vectors(items["vector"])

    def match_blocks(first: slice, second: slice) -> np.ndarray:
        size = offsets[first.start + 1] - offsets[first.start]
        left, right = (
            components[offsets[side.start] : offsets[side.stop]]
            for side in (first, second)
        )
        return left.reshape(-1, size) @ right.reshape(-1, size).T >= min_cosine

    return match_blocks
