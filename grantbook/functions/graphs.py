"""Transitive closure and connected components, implemented with iterative joins.

Both converge in a number of iterations logarithmic in the longest path. Each iteration is materialized
to the shared scratch directory, so losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on, salted_join
from grantbook.scratch import materialize


def compute_transitive_closure(
    edges: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return every ``role`` reachable from each ``member``, with the shortest path length as ``depth``.

    ``edges`` must contain ``scope_cols``, ``member`` and ``role``. Paths never cross scopes. Cycles are
    allowed, and paths from a node to itself are excluded.

    Most members are users, which have no incoming edges. The loop therefore runs only on the few
    role-to-role edges, and the remaining members are added with a single join at the end.
    """
    direct_edges = materialize(
        edges.where("member <> role")
        .selectExpr(*scope_cols, "member", "role", "1 AS depth")
        .distinct()
    )
    roles = direct_edges.selectExpr(*scope_cols, "role AS member")
    paths = join_on(direct_edges, roles, [*scope_cols, "member"], "semi")
    max_depth = 1
    while True:
        # Path doubling: each new shortest path, up to 2 * max_depth long, has a prefix of exactly max_depth.
        extended_paths = _extend_paths(
            paths.where(f"depth = {max_depth}"), paths, scope_cols
        )
        paths = materialize(
            _keep_shortest_paths(paths.union(extended_paths), scope_cols)
        )
        max_depth *= 2
        if paths.where(f"depth = {max_depth}").isEmpty():
            return _keep_shortest_paths(
                direct_edges.union(_extend_paths(direct_edges, paths, scope_cols)),
                scope_cols,
            )


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    renamed_suffixes = suffixes.selectExpr(
        *scope_cols, "member AS role", "role AS target", "depth AS further"
    )
    return (
        salted_join(prefixes, renamed_suffixes, [*scope_cols, "role"])
        .where("member <> target")
        .selectExpr(*scope_cols, "member", "target AS role", "depth + further AS depth")
    )


def _keep_shortest_paths(paths: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return aggregate(paths, [*scope_cols, "member", "role"], depth="min(depth)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is an undirected edge list with columns ``a`` and ``b``. Roots get no output row of their own.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star centered on its root. The edge count never grows,
    and no adjacency list is collected in a single task.
    """
    parent_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _get_min_roots(parent_edges: DataFrame) -> DataFrame:
    return aggregate(parent_edges, ["node"], least_root="min(root)")


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    min_roots = _get_min_roots(parent_edges).withColumnRenamed("node", "root")
    joined_df = join_on(parent_edges, min_roots, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(least_root, root) AS root")


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and link its other parents to that parent."""
    return (
        join_on(parent_edges, _get_min_roots(parent_edges), ["node"])
        .selectExpr("if(root = least_root, node, root) AS node", "least_root AS root")
        .distinct()
    )


def _is_star_forest(parent_edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = parent_edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    degrees = aggregate(
        endpoints, ["vertex"], points="bool_or(points)", degree="count(*)"
    )
    return degrees.where("points AND degree > 1").isEmpty()
