"""Test the shared helper functions against plain Python reference results."""

import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantbook import limits
from grantbook.functions.expressions import (
    aggregate,
    name_key,
    set_fingerprint,
    timestamp_literal,
)
from grantbook.functions.graphs import connected_components, compute_transitive_closure
from grantbook.functions.joins import flag_matches, join_on, salted_join
from grantbook.functions.numbering import number_rows
from grantbook.functions.tsql import render_optional, render
from grantbook.sources.batches import build_range_predicates
from tests.checks import rows


@pytest.fixture
def table(spark):
    def create_df(columns, values):
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in values])
        )

    return create_df


def test_name_key_ignores_case_and_trailing_spaces(table):
    names_df = table("name", [("ÉLAN  ",), (" Ann",), ("Tab\t",)])
    assert rows(names_df, name_key("name")) == [(" ann",), ("tab\t",), ("élan",)]


def test_render_escapes_names_to_prevent_sql_injection(table):
    # The SQL injection payload is synthetic test data.
    names_df = table("name", [("x']; DROP TABLE t --",)])
    expected = (
        "N'x'']; DROP TABLE t --' [x']]; DROP TABLE t --] \\ x']; DROP TABLE t --"
    )
    assert rows(names_df, render("N'{name}' [{name}] \\ {name}")) == [(expected,)]


def test_render_propagates_null_and_render_optional_omits_clause(table):
    names_df = table("name", [("a",), (None,)])
    assert rows(names_df, render("[{name}]"), render_optional(" IN [{name}]")) == [
        (None, ""),
        ("[a]", " IN [a]"),
    ]


def test_timestamp_literal_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError):
        timestamp_literal(datetime(2024, 1, 1, tzinfo=UTC))


def test_set_fingerprint_ignores_order_and_distinguishes_null_from_empty_string(table):
    members = [
        (1, "x", None),
        (1, "y", ""),
        (2, "y", ""),
        (2, "x", None),
        (3, None, "x"),
        (3, "y", ""),
    ]
    members += [(4, "x", ""), (4, "y", "")]
    fingerprints = dict(
        rows(
            aggregate(
                table("id a b", members),
                ["id"],
                print=f"to_json({set_fingerprint(['a', 'b'])})",
            )
        )
    )
    assert fingerprints[1] == fingerprints[2] and len(set(fingerprints.values())) == 3


def test_joins_are_null_safe_and_flag_matches_does_not_duplicate_rows(table):
    left_df = table("k a", [(None, 1), (1, 2), (2, 3)])
    right_df = table("k b", [(None, 7), (1, 8), (1, 9)])
    assert rows(join_on(left_df, right_df, ["k"])) == [
        (None, 1, 7),
        (1, 2, 8),
        (1, 2, 9),
    ]
    assert rows(join_on(left_df, right_df, ["k"], "anti")) == [(2, 3)]
    assert rows(flag_matches(left_df, right_df, ["k"], "found")) == [
        (None, 1, True),
        (1, 2, True),
        (2, 3, False),
    ]


def test_salted_join_returns_each_matching_pair_once(table, configure):
    configure(limits.MAX_UNSALTED_ROWS.setting, 8)
    left = (
        [("hot", n // 2) for n in range(90)]
        + [(None, n) for n in range(20)]
        + [("cold", 1), ("alone", 1)]
    )
    right = [("hot", n) for n in range(5)] + [(None, 1), ("cold", 2), ("cold", 2)]
    expected = Counter(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )
    assert (
        Counter(rows(salted_join(table("k a", left), table("k b", right), ["k"])))
        == expected
    )


@pytest.mark.parametrize("max_window_rows", [0, 40, 10_000])
@pytest.mark.parametrize("group", [["g"], []])
def test_row_numbers_do_not_depend_on_window_size_limit(
    table, configure, group, max_window_rows
):
    configure(limits.MAX_WINDOW_ROWS.setting, max_window_rows)
    rng = random.Random(3)
    values = [
        (rng.choice(["hot"] * 8 + ["a", "b", None, None]), rng.randrange(60))
        for _ in range(400)
    ]
    numbered_df = number_rows(table("g v", values), group, [F.desc("v")], "n")

    counts, expected = Counter(), []
    for g, v in sorted(values, key=lambda row: -row[1]):
        key = (g,) if group else ()
        counts[key] += 1
        expected.append((*key, v, counts[key]))
    assert Counter(rows(numbered_df, *group, "v", "n")) == Counter(expected)


def test_transitive_closure_matches_breadth_first_search(table):
    rng = random.Random(5)
    edges = [("chain", n, n + 1) for n in range(19)] + [
        ("ring", n, (n + 1) % 5) for n in range(5)
    ]
    edges += [(None, rng.randrange(25), rng.randrange(25)) for _ in range(45)] + [
        ("ring", 2, 2)
    ]

    expected = set()
    for scope, start in {edge[:2] for edge in edges}:
        visited, frontier, depth = {start}, {start}, 0
        while frontier:
            frontier = {
                role
                for edge_scope, member, role in edges
                if edge_scope == scope and member in frontier
            } - visited
            visited, depth = visited | frontier, depth + 1
            expected |= {(scope, start, role, depth) for role in frontier}
    assert Counter(
        rows(compute_transitive_closure(table("scope member role", edges), ["scope"]))
    ) == Counter(expected)


def test_connected_components_match_disjoint_set_union(table):
    rng = random.Random(7)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)),
    ]
    edges += [(999, leaf) for leaf in range(300, 400)] + [(500, 500)]

    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert rows(connected_components(table("a b", edges))) == expected


def test_range_predicates_cover_every_row_once_in_order(table):
    ids_df = table("id", [(2**33 + n // 3,) for n in range(30)])
    batches = [
        rows(ids_df.where(predicate))
        for predicate in build_range_predicates(ids_df, "id", 3)
    ]
    assert all(batches) and sum(batches, []) == rows(ids_df)
    assert len(build_range_predicates(ids_df.where("false"), "id", 3)) == 3
