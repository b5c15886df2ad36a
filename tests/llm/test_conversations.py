"""Tests for conversation repair, checked against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantbook import limits
from grantbook.llm.conversations.audit import audit_repairs
from grantbook.llm.conversations.repair import plan_repairs, get_repaired_turns
from grantbook.llm.conversations.search import RouteSearch, all_routes, chain_routes
from tests.checks import rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "ux", "User", "", None]
TEXTS = [
    "Hello.",
    "Why?\r\n",
    "Go on",
    "漢字。",
    "No! \t\x0b\x0c",
    "e.g",
    "",
    " \n",
    "\xa0",
    None,
    "long " * 2_000,
]
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

role_patterns = st.text("uuaasoUAS-", max_size=24)


def brute_force_best_edits(pattern):
    """Return the minimum ``(cost, edits)``. Partial repairs are compared only if their role initials so far match."""
    best = {"": (0, "")}
    for symbol in [*pattern, None]:
        penalty = bool(symbol and symbol.isupper())
        options = (
            [
                ("D", "", 3),
                ("K", symbol.lower(), penalty),
                ("R", "u", 2 + penalty),
                ("R", "a", 2 + penalty),
            ]
            if symbol
            else []
        )
        options = options[:1] if symbol == "-" else options or [("", "", 0)]
        next_best = {}
        for (prefix, (cost, edits)), inserted, (edit, initial, edit_cost) in product(
            best.items(), ["", "u", "a", "ua", "au"], options
        ):
            initials = re.sub("^s?(ua)+", "ua", prefix + inserted + initial)
            if re.fullmatch("s?(ua)*u?", initials):
                repair = (
                    cost + 2 * len(inserted) + edit_cost,
                    edits + "I" * len(inserted) + edit,
                )
                next_best[initials] = min(repair, next_best.get(initials, repair))
        best = next_best
    return min(
        repair
        for initials, repair in best.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )


def reference_repair(turns):
    """Return the expected audit and repaired roles and texts for one conversation's ``(turn, role, text)`` rows."""
    turns = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in turns
    ]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen, pattern = [], set(), ""
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE_CHARS)[-1:]
        initial = role[0] if role[:1] in tuple("sua") else "o"
        defect = (
            "duplicate"
            if (role, text) in seen
            else None if last_char in tuple(".!?") else "truncated"
        )
        defects.append(defect if last_char else "blank")
        pattern += {None: initial, "truncated": initial.upper()}.get(defects[-1], "-")
        seen.add((role, text))

    cost, edits = brute_force_best_edits(pattern)
    repaired, remaining_turns = [], iter(turns)
    for edit in edits:
        expected_role = (
            "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
        )
        _, role, text = (
            (None, expected_role, "") if edit == "I" else next(remaining_turns)
        )
        repaired += (
            [] if edit == "D" else [(expected_role if edit == "R" else role, text)]
        )
    turn_numbers = {turn for turn, *_ in turns if turn is not None} or {0}
    return (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        *(
            cost,
            edits,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        ),
    ), repaired


def make_edge_case_conversations():
    rng = random.Random(1)

    def random_turn(n_rows):
        text = rng.choice([*TEXTS, *[f"Fact {rng.random()}."] * 12])
        return rng.choice([None, *range(-2, 2 * n_rows)]), rng.choice(ROLES), text

    sizes = {
        None: 9,
        -1: 300,
        **{conv_id: rng.randint(1, 14) for conv_id in range(150)},
    }
    conversations = {
        conv_id: [random_turn(n_rows) for _ in range(n_rows)]
        for conv_id, n_rows in sizes.items()
    }
    return conversations | {
        200: [(0, "user", "Again.")] * 50,
        201: [(n, "user", "") for n in range(20)],
    }


@pytest.mark.parametrize(
    "pattern, cost, edits",
    [
        *(
            ("", 0, ""),
            ("suaua", 0, "KKKKK"),
            ("u", 2, "KI"),
            ("a", 2, "IK"),
            ("s", 3, "D"),
            ("U", 3, "D"),
        ),
        *(
            ("uu", 2, "KR"),
            ("uua", 2, "KIKK"),
            ("u-a", 3, "KDK"),
            ("uA", 1, "KK"),
            ("ssua", 3, "DKKK"),
        ),
    ],
)
def test_repairs_match_hand_computed_examples(pattern, cost, edits):
    assert RouteSearch(pattern).route()[2:] == (cost, edits)


@settings(deadline=None, database=None, max_examples=400)
@given(role_patterns)
def test_search_returns_lexicographically_smallest_min_cost_edits(pattern):
    assert RouteSearch(pattern).route()[2:] == brute_force_best_edits(pattern)


@settings(deadline=None, database=None, max_examples=300)
@given(role_patterns.filter(bool), st.integers(1, 6))
def test_chained_partial_routes_match_full_search(pattern, size):
    starts = range(0, len(pattern), size)
    parts = [
        all_routes(pattern[start : start + size], start == 0, start == starts[-1])
        for start in starts
    ]
    *_, choices = min(chain_routes(parts), key=lambda route: route[2])
    assert (
        "".join(routes[choice].edits for routes, choice in zip(parts, choices))
        == RouteSearch(pattern).route().edits
    )


def test_search_handles_sparse_defects_in_linear_time_without_recursion():
    rng = random.Random(2)
    pattern = "".join(
        rng.choices([role, "", "-", role.upper(), "u"], [16, 1, 1, 1, 1])[0]
        for role in "ua" * 2_000
    )
    search = RouteSearch(pattern)
    assert search.route()[2:] == brute_force_best_edits(pattern)
    assert search.n_expanded < 20 * len(pattern)


@pytest.mark.parametrize("part_rows, window_rows", [(512, 100_000), (4, 100)])
def test_edge_case_repairs_match_brute_force(spark, configure, part_rows, window_rows):
    configure(limits.MAX_WINDOW_ROWS.setting, window_rows)
    conversations = make_edge_case_conversations()
    input_rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(3).shuffle(input_rows)
    turns_df = spark.createDataFrame(input_rows, TURN_SCHEMA).coalesce(3)
    colliding_df = turns_df.withColumns(
        dict.fromkeys(["conversation", "part", "edits", "n_rows", "tie"], F.lit("mine"))
    )
    plans_df = plan_repairs(colliding_df, part_rows=part_rows)

    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    assert rows(audit_repairs(plans_df)) == [
        (conv_id, *audit) for conv_id, (audit, _) in expected.items()
    ]
    assert rows(get_repaired_turns(plans_df)) == [
        (conv_id, turn, *row)
        for conv_id, (_, repaired) in expected.items()
        for turn, row in enumerate(repaired)
    ]
    assert rows(plans_df, "max(size(filter(edits, each -> each.edit <> 'I')))") == [
        (min(part_rows, 300),)
    ]


def test_handles_empty_input_and_gap_count_overflow(spark):
    turns_df = spark.createDataFrame(
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")], TURN_SCHEMA
    )
    empty_df, overflow_df = (
        audit_repairs(plan_repairs(df)) for df in (turns_df.limit(0), turns_df)
    )
    assert rows(empty_df) == [] and empty_df.dtypes == overflow_df.dtypes
    assert rows(overflow_df, "gaps", "cost", "audit") == [(None, 0, "KK")]
