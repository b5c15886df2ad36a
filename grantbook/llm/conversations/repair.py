"""Detect faults in conversations and find the minimum-cost edits that make their roles alternate.

Spark sorts the rows and flags their faults; the search receives one character per row and no text.
Conversations are split into *parts* with a bounded row count. Nearly all fit in one part and need one shuffle.
The parts of a long conversation are searched in separate tasks, once per pair of entry and exit states, and a
tree reduction over the costs selects which routes to use. The result is independent of the part size.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import LookupTable, join_on
from grantbook.functions.numbering import GroupRowNumberer
from grantbook.llm.conversations.search import (
    DELETE,
    FORCED_DELETE,
    RouteSearch,
    all_routes,
    chain_routes,
    steps_of,
)
from grantbook.llm.frames import quoted_col, materialize

_STEP_TYPE = pa.struct(
    {"edit": pa.string(), "row": pa.int32(), "role": pa.string(), "cost": pa.int32()}
)
_ROUTE_TYPE = pa.struct(
    {"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64(), "edits": pa.string()}
)
_CHAIN_TYPE = pa.struct([*_ROUTE_TYPE.fields[:3], ("taken", pa.list_(pa.int32()))])
_PART_KEYS = ["conversation", "part"]

_TRIMMED_TEXT_EXPR = r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM text)"
_FAULT_EXPR = f"""CASE WHEN {_TRIMMED_TEXT_EXPR} = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
                  WHEN substring(binary({_TRIMMED_TEXT_EXPR}), -1) NOT IN (binary('.'), binary('!'), binary('?'))
                  THEN 'truncated' END"""
_ROLE_CODE_EXPR = "if(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), 'o')"
_ROLE_PATTERN_EXPR = f"""array_join(transform(given, row -> CASE WHEN row.fault IS NULL THEN {_ROLE_CODE_EXPR}
    WHEN row.fault = 'truncated' THEN upper({_ROLE_CODE_EXPR}) ELSE '{FORCED_DELETE}' END), '')"""
_EDITS_EXPR = f"""transform(steps, step -> named_struct(
    'edit', step.edit, 'cost', step.cost, 'fault', given[step.row].fault, 'turn', given[step.row].turn,
    'old_role', given[step.row].role,
    'role', if(step.edit = '{DELETE}', NULL, coalesce(step.role, given[step.row].role)),
    'text', coalesce(given[step.row].text, '')))"""


def plan_repairs(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_rows: int = 512,
) -> DataFrame:
    """Plan edits that leave each conversation empty, or as an optional system row followed by user-assistant pairs.

    Rows are ordered by integer turn, nulls first, with ties broken by role and text. A role is identified by its
    first letter. A row's ``fault`` is the first match among ``blank``, ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. An ``edit`` is K (keep, cost 0), R (change the role, 2), I (insert an empty row, 2) or D (delete, 3),
    and retaining a truncated row costs 1 more. The minimum-cost edit sequence is chosen, with ties going to the
    first in ASCII order.

    Returns one row per ``part_rows`` rows of a conversation. Other input columns are dropped:

    - ``conv_id``, ``part`` (zero-based) and ``is_last``;
    - ``edits``, in order: ``edit``, ``cost``, ``fault``, ``turn``, ``old_role``, ``role`` and ``text``. Inserted
      rows have a null ``turn`` and ``old_role``, and deleted rows have a null ``role``;
    - ``before``: the ``turn`` and ``old_role`` of the row preceding the part.

    A null role or text is treated as a single space, and null is a valid conversation ID. Identical rows count
    as duplicates. Texts have no length limit, and empty input produces an empty DataFrame.
    """
    if part_rows < 2:
        raise ValueError(f"part_rows must be at least 2, got {part_rows}")
    rows = turns.select(
        # Wrap the ID in a struct, which is never null, to get a null-safe join key.
        F.struct(quoted_col(id_col).alias("id")).alias("conversation"),
        quoted_col(turn_col).cast("long").alias("turn"),
        *(
            F.make_valid_utf8(
                F.coalesce(quoted_col(source_col).cast("string"), F.lit(" "))
            ).alias(name)
            for name, source_col in {"role": role_col, "text": text_col}.items()
        ),
    )
    multi_part_sizes = materialize(
        aggregate(rows, ["conversation"], n_rows="count(*)").where(
            f"n_rows > {part_rows}"
        )
    )
    if multi_part_sizes.isEmpty():
        return _plan_single_part(rows)
    lookup = LookupTable(multi_part_sizes)
    multi_part_plans = _plan_multi_part(
        lookup.join(rows, ["conversation"]), multi_part_sizes, part_rows
    )
    return _plan_single_part(lookup.join(rows, ["conversation"], "anti")).unionByName(
        multi_part_plans
    )


def get_repaired_turns(plans: DataFrame) -> DataFrame:
    """Apply :func:`plan_repairs` output, returning ``conv_id``, ``turn`` (renumbered from 0), ``role`` and ``text``."""
    retained = plans.selectExpr(
        "conv_id",
        "part",
        "is_last",
        f"filter(edits, each -> each.edit <> '{DELETE}') AS kept",
    )
    running_total = "sum(size(kept)) OVER (PARTITION BY conv_id ORDER BY part)"
    offsets = retained.where("NOT is_last").selectExpr(
        "conv_id", "part + 1 AS part", f"{running_total} AS start"
    )
    with_offsets = join_on(retained.where("part > 0"), offsets, ["conv_id", "part"])
    return (
        with_offsets.unionByName(
            retained.where("part = 0").withColumn("start", F.lit(0))
        )
        .selectExpr("conv_id", "start", "posexplode(kept)")
        .selectExpr("conv_id", "start + pos AS turn", "col.role", "col.text")
    )


def _plan_single_part(rows: DataFrame) -> DataFrame:
    """Plan repairs for conversations that fit in one part."""
    is_duplicate = "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1 AS is_repeat"
    parts = _collect_part_rows(
        rows.repartition("conversation").selectExpr(
            "*", is_duplicate, "0L AS part", "true AS is_last"
        )
    )
    null_previous_row = F.lit(None).cast("struct<turn long, old_role string>")
    return _finalize_plans(
        parts.withColumns(
            {"steps": _find_min_cost_steps("pattern"), "before": null_previous_row}
        )
    )


def _plan_multi_part(rows: DataFrame, sizes: DataFrame, part_rows: int) -> DataFrame:
    """Plan repairs for conversations of any size. Each row must include its conversation's ``n_rows``."""
    with_tiebreaker = materialize(
        rows.withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = GroupRowNumberer(sizes, ["conversation"]).apply(
        with_tiebreaker, ["turn", "role", "text", "tie"], "place"
    )
    dedup_keys = ["conversation", "role", "text"]
    flagged = join_on(
        numbered, aggregate(numbered, dedup_keys, first_place="min(place)"), dedup_keys
    ).selectExpr(
        "*",
        "place > first_place AS is_repeat",
        f"(place - 1) div {part_rows} AS part",
        f"(place - 1) div {part_rows} = (n_rows - 1) div {part_rows} AS is_last",
    )
    parts = materialize(
        _collect_part_rows(flagged).withColumn(
            "routes", _find_routes("pattern", F.col("part") == 0, "is_last")
        )
    )

    max_parts = sizes.selectExpr(f"ceil(max(n_rows) / {part_rows})").first()[0]
    last = "element_at(given, -1)"
    boundaries = parts.selectExpr(
        "conversation",
        "part + 1 AS part",
        f"named_struct('turn', {last}.turn, 'old_role', {last}.role) AS before",
    )
    route_choices = join_on(
        _select_routes(parts, max_parts, part_rows), boundaries, _PART_KEYS, "left"
    )
    routed = join_on(parts, route_choices, _PART_KEYS)
    return materialize(
        _finalize_plans(
            routed.withColumn(
                "steps", _expand_route_steps("pattern", F.expr("routes[choice]"))
            )
        )
    )


def _select_routes(parts: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Select one of each part's ``routes`` by tree reduction, merging ``fan_in`` parts into one at each level."""
    if max_parts == 1:
        return parts.selectExpr(
            *_PART_KEYS,
            "int(array_position(routes.cost, array_min(routes.cost)) - 1) AS choice",
        )
    costs_expr = "struct(part, transform(routes, route -> array(route.entry, route.exit, route.cost)) AS costs)"
    part_costs = parts.selectExpr(
        "conversation", f"{costs_expr} AS outline", f"part div {fan_in} AS part"
    )
    groups = aggregate(
        part_costs, _PART_KEYS, costs="sort_array(collect_list(outline)).costs"
    )
    groups = materialize(
        groups.select(*_PART_KEYS, _chain_part_routes("costs").alias("routes"))
    )
    return (
        join_on(
            groups, _select_routes(groups, -(-max_parts // fan_in), fan_in), _PART_KEYS
        )
        .selectExpr(*_PART_KEYS, "posexplode(routes[choice].taken)")
        .selectExpr("conversation", f"part * {fan_in} + pos AS part", "col AS choice")
    )


def _collect_part_rows(flagged: DataFrame) -> DataFrame:
    """Collect each part's rows into the sorted ``given`` array and derive their role ``pattern``."""
    row_expr = f"struct(turn, role, text, is_repeat, {_FAULT_EXPR} AS fault)"
    parts = aggregate(
        flagged, [*_PART_KEYS, "is_last"], given=f"sort_array(collect_list({row_expr}))"
    )
    return parts.selectExpr("*", f"{_ROLE_PATTERN_EXPR} AS pattern")


def _finalize_plans(parts: DataFrame) -> DataFrame:
    return parts.selectExpr(
        "conversation.id AS conv_id",
        "part",
        "is_last",
        f"{_EDITS_EXPR} AS edits",
        "before",
    )


def _find_min_cost_steps(pattern_col: str) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_STEP_TYPE)))
    def find_min_cost_steps_udf(patterns: pa.Array) -> pa.Array:
        encoded = patterns.dictionary_encode()
        routes = (
            (pattern, RouteSearch(pattern).route())
            for pattern in encoded.dictionary.to_pylist()
        )
        steps = [
            list(steps_of(pattern, route.entry, route.edits))
            for pattern, route in routes
        ]
        return pa.array(steps, pa.list_(_STEP_TYPE)).take(encoded.indices)

    return find_min_cost_steps_udf(pattern_col)


def _find_routes(pattern_col: str, is_first: Column, is_last_col: str) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_ROUTE_TYPE)))
    def find_routes_udf(
        patterns: pa.Array, first_flags: pa.Array, last_flags: pa.Array
    ) -> pa.Array:
        routes = map(
            cache(all_routes),
            patterns.to_pylist(),
            first_flags.to_pylist(),
            last_flags.to_pylist(),
        )
        return pa.array(routes, pa.list_(_ROUTE_TYPE))

    return find_routes_udf(pattern_col, is_first, is_last_col)


def _chain_part_routes(costs_col: str) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_CHAIN_TYPE)))
    def chain_routes_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            (chain_routes(parts.as_py()) for parts in groups), pa.list_(_CHAIN_TYPE)
        )

    return chain_routes_udf(costs_col)


def _expand_route_steps(pattern_col: str, route: Column) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_STEP_TYPE)))
    def expand_steps_udf(
        patterns: pa.Array, entry_states: pa.Array, edits: pa.Array
    ) -> pa.Array:
        steps = map(
            steps_of, patterns.to_pylist(), entry_states.to_pylist(), edits.to_pylist()
        )
        return pa.array(map(list, steps), pa.list_(_STEP_TYPE))

    return expand_steps_udf(pattern_col, route.entry, route.edits)
