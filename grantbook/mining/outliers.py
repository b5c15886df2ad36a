"""Rank users by how unusual their access is, so that access reviews can prioritise outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, name_key, row_hash, union_all
from grantbook.functions.joins import join_on, lookup_join
from grantbook.functions.numbering import number_rows
from grantbook.functions.partitions import spread
from grantbook.mining.access import ITEM_KEY, get_access_items, find_teams
from grantbook.operators.snapshots import (
    current_snapshots,
    drop_failed_captures,
    with_header,
    filter_history_by_headers,
)
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, SNAPSHOT_USER_COLUMNS
from grantbook.sources.tables import History

# An item's `kind` identifies its role or permission, regardless of the specific securable.
_DETAIL_EXPRS = (
    f"{row_hash(['role_name', 'class_desc', 'state', 'permission_name'])} AS kind",
    "concat_ws(' ', role_name, state, permission_name, schema_name, object_name, column_name) AS description",
    """coalesce(role_name IN ('db_owner', 'db_securityadmin'),
                class_desc = 'DATABASE' AND permission_name = 'CONTROL' AND state IN ('G', 'W')) AS gives_control""",
    "if(object_name IS NULL, 1, 0.8D) AS reach",
)
# Candidate peer groups (`circle`) in priority order, each with the number of features compared. Same-named
# users in other databases have different securables, so they are compared by kind rather than by item.
_PEER_GROUPS_EXPR = f"""stack(3, 1, xxhash64(1, snapshot_id, team), n_items,
                        2, xxhash64(2, {name_key("user_name")}), n_kinds,
                        3, xxhash64(3, snapshot_id), n_items) AS (closeness, circle, n_traits)"""
_TRAIT_EXPR = "if(closeness = 2, kind, item) AS trait"
# Weights for an item whose user has no baseline, and for an item already held at the baseline.
_NEWCOMER, _SETTLED = 0.9, 0.7
_SURPRISE_WEIGHT = 0.8


def score_unusual_access(history: History, lookback_days: int = 30) -> DataFrame:
    """Return an anomaly ``score`` from 0 to 1 and a fleet-wide ``rank`` for each user in the latest snapshots.

    A user's ``n_peers`` peers come from the first available ``peer_group``: similar users in the database
    (``team``), same-named users in other databases (``namesakes``), or the whole ``database``. The main
    component of the score is:

    ``surprise``
        Each direct role or grant is scored as the fraction of peers that lack it, times its rarity in the fleet
        and in the database. Items that give control of the database get the maximum rarity, and object-level
        items are slightly down-weighted. Scores of newly gained items accumulate, while previously held items
        are down-weighted and contribute only their maximum. ``oddest_item`` is the top item to review.

    The remainder is the mean of two Jaccard distances between sets of direct roles and grants:

    ``peer_distance``
        Distance from the peer average, or 0 if the user has no peers.
    ``history_distance``
        Distance from the user's own access ``lookback_days`` earlier; ``n_gained`` and ``n_lost`` count the
        changes since then. Null for a user with no baseline, whose score uses half the peer distance instead.
    """
    latest = filter_history_by_headers(history, _with_baseline(history, lookback_days))
    items = materialize(get_access_items(latest, *_DETAIL_EXPRS))
    kinds = materialize(items.selectExpr(*SNAPSHOT_USER_COLUMNS, "kind").distinct())
    peer_shares, peer_distances = _compare_with_peers(items, kinds)
    baseline_diff = materialize(_compare_with_baseline(history, latest.headers, items))
    change_counts = aggregate(
        baseline_diff,
        SNAPSHOT_USER_COLUMNS,
        n_gained="count_if(NOT was_held)",
        n_lost="count_if(NOT is_held)",
        n_ever="count(*)",
    ).where("n_gained < n_ever")

    users = latest.users.selectExpr(*SNAPSHOT_USER_COLUMNS).distinct()
    baseline_flags = join_on(
        baseline_diff.where("is_held"), change_counts, SNAPSHOT_USER_COLUMNS, "semi"
    )
    surprise_scores = _score_surprise(
        union_all(
            [
                _with_rarity_weight(items, kinds, users.count()),
                peer_shares,
                baseline_flags,
            ]
        ),
        3 * items.count(),
    )
    for metrics in (peer_distances, change_counts, surprise_scores):
        users = join_on(users, metrics, SNAPSHOT_USER_COLUMNS, "left")
    users = users.fillna(0, ["n_items", "n_peers", "peer_distance", "surprise"])
    distance_expr = (
        "(peer_distance + coalesce(history_distance, peer_distance / 2)) / 2"
    )
    scored = with_header(users, latest.headers).selectExpr(
        *(
            *DATABASE,
            "user_name",
            "n_items",
            "peer_group",
            "n_peers",
            "peer_distance",
            "n_gained",
            "n_lost",
        ),
        "(n_gained + n_lost) / n_ever AS history_distance",
        "oddest_item",
        "surprise",
        f"{_SURPRISE_WEIGHT} * surprise + (1 - {_SURPRISE_WEIGHT}) * {distance_expr} AS score",
    )
    return number_rows(
        scored, [], [F.desc("score"), F.desc("n_items"), *DATABASE, "user_name"], "rank"
    )


def _with_baseline(history: History, lookback_days: int) -> DataFrame:
    """Return the latest headers with a ``baseline_id`` column.

    The baseline is the last usable snapshot at least ``lookback_days`` older, falling back to the earliest one.
    """
    latest_headers = current_snapshots(history.headers)
    usable_headers = join_on(
        drop_failed_captures(history).headers,
        latest_headers.selectExpr(*DATABASE, "capture_date AS latest"),
        DATABASE,
    )
    lookback_condition = f"capture_date <= latest - make_dt_interval({lookback_days})"
    baselines = aggregate(
        usable_headers.where("capture_date < latest"),
        DATABASE,
        baseline_id=f"""coalesce(max(if({lookback_condition}, struct(capture_date, snapshot_id), NULL)),
                                 min(struct(capture_date, snapshot_id))).snapshot_id""",
    )
    return join_on(latest_headers, baselines, DATABASE, "left")


def _compare_with_peers(
    items: DataFrame, kinds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the per-item ``peer_share`` and per-user ``peer_distance`` for users who have peers.

    Intersection and union sizes are summed over all peers from per-group counts, avoiding pairwise comparisons.
    Peer groups (``circle``) are selected from their sizes alone, and features are counted only in selected groups.
    """
    users = materialize(
        join_on(
            find_teams(items),
            aggregate(kinds, SNAPSHOT_USER_COLUMNS, n_kinds="count(*)"),
            SNAPSHOT_USER_COLUMNS,
        )
    )
    members = users.selectExpr(*SNAPSHOT_USER_COLUMNS, _PEER_GROUPS_EXPR)
    peer_groups = aggregate(
        members, ["circle"], n_peers="count(*) - 1", circle_traits="sum(n_traits)"
    )
    candidates = join_on(members, peer_groups.where("n_peers > 0"), ["circle"])
    selected_groups = aggregate(
        candidates,
        SNAPSHOT_USER_COLUMNS,
        chosen="min(struct(closeness, circle, n_traits, n_peers, circle_traits))",
    )
    selected_groups = materialize(
        selected_groups.selectExpr(*SNAPSHOT_USER_COLUMNS, "chosen.*")
    )

    peers = materialize(
        join_on(members.drop("n_traits"), selected_groups, ["circle"], "semi")
    )
    peer_access = union_all(
        [
            join_on(items, peers.where("closeness <> 2"), SNAPSHOT_USER_COLUMNS),
            join_on(kinds, peers.where("closeness = 2"), SNAPSHOT_USER_COLUMNS),
        ]
    )
    holder_counts = aggregate(
        peer_access, ["circle", _TRAIT_EXPR], n_others="count(*) - 1"
    ).where("n_others > 0")
    user_features = join_on(items, selected_groups, SNAPSHOT_USER_COLUMNS).selectExpr(
        *SNAPSHOT_USER_COLUMNS, "circle", "n_peers", "item", _TRAIT_EXPR
    )
    shared_features = materialize(
        join_on(user_features, holder_counts, ["circle", "trait"]).drop("circle")
    )
    overlap_totals = aggregate(
        shared_features.selectExpr(
            *SNAPSHOT_USER_COLUMNS, "trait", "n_others"
        ).distinct(),
        SNAPSHOT_USER_COLUMNS,
        overlap="sum(n_others)",
    )
    overlaps = join_on(
        selected_groups, overlap_totals, SNAPSHOT_USER_COLUMNS, "left"
    ).fillna(0, ["overlap"])
    return shared_features.selectExpr(
        *SNAPSHOT_USER_COLUMNS, "item", "n_others / n_peers AS peer_share"
    ), overlaps.selectExpr(
        *SNAPSHOT_USER_COLUMNS,
        "elt(closeness, 'team', 'namesakes', 'database') AS peer_group",
        "n_peers",
        "1 - overlap / (n_peers * n_traits + (circle_traits - n_traits) - overlap) AS peer_distance",
    )


def _with_rarity_weight(items: DataFrame, kinds: DataFrame, n_users: int) -> DataFrame:
    """Return ``items`` with a rarity ``weight`` that approaches 1 when no other user holds the item or its kind."""
    fleet_counts = materialize(aggregate(kinds, ["kind"], n_in_fleet="count(*)"))
    database_counts = aggregate(items, ITEM_KEY, n_in_database="count(*)").where(
        "n_in_database > 1"
    )
    items_with_counts = join_on(
        lookup_join(items, fleet_counts, ["kind"]), database_counts, ITEM_KEY, "left"
    ).fillna(1, ["n_in_database"])
    rarity_expr = (
        f"reach * (2 * (1 - log({n_users + 2}, n_in_fleet)) + 1 / n_in_database) / 3"
    )
    return items_with_counts.selectExpr(
        *SNAPSHOT_USER_COLUMNS,
        "item",
        "description",
        f"if(gives_control, 1, {rarity_expr}) AS weight",
    )


def _score_surprise(item_metrics: DataFrame, n_rows: int) -> DataFrame:
    """Aggregate per-item metrics into a ``surprise`` score for each user.

    Each item has a ``weight`` row, plus optional ``peer_share`` and ``was_held`` rows. Users with no baseline
    have no ``was_held`` rows. A single shuffle by user serves both to merge these rows and to aggregate them.
    """
    metric_columns = ("weight", "description", "peer_share", "was_held")
    by_user = spread(
        item_metrics.selectExpr(*SNAPSHOT_USER_COLUMNS, "item", *metric_columns),
        SNAPSHOT_USER_COLUMNS,
        n_rows,
    )
    items = aggregate(
        by_user,
        [*SNAPSHOT_USER_COLUMNS, "item"],
        **{name: f"max({name})" for name in metric_columns},
    ).fillna(0, ["peer_share"])
    recency_weight_expr = f"CASE was_held WHEN false THEN 1 WHEN true THEN {_SETTLED} ELSE {_NEWCOMER} END"
    return aggregate(
        items.selectExpr(
            "*", f"(1 - peer_share) * weight * {recency_weight_expr} AS oddness"
        ),
        SNAPSHOT_USER_COLUMNS,
        n_items="count(*)",
        oddest_item="max(if(oddness > 0, struct(oddness, description), NULL)).description",
        surprise="round(greatest(max(oddness), 1 - exp(sum(ln(1 - oddness)) FILTER (WHERE NOT was_held))), 9)",
    )


def _compare_with_baseline(
    history: History, snapshots: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each user's current and baseline items, flagged with ``is_held`` and ``was_held``."""
    baselines = snapshots.where("baseline_id IS NOT NULL").selectExpr(
        "baseline_id AS snapshot_id", "snapshot_id AS newest_id"
    )
    baseline_items = with_header(
        get_access_items(filter_history_by_headers(history, baselines)), baselines
    )
    all_items = union_all(
        [
            items.selectExpr(
                *SNAPSHOT_USER_COLUMNS, "item", "true AS is_held", "false AS was_held"
            ),
            baseline_items.selectExpr(
                "newest_id AS snapshot_id",
                "user_name",
                "item",
                "false AS is_held",
                "true AS was_held",
            ),
        ]
    )
    return aggregate(
        all_items,
        [*SNAPSHOT_USER_COLUMNS, "item"],
        is_held="bool_or(is_held)",
        was_held="bool_or(was_held)",
    )
