"""Tests for the broadcasts, shuffles and rewrites that determine memory and disk usage for a large fleet."""

import re
from collections import Counter
from itertools import product

import pytest

from grantbook import Catalog, History, limits
from grantbook.functions.expressions import pack_columns, unpack_columns
from grantbook.functions.joins import lookup_join
from grantbook.mining import outliers, removal_risk
from grantbook.operators import changes, reports
from grantbook.plans import audit, impact
from grantbook.scratch import materialize
from grantbook.sources.store import TableStore
from grantbook.sources.tables import read_requests
from grantbook.streaming import requests
from tests.checks import rows
from tests.fleets import Fleet, day, fill_with_edge_cases, write_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def shuffles_of(configure, plan_of):
    """Disable automatic broadcast joins and return a helper that lists each shuffle's input columns."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_shuffle_columns(df):
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(df))
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return fill_with_edge_cases(Fleet(tmp_path_factory.mktemp("odd")), seed=2).write()


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, configure, plan_of, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    lookup = spark.range(0, 20_000, 1, 1).selectExpr(
        "'server ' || id div 100 AS server_name", "id % 100 AS local_id"
    )
    facts = spark.range(50_000).selectExpr(
        "'server ' || id % 7 AS server_name", "id AS local_id"
    )
    joined = lookup_join(facts, materialize(lookup), lookup.columns, how)
    assert not re.search("Broadcast|Sort", plan_of(joined))
    assert joined.count() == 100


def test_pack_and_unpack_columns_round_trip(spark):
    # Synthetic names containing the packing format's delimiters and escape sequences.
    texts = [None, "", "n", "\x1f", "\x1b", "\x1bn", "\x1bs", "\x1be", "\x1b\x1f", "é "]
    pairs = spark.createDataFrame(list(product(texts, texts)), "a string, b string")
    assert rows(
        unpack_columns(
            pairs.selectExpr(f"{pack_columns(['a', 'b'])} AS item"), "item", ["a", "b"]
        )
    ) == rows(pairs)


def test_grants_are_expanded_per_snapshot_after_last_shuffle(spark, fleet, shuffles_of):
    for n in range(70):
        fleet.header(n, day(n))
        fleet.grant(n, "clerks", "CONNECT")
        fleet.user(n, "ann", disabled=n >= 65)
        if 60 <= n < 68:
            fleet.grant(n, "ann", "SELECT", "sales")
    observations = removal_risk.build_grant_observations(
        History.read(spark, fleet.write())
    )
    assert not any(
        {"snapshot_id", "permission_name"} <= columns
        for columns in shuffles_of(observations)
    )
    assert rows(
        observations.where("user_name = 'ann'"), "snapshot_id", "grantee", "removed"
    ) == [(n, "disabled" if n >= 65 else "U", n == 67) for n in range(60, 68)]


def test_history_boundaries_are_filtered_before_shuffling_changes(
    spark, odd, monkeypatch
):
    history = History.read(spark, odd)
    left_inputs = []
    original_join = changes.join_on
    monkeypatch.setattr(
        changes,
        "join_on",
        lambda left, *args: left_inputs.append(left) or original_join(left, *args),
    )
    [(n_changes,)] = rows(changes.count_changes(history), "sum(n_grants + n_roles)")
    assert [left.count() for left in left_inputs if "is_held" in left.columns] == [
        n_changes
    ]


def test_fact_tables_are_compared_bytewise_in_one_pass(
    spark, fleet, shuffles_of, monkeypatch
):
    for n, sid in enumerate(
        [b"\xff", b"\xff", b"\xfe", b"\xf0\x1f", b"\xf0\x1bs", b"", None, None]
    ):
        fleet.header(n, day(n))
        fleet.user(n, "ann", sid=sid)
    captured_dfs = []
    original_number_rows = changes.number_rows
    monkeypatch.setattr(
        changes,
        "number_rows",
        lambda df, *args: captured_dfs.append(df) or original_number_rows(df, *args),
    )
    unchanged = changes.find_unchanged_snapshots(History.read(spark, fleet.write()))
    assert rows(unchanged, "snapshot_id", "same_as_snapshot_id", "n_rows") == [
        (1, 0, 1),
        (7, 6, 1),
    ]
    assert (
        sum(
            bool(columns & {"item", "user_name", "role_name"})
            for columns in shuffles_of(captured_dfs[0])
        )
        == 2
    )


@pytest.fixture
def one_large_snapshot(spark, fleet, configure):
    configure(limits.ROWS_PER_TASK.setting, 100)
    fleet.header(1, day(1))
    for n in [*range(1_000), 0]:
        fleet.grant(1, "ann", "SELECT", f"schema {n // 2}", f"table {n}")
    return History.read(spark, fleet.write())


def max_partition_rows(df):
    return max(Counter(rows(df, "spark_partition_id()")).values())


def test_grant_deduplication_avoids_skew_for_single_file_and_grantee(
    one_large_snapshot,
):
    grants = reports.get_distinct_grants(one_large_snapshot)
    assert grants.count() == 1_000
    assert max_partition_rows(grants) < 200


def test_change_detection_avoids_skew_for_large_database(one_large_snapshot):
    snapshots = changes.build_grant_timeline(one_large_snapshot)
    transitions = changes.find_transitions(
        one_large_snapshot.permissions, snapshots, ["user_name", "object_name"]
    )
    assert transitions.where("is_held").count() == 1_000
    assert max_partition_rows(transitions.where("is_held")) < 300


def test_header_join_and_repartition_receive_one_row_per_snapshot(
    spark, fleet, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n in range(3):
        fleet.header(n, day(n))
        for table_id in range(n, n + 200):
            fleet.grant(n, "ann", "SELECT", "sales", f"table {table_id}")
    shuffle_inputs = []
    original_with_header = changes.with_header
    original_spread = changes.spread
    monkeypatch.setattr(
        changes,
        "with_header",
        lambda df, *args: shuffle_inputs.append(df) or original_with_header(df, *args),
    )
    monkeypatch.setattr(
        changes,
        "spread",
        lambda df, *args: shuffle_inputs.append(df) or original_spread(df, *args),
    )
    result = changes.snapshot_changes(History.read(spark, fleet.write()))
    assert rows(result, "snapshot_id", "change", "object_name") == [
        *[(1, "added", "table 200"), (1, "removed", "table 0")],
        *[(2, "added", "table 201"), (2, "removed", "table 1")],
    ]
    assert [df.count() for df in shuffle_inputs] == [3, 3]


@pytest.mark.parametrize("task_rows", [100, 100_000])
def test_snapshot_diff_handles_snapshots_spanning_arrow_batches(
    spark, fleet, configure, task_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure(limits.ROWS_PER_TASK.setting, task_rows)
    for n in range(2):
        fleet.header(n, day(n))
    for table_id, n in product([*range(50), 0], range(2)):
        fleet.grant(n, "ann", "SELECT", "sales", f"table {table_id + n}")
    result = changes.snapshot_changes(History.read(spark, fleet.write()))
    assert rows(result, "change", "object_name") == [
        ("added", "table 50"),
        ("removed", "table 0"),
    ]


def test_only_closed_validity_periods_join_on_end_position(spark, odd, monkeypatch):
    history = History.read(spark, odd)
    left_inputs_by_key = {}
    original_join = changes.join_on

    def spy_on_join(left, right, keys, *args):
        left_inputs_by_key[keys[-1]] = left
        return original_join(left, right, keys, *args)

    monkeypatch.setattr(changes, "join_on", spy_on_join)
    [(n_closed, n_periods)] = rows(
        changes.grant_validity_periods(history), "count(valid_to)", "count(*)"
    )
    assert left_inputs_by_key["end_position"].count() == n_closed < n_periods


def test_items_are_not_replicated_to_unused_peer_groups(spark, fleet, monkeypatch):
    fleet.header(1, day(1))
    for name in ["ann", "bob"]:
        fleet.user(1, name)
        for n in range(10):
            fleet.grant(1, name, "SELECT", f"schema {n}")
    aggregate_inputs = []
    original_aggregate = outliers.aggregate

    def spy_on_aggregate(df, keys, **measures):
        aggregate_inputs.append(df)
        return original_aggregate(df, keys, **measures)

    monkeypatch.setattr(outliers, "aggregate", spy_on_aggregate)
    scores = outliers.score_unusual_access(History.read(spark, fleet.write()))
    assert rows(scores, "peer_group", "n_items", "score") == [("team", 10, 0)] * 2
    assert max(df.count() for df in aggregate_inputs if "circle" in df.columns) == 20


def test_upsert_reuses_staged_segment_and_splits_it_on_update(spark, tmp_path):
    store = TableStore(
        spark,
        str(tmp_path),
        {"plans": "request_id bigint, seq bigint"},
        segment_rows=100,
    )
    inserts = spark.range(1_000).selectExpr("id AS request_id", "1L AS seq")
    segment = store.stage("plans", inserts)
    store.upsert({"plans": segment}, inserts.select("request_id"))
    assert store.segments("plans") == [segment]

    updates = inserts.where("request_id = 7").selectExpr("request_id", "2L AS seq")
    store.upsert({"plans": store.stage("plans", updates)}, updates.select("request_id"))
    assert len(store.segments("plans")) >= 10
    assert rows(store.read("plans")) == [(n, 2 if n == 7 else 1) for n in range(1_000)]


def test_scripted_and_live_items_are_compared_in_one_shuffle(spark, odd, shuffles_of):
    pending = impact.find_pending_changes(
        Catalog.read(spark, odd), History.read(spark, odd), read_requests(spark, odd)
    )
    assert sum("kind" in columns for columns in shuffles_of(pending)) == 1


def test_streamed_plans_are_written_once(spark, one_large_snapshot, fleet, tmp_path):
    for _ in range(3):
        fleet.request("apply", "shop")
    fleet.user(1, "ann")
    data_dir = fleet.write()
    inbox_dir = tmp_path / "inbox"
    write_table(
        inbox_dir / "1.parquet", "access_requests", fleet.rows["access_requests"]
    )
    schemas = requests.open_apply_plans(spark, str(tmp_path / "plans")).schemas
    store = TableStore(spark, str(tmp_path / "plans"), schemas, segment_rows=100)
    stream = requests.process_apply_requests(
        store, str(inbox_dir), lambda: History.read(spark, data_dir)
    )
    stream.processAllAvailable()
    stream.stop()
    assert store.read("plans").count() > 3_000
    assert store.unused_segments() == []


def test_request_time_lookup_does_not_shuffle_header_columns_with_grants(
    spark, odd, shuffles_of
):
    access = audit.get_access_at_request_time(
        History.read(spark, odd), read_requests(spark, odd)
    )
    grant_shuffles = [
        columns
        for columns in shuffles_of(access)
        if columns & {"item", "permission_name"}
    ]
    assert grant_shuffles and not any(
        "server_name" in columns for columns in grant_shuffles
    )


def test_rollup_aggregates_grants_before_joining_headers(
    one_large_snapshot, shuffles_of
):
    rollup = reports.access_rollup(one_large_snapshot)
    assert not any(
        {"server_name", "permission_name"} <= columns for columns in shuffles_of(rollup)
    )
    assert rows(rollup, "n_grants", "n_grantees") == [(1_000, 1)] * 3
