"""Tests for the physical plan properties that let jobs scale to a large fleet."""

import re

import pytest

from grantbook import Catalog, History, limits
from grantbook.cli import get_commands
from grantbook.functions import graphs, numbering
from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on, lookup_join, salted_join
from grantbook.functions.numbering import number_rows
from grantbook.operators import queries
from grantbook.operators.snapshots import fetch_snapshots
from grantbook.plans import clone
from grantbook.sources.tables import read_requests
from tests.checks import rows
from tests.fleets import day


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster-scale data by disabling auto-broadcast and lowering the per-task size thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure(limits.MAX_WINDOW_ROWS.setting, 1000)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0L, id) AS key"
    )


def capture_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition.

    Skew is measured in bytes, so the rows must retain ``id``; the key alone compresses too well to register as skewed.
    """
    stats = aggregate(
        df.selectExpr("id", "spark_partition_id() AS task"),
        ["task"],
        n="count(*)",
        last="max(id)",
    )
    sizes = [size for _, size, _ in rows(stats)]
    return max(sizes) / sum(sizes)


def test_hot_key_is_split_across_chained_aggregations_and_joins(like_a_cluster, skewed):
    counts = aggregate(skewed, ["key"], n="count(*)")
    min_ids = aggregate(skewed, ["key"], first="min(id)")
    assert (
        largest_partition_share(skewed.join(counts, "key").join(min_ids, "key")) > 0.5
    )
    assert (
        largest_partition_share(
            join_on(join_on(skewed, counts, ["key"]), min_ids, ["key"])
        )
        < 0.3
    )


def test_salted_join_distributes_output_across_partitions(
    spark, like_a_cluster, skewed
):
    grants = spark.range(20).selectExpr("0L AS key", "id AS right")
    assert largest_partition_share(salted_join(skewed, grants, ["key"])) < 0.3


def test_high_degree_role_traversal_is_distributed_across_partitions(
    spark, like_a_cluster
):
    members = spark.range(2_000).selectExpr(
        "id + 100 AS member", "0L AS role", "1 AS depth"
    )
    parents = spark.range(1, 30).selectExpr("0L AS member", "id AS role", "1 AS depth")
    assert (
        largest_partition_share(
            graphs._extend_paths(members, parents, []).withColumnRenamed("member", "id")
        )
        < 0.4
    )


def test_large_group_is_numbered_across_partitions(like_a_cluster, skewed):
    numbered = number_rows(skewed, ["key"], ["id"], "n")
    assert numbered.where("n <> if(key = 0, id / 2 + 1, 1)").isEmpty()
    assert largest_partition_share(numbered.where("n > 0")) < 0.3


@pytest.mark.parametrize(
    "name",
    ["restore_plan", "remove_all_users_plan", "remove_login_plan", "answer_requests"],
)
def test_small_plans_are_numbered_without_materialization(
    spark, data_root, monkeypatch, name
):
    monkeypatch.setattr(
        numbering, "materialize", lambda df: pytest.fail(f"stored {df.columns}")
    )
    assert not get_commands()[name](spark, str(data_root / "sf0.001")).isEmpty()


def test_single_user_plan_from_large_snapshot_is_not_materialized(
    spark, fleet, like_a_cluster, monkeypatch
):
    fleet.header(1, day(1))
    for n in range(2_000):
        fleet.user(1, f"user {n}")
        fleet.grant(1, f"user {n}", "CONNECT")
    fleet.request("apply", "shop", user="USER 7")
    monkeypatch.setattr(
        numbering, "materialize", lambda df: pytest.fail(f"stored {df.columns}")
    )
    assert get_commands()["apply_plan"](spark, fleet.write()).count() == 23


def test_clone_reads_only_snapshots_of_requested_server(spark, fleet):
    for snapshot_id, server in enumerate(["other", "srv", "third"]):
        fleet.database(server=server)
        fleet.header(snapshot_id, day(1), server=server)
        fleet.member(snapshot_id, "clerks", "ann")
    fleet.request("clone", user="ann", new_user="bob")
    data_dir, fetched_ids = fleet.write(), []
    history = History.read(spark, data_dir)
    spy_history = History(
        history.table, lambda ids: fetched_ids.extend(rows(ids)) or history
    )
    targets = clone.find_clone_targets(
        Catalog.read(spark, data_dir), spy_history, read_requests(spark, data_dir)
    )
    assert rows(targets, "snapshot_id") == fetched_ids == [(1,)]


def test_lookup_is_broadcast_only_within_byte_threshold(
    spark, configure, skewed, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    for name_length, is_broadcast in [(64, True), (128, False)]:
        lookup = spark.range(100).selectExpr(
            "id AS key", f"repeat('é', {name_length}) AS name"
        )
        lookup_join(skewed, lookup, ["key"]).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_snapshot_id_filter_is_pushed_down_to_parquet(
    spark, configure, data_root, capsys
):
    history = History.read(spark, str(data_root / "sf0.001"))
    headers = history.headers.where("database_name = 'TenantHub'")
    list_filtered = fetch_snapshots(history, headers).permissions
    configure(limits.MAX_LISTED_SNAPSHOTS.setting, 1)
    range_filtered = fetch_snapshots(history, headers).permissions
    assert re.search(
        r"PushedFilters: \[In\(snapshot_id",
        capture_explain_output(list_filtered, capsys),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(snapshot_id",
        capture_explain_output(range_filtered, capsys),
    )
    assert (
        rows(list_filtered)
        == rows(range_filtered)
        == rows(history.permissions.join(headers, "snapshot_id", "semi"))
    )


def test_access_report_shuffles_once_and_prunes_credential_columns(
    spark, data_root, capsys
):
    plan = capture_explain_output(
        queries.current_permissions(spark, str(data_root / "sf0.001")), capsys
    )
    assert plan.count("hashpartitioning") == 1
    assert not re.search(
        r"password_hash|\bsid\b|Python|Cartesian|NestedLoop|Window", plan
    )
