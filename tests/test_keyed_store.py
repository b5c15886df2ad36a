"""Test keyed tables for correct reads after upserts and deletes, and for write amplification per batch."""

import random
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from grantbook import History
from grantbook.jobs import current_grants
from grantbook.sources.keyed import KeyedStore
from grantbook.streaming import commands
from tests.checks import rows
from tests.fleets import day, write_table

SCHEMA = "name string, value bigint"


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: KeyedStore(
        spark, str(tmp_path / "store"), {"values": SCHEMA}, {"values": ["name"]}
    )


@pytest.fixture
def rows_written(tmp_path):
    """Return a function that counts the rows in files added to the store since its last call."""
    seen_files = set()

    def count_new_rows():
        new_files = set((tmp_path / "store" / "tables").rglob("*.parquet")) - seen_files
        seen_files.update(new_files)
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    return count_new_rows


def test_random_upserts_and_deletes_match_reference_dict(spark, open_store):
    rng, names, expected, pending_segment_counts = (
        random.Random(1),
        [None, *"abcdefghi"],
        {},
        [],
    )
    for batch_id in range(8):
        upserts = {
            name: [batch_id] * rng.randint(1, 3)
            for name in rng.sample(names, 9 if batch_id == 0 else 2)
        }
        deleted_keys = rng.sample(names, 2)
        expected = {
            name: values
            for name, values in expected.items()
            if name not in deleted_keys
        } | upserts

        store = open_store()
        upserts_df = spark.createDataFrame(
            [(name, value) for name in upserts for value in upserts[name]], SCHEMA
        )
        deletes_df = spark.createDataFrame(
            [(name,) for name in deleted_keys], "name string"
        )
        store.commit(
            store.stage_changes(
                "values", upserts_df.coalesce(1), deletes_df.coalesce(1)
            )
        )
        pending_segment_counts.append(len(store.segments("values_changes")))
        expected_rows = sorted(
            ((name, value) for name in expected for value in expected[name]),
            key=lambda row: row[0] or "",
        )
        assert rows(open_store().read("values")) == expected_rows
        assert rows(store.look_up("values", upserts_df.select("name"))) == rows(
            upserts_df
        )
    assert max(pending_segment_counts) > 1 and 0 in pending_segment_counts[1:]


def test_staged_changes_are_not_visible_and_reads_are_snapshot_isolated(
    spark, open_store
):
    store = open_store()
    initial_df = spark.range(3).selectExpr("string(id) AS name", "0L AS value")
    store.commit(store.stage_changes("values", initial_df))
    previous_version_df = store.read("values")
    staged = store.stage_changes(
        "values", initial_df.limit(0), removed=initial_df.where("name = '1'")
    )
    assert rows(open_store().read("values")) == rows(initial_df)
    store.commit(staged)
    assert rows(store.read("values"), "name") == [("0",), ("2",)] and rows(
        previous_version_df
    ) == rows(initial_df)


def test_compaction_writes_table_once_in_non_overlapping_segments(
    spark, open_store, rows_written
):
    store = open_store()
    for n_keys in (30_000, 40_000):
        batch_df = spark.range(n_keys, numPartitions=2).selectExpr(
            "string(id) AS name", f"{n_keys}L AS value"
        )
        store.commit(store.stage_changes("values", batch_df))
        assert rows_written() == 2 * n_keys and not store.segments("values_changes")
    segment_ranges = sorted(store.extents(store.segments("values")).values())
    assert len(segment_ranges) >= 4 and all(
        previous.high < current.low for previous, current in pairwise(segment_ranges)
    )
    assert rows(open_store().read("values")) == rows(batch_df)


def test_sparse_merge_writes_only_changed_databases(
    spark, fleet, tmp_path, rows_written
):
    for snapshot_id, database in enumerate([*range(20_000), *range(0, 20_000, 400)]):
        fleet.header(snapshot_id, day(snapshot_id / 1000), f"db {database}")
        for permission in ("SELECT", f"DO {snapshot_id}"):
            fleet.grant(snapshot_id, "ann", permission)
    history = History.read(spark, fleet.write())
    store = current_grants.open_current_grants(spark, str(tmp_path / "store"))
    current_grants.merge_snapshots(store, history.where("snapshot_id < 20000"))
    assert rows_written() >= 60_000
    current_grants.merge_snapshots(store, history.where("snapshot_id >= 20000"))
    assert rows_written() == 50 * 4
    assert rows(store.read("grants"), "count(*)", "count_if(snapshot_id >= 20000)") == [
        (40_000, 100)
    ]


def test_sparse_membership_batch_writes_only_changed_rows(
    spark, fleet, tmp_path, rows_written
):
    for snapshot_id in range(1000):
        fleet.header(snapshot_id, day(snapshot_id // 500), f"db {snapshot_id % 500}")
    data_dir = fleet.write()
    input_dir = tmp_path / "inbox"
    batches = [
        [
            (snapshot_id, "clerks", f"user {n}")
            for snapshot_id in range(500)
            for n in range(60)
        ],
        [(snapshot_id, "clerks", "user 1") for snapshot_id in range(500, 1000, 10)],
    ]
    for batch_id, memberships in enumerate(batches):
        rows_written()
        write_table(
            input_dir / f"{batch_id}.parquet", "snapshot_memberships", memberships
        )
        result_df = commands.stream_membership_sightings(
            spark, str(input_dir), data_dir, str(tmp_path / "store")
        )
    assert rows_written() == 50
    assert rows(result_df, "count(*)", "count_if(last_seen > first_seen)") == [
        (30_000, 50)
    ]


def test_sparse_request_batch_writes_only_affected_time_buckets_and_bursts(
    spark, fleet, tmp_path, rows_written
):
    input_dir = tmp_path / "inbox"
    batches = [
        [
            (server, day(day_offset))
            for server in range(100)
            for day_offset in [*range(100)] * 2
        ],
        [(server, day(server) - timedelta(minutes=5)) for server in range(0, 100, 2)],
    ]
    for batch_id, requests in enumerate(batches):
        rows_written()
        fleet.rows["access_requests"] = []
        for server, requested_at in requests:
            fleet.request("apply", at=requested_at, server=f"server {server}")
        write_table(
            input_dir / f"{batch_id}.parquet",
            "access_requests",
            fleet.rows["access_requests"],
        )
        bursts_df = commands.stream_request_bursts(
            spark, str(input_dir), str(tmp_path / "store")
        )
    assert rows_written() == 50 * 3
    assert rows(bursts_df, "count(*)", "count_if(n_requests = 3)") == [(10_000, 50)]
