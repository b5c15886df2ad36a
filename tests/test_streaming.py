"""Tests for streaming queries with late and out-of-order input files and restarts between batches."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from grantbook import History
from grantbook.definitions import build_definition_query
from grantbook.streaming import commands, requests, snapshots
from grantbook.streaming.runner import StreamConfig
from tests.checks import assert_matches_sql, rows
from tests.fleets import day, fill_with_edge_cases, write_table


@pytest.fixture
def deliver(fleet, tmp_path):
    """Return a function that flushes a table's buffered rows to a new file and returns its input directory."""
    file_counter = count()

    def flush_table(table):
        staging_path = tmp_path / table / "_arriving"
        write_table(staging_path, table, fleet.rows[table])
        staging_path.rename(staging_path.with_name(f"{next(file_counter)}.parquet"))
        fleet.rows[table] = []
        return str(tmp_path / table)

    return flush_table


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def fail_after_commit(store):
    """Patch the store to raise after it commits a batch but before Spark checkpoints that batch."""
    original_commit = store.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped by the test")

    store.commit = commit_and_fail
    return store


def minute(offset):
    return day(1) + timedelta(minutes=offset)


def test_late_headers_are_counted_once_and_do_not_overwrite_latest_snapshot(
    spark, fleet, deliver, store_dir
):
    fleet.header(1, day(90))
    input_dir = deliver("snapshot_headers")
    store = fail_after_commit(snapshots.open_current_snapshots(spark, store_dir))
    with pytest.raises(StreamingQueryException):
        snapshots.track_current_snapshots(
            store, input_dir, StreamConfig(state_partitions=2)
        ).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"

    fleet.header(2, day(1))
    fleet.header(3, day(5), "other")
    fleet.header(4, day(5), "other")
    assert rows(
        commands.stream_current_snapshots(spark, deliver("snapshot_headers"), store_dir)
    ) == [
        ("srv", "other", 4, day(5), 2),
        ("srv", "shop", 1, day(90), 2),
    ]


def test_running_stream_picks_up_new_files(spark, fleet, deliver, store_dir):
    store = snapshots.open_current_snapshots(spark, store_dir)
    config = StreamConfig("1 second", 1, state_partitions=2)
    query = snapshots.track_current_snapshots(
        store, deliver("snapshot_headers"), config
    )
    try:
        for snapshot_id in [1, 2]:
            fleet.header(snapshot_id, day(snapshot_id))
            deliver("snapshot_headers")
            query.processAllAvailable()
            assert rows(
                store.read("current_snapshots"), "snapshot_id", "n_snapshots"
            ) == [(snapshot_id, snapshot_id)]
    finally:
        query.stop()


def test_plans_are_written_exactly_once_on_batch_replay(
    spark, fleet, deliver, store_dir
):
    data_dir = fill_with_edge_cases(fleet, seed=4).write()
    fleet.rows["access_requests"], pending = (
        fleet.rows["access_requests"][:100],
        fleet.rows["access_requests"][100:],
    )
    input_dir = deliver("access_requests")
    store = fail_after_commit(requests.open_apply_plans(spark, store_dir))
    with pytest.raises(StreamingQueryException):
        requests.process_apply_requests(
            store, input_dir, lambda: History.read(spark, data_dir)
        ).awaitTermination()

    fleet.rows["access_requests"] = pending
    plans_df = commands.stream_apply_plans(
        spark, deliver("access_requests"), data_dir, store_dir
    )
    assert_matches_sql(
        plans_df, data_dir, build_definition_query("executable_statements")
    )


def test_late_membership_record_updates_first_seen_and_clears_is_gained(
    spark, fleet, deliver, store_dir
):
    for snapshot_id in [1, 2, 3]:
        fleet.header(snapshot_id, day(snapshot_id))
    data_dir = fleet.write()

    def ingest_memberships(*snapshot_ids):
        for snapshot_id in snapshot_ids:
            fleet.member(snapshot_id, "clerks", "ann")
        sightings_df = commands.stream_membership_sightings(
            spark, deliver("snapshot_memberships"), data_dir, store_dir
        )
        return rows(sightings_df, "first_seen", "last_seen", "is_gained")

    assert ingest_memberships(2, 3, 99) == [(day(2), day(3), True)]
    assert ingest_memberships(1, 2) == [(day(1), day(3), False)]


def test_late_request_merges_two_bursts(spark, fleet, deliver, store_dir):
    def ingest_requests(kind, *minute_offsets):
        for offset in minute_offsets:
            fleet.request(kind, at=minute(offset))
        return rows(
            commands.stream_request_bursts(
                spark, deliver("access_requests"), store_dir
            ).drop("server_name")
        )

    assert ingest_requests("apply", 0, 30, 90, 90, 120.001) == [
        (minute(0), minute(30), 2, 0),
        (minute(90), minute(90), 2, 0),
    ]
    assert ingest_requests("restore", 60) == [(minute(0), minute(90), 5, 1)]


def test_request_is_confirmed_by_first_snapshot_within_one_week(
    spark, fleet, deliver, store_dir
):
    def run_confirmation_stream():
        input_dirs = deliver("access_requests"), deliver("snapshot_headers")
        return rows(
            commands.stream_request_confirmations(spark, *input_dirs, store_dir),
            "request_id",
            "snapshot_id",
        )

    fleet.request("apply", "source", destination="SHOP ", at=day(10.5))
    fleet.request("restore", "shop", destination="ignored", at=day(10.4))
    fleet.request("remove_all_users", None, at=day(10.5))
    fleet.request("clone", "shop", at=day(10.5))
    fleet.header(1, day(17.5))
    assert run_confirmation_stream() == [(1, 1), (2, None), (3, None)]
    fleet.header(2, day(10.5))
    fleet.header(4, day(12))
    fleet.header(3, day(12))
    assert run_confirmation_stream() == [(1, 3), (2, 2), (3, None)]


def test_confirmation_batch_prunes_event_segments_by_date(
    spark, fleet, deliver, store_dir, monkeypatch
):
    def run_confirmation_stream():
        requests.confirm_requests(
            store, deliver("access_requests"), deliver("snapshot_headers")
        ).awaitTermination()

    store = requests.open_request_confirmations(spark, store_dir)
    for requested_at in (day(1), day(50)):
        fleet.request("restore", "shop", at=requested_at)
        run_confirmation_stream()
    (old_segment, recent_segment), scanned_segments, original_read = (
        store.segments("events"),
        [],
        store.read,
    )
    monkeypatch.setattr(
        store,
        "read",
        lambda table, segments: scanned_segments.extend(segments)
        or original_read(table, segments),
    )
    fleet.header(1, day(55))
    run_confirmation_stream()
    assert recent_segment in scanned_segments and old_segment not in scanned_segments
    assert rows(original_read("confirmations"), "request_id", "snapshot_id") == [
        (1, None),
        (2, 1),
    ]
