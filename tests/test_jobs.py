"""Tests for the persisted output of batch jobs, including crash recovery and idempotent reruns."""

from pathlib import Path

import pytest

from grantbook import Catalog, History, read_requests
from grantbook.definitions import prepend_definitions
from grantbook.jobs import (
    answer,
    commands,
    current_grants,
    nightly,
    queries,
    retention,
    snapshot,
)
from grantbook.jobs.deliveries import DELIVERY_TABLES, get_delivery_schema
from grantbook.jobs.history import REPORT_TABLE, HistoryStore
from grantbook.jobs.ingest import load_catalog_exports
from grantbook.operators import drift, reports
from grantbook.plans.apply import apply_plan
from grantbook.plans.impact import find_pending_changes
from grantbook.sources.exports import EXPORT_FORMATS, write_export
from grantbook.sources.schemas import CATALOG_TABLES, HISTORY_TABLES, SERVER_SNAPSHOT
from grantbook.sources.store import TableStore
from grantbook.sources.tables import read_table
from tests.checks import assert_matches_sql, rows
from tests.fleets import day, fill_with_edge_cases, write_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


def collect_history_rows(history):
    return {table: rows(history.table(table)) for table in HISTORY_TABLES}


@pytest.fixture
def shop(fleet):
    """Build a fleet with a live shop database, two old snapshots and an orphaned row from a failed capture.

    The password hash is synthetic.
    """
    fleet.database("master", 1)
    fleet.database("shop", 5)
    fleet.login(300, "ann_login", sid=b"\x01", secret=b"\x00\xfe")
    fleet.principal(5, "ann", sid=b"\x01")
    fleet.principal(6, "clerks", "R")
    fleet.live_member(6, 5)
    fleet.securable("SCHEMA", 5, "sales", owner=5)
    fleet.securable("OBJECT", 50, "orders", schema_id=5)
    fleet.live_grant(6, "SELECT", "OBJECT_OR_COLUMN", 50)
    fleet.live_grant(300, "CONNECT SQL", "SERVER", db=None)
    for snapshot_id, captured_at, db in [(1, day(1), "shop"), (2, day(100), "dropped")]:
        fleet.header(snapshot_id, captured_at, db)
        fleet.user(snapshot_id, "old")
    fleet.grant(9, "leftover", "CONNECT")
    return fleet


def test_capture_stores_live_access_with_new_snapshot_ids(spark, shop, tmp_path):
    shop.request("apply", "shop")
    data_dir = shop.write()
    catalog = Catalog.read(spark, data_dir)
    store = HistoryStore(spark, str(tmp_path / "history"), seed=data_dir)
    added = snapshot.snapshot_everything(store, catalog, day(120))

    assert collect_history_rows(added) == {
        "snapshot_headers": [
            (n, "srv", db, day(120))
            for n, db in enumerate([SERVER_SNAPSHOT, "master", "shop"], 10)
        ],
        "snapshot_users": [
            (
                12,
                "ann",
                "S",
                "SQL_USER",
                None,
                "ann_login",
                "S",
                False,
                b"\x01",
                b"\x00\xfe",
            )
        ],
        "snapshot_roles": [(12, "clerks", "R", "DATABASE_ROLE", None)],
        "snapshot_memberships": [(12, "clerks", "ann")],
        "snapshot_permissions": [
            (
                12,
                "OBJECT_OR_COLUMN",
                "G",
                "GRANT",
                "SELECT",
                "sales",
                "orders",
                None,
                "clerks",
            )
        ],
        "snapshot_server_permissions": [
            (10, "GRANT CONNECT SQL", "SERVER_PERMISSION", "ann_login")
        ],
    }
    history = History.read(spark, str(tmp_path / "history"))
    assert rows(drift.find_surplus_access(catalog, history)) == []
    assert (
        rows(find_pending_changes(catalog, history, read_requests(spark, data_dir)))
        == []
    )


def test_new_history_can_exclude_system_databases(spark, shop, tmp_path):
    history_dir = str(tmp_path / "history")
    added_df = queries.snapshot_all_databases(
        spark, shop.write(), history_dir, day(120), include_system=False
    )
    assert rows(added_df, "snapshot_id", "database_name", "n_users") == [(1, "shop", 1)]


def test_appends_to_plain_history_tables_in_place(spark, shop):
    data_dir = shop.write()
    for run_time in [day(120), day(121), day(120)]:
        queries.snapshot_server(spark, data_dir, data_dir, run_time)
    assert rows(History.read(spark, data_dir).headers, "snapshot_id") == [
        (1,),
        (2,),
        (10,),
        (11,),
    ]


def test_job_on_persistent_history_requires_run_time(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="run_time"):
        queries.nightly_run(spark, shop.write(), str(tmp_path / "history"))


def test_new_request_is_captured_when_run_time_is_reused(spark, shop, tmp_path):
    def capture(*database_names):
        shop.rows["access_requests"].clear()
        for database_name in database_names:
            shop.request("snapshot", database_name)
        added_df = queries.snapshot_database(
            spark, shop.write(), str(tmp_path / "history"), day(120)
        )
        return rows(added_df, "snapshot_id", "database_name", "n_users")

    assert capture("shop") == [(1, "shop", 1)]
    assert capture("master") == [(2, "master", 0)]
    assert capture("master", "shop") == [(1, "shop", 1), (2, "master", 0)]


def test_long_history_skips_repeated_runs_and_prunes_segments_on_read(
    spark, shop, tmp_path, monkeypatch
):
    shop.request("apply", "shop", snapshot=6)
    store = HistoryStore(spark, str(tmp_path / "history"))
    snapshot.snapshot_all_databases(store, Catalog.read(spark, shop.write()), day(1))
    del shop.rows["sys_databases"][0]
    data_dir = shop.write()
    for run_day in [*range(2, 11), 1]:
        snapshot.snapshot_all_databases(
            store, Catalog.read(spark, data_dir), day(run_day)
        )
    assert rows(store.history().headers, "count(*)", "max(snapshot_id)") == [(11, 11)]

    daily_segments = store.segments("snapshot_permissions")
    scanned_dirs = set()
    original_read = TableStore.read

    def read_and_track_files(self, table, segments=None):
        df = original_read(self, table, segments)
        scanned_dirs.update(Path(file).parent.name for file in df.inputFiles())
        return df

    def get_scanned_days(job):
        scanned_dirs.clear()
        job(History.read(spark, store.folder))
        return [
            run_day
            for run_day, segment in enumerate(daily_segments, 1)
            if Path(segment).name in scanned_dirs
        ]

    monkeypatch.setattr(TableStore, "read", read_and_track_files)
    assert get_scanned_days(reports.current_permissions) == [1, 10]
    assert get_scanned_days(
        lambda history: apply_plan(history, read_requests(spark, data_dir))
    ) == [5]
    assert (
        get_scanned_days(lambda _: retention.purge_snapshots(store, day(10), 6)) == []
    )
    assert rows(store.history().permissions, "snapshot_id") == [
        (n,) for n in range(5, 12)
    ]


def test_plain_tables_replaced_by_purge_are_listed_as_unused(spark, shop, tmp_path):
    data_dir = shop.write()
    seeded = HistoryStore(spark, str(tmp_path / "history"), seed=data_dir)
    in_place = HistoryStore(spark, data_dir)
    for store, expected in [
        (seeded, []),
        (in_place, ["snapshot_headers.parquet", "snapshot_users.parquet"]),
    ]:
        retention.purge_snapshots(store, day(120), 90)
        assert [Path(segment).name for segment in store.unused_segments()] == expected


def test_delivery_import_with_colliding_ids_is_idempotent_and_atomic(
    spark, tmp_path, monkeypatch
):
    def deliver(number, **tables):
        for table in DELIVERY_TABLES:
            write_rows(
                tmp_path / str(number) / f"{table}.parquet",
                get_delivery_schema(table),
                tables.get(table, []),
            )
        imported_df = commands.import_server_histories(
            spark, str(tmp_path / str(number)), number, history_dir
        )
        return rows(
            imported_df,
            "snapshot_id",
            "server_name",
            "local_id",
            "delivery",
            "n_memberships",
        )

    history_dir = str(tmp_path / "history")
    headers = [
        ("b", 1, "shop", day(1)),
        ("a", 1, "shop", day(2)),
        ("a", 2, "shop", day(3)),
    ]
    members = [
        ("b", 1, "clerks", "ann"),
        ("b", 1, "clerks", "ann"),
        ("a", 2, "clerks", "bob"),
        ("a", 9, "lost", "x"),
    ]
    assert deliver(0) == []
    assert deliver(1, headers=headers[:2], memberships=members[:2]) == [
        (1, "a", 1, 1, 0),
        (2, "b", 1, 1, 2),
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HistoryStore, "commit", stop)
        deliver(2, headers=headers, memberships=members)
    assert deliver(2, headers=headers, memberships=members)[1:] == [
        (2, "b", 1, 1, 2),
        (3, "a", 2, 2, 1),
    ]
    assert (
        len(deliver(3, headers=headers, memberships=members)) == 3
        and HistoryStore(spark, history_dir).version == 2
    )
    stored_rows = rows(History.read(spark, history_dir).memberships)
    assert stored_rows == [
        (2, "clerks", "ann"),
        (2, "clerks", "ann"),
        (3, "clerks", "bob"),
    ]


def test_requests_for_unknown_databases_are_reported(spark, shop, tmp_path):
    for database_name in ["SHOP", "shop ", "shed", None]:
        shop.request("snapshot", database_name)
    added_df = queries.snapshot_database(
        spark, shop.write(), unmatched_dir=str(tmp_path / "unmatched")
    )
    assert rows(added_df, "database_name") == [("shop",)]
    assert rows(spark.read.parquet(str(tmp_path / "unmatched"))) == [
        (3, "srv", "shed"),
        (4, "srv", None),
    ]


def test_uncommitted_capture_is_not_visible_and_resumes_from_staged_data(
    spark, shop, tmp_path, monkeypatch
):
    data_dir = shop.write()
    history_dir = str(tmp_path / "history")
    catalog = Catalog.read(spark, data_dir)
    store = HistoryStore(spark, history_dir, seed=data_dir)
    snapshot.stage_capture(
        store, catalog, snapshot.get_fleet_targets(catalog), day(120)
    )
    assert collect_history_rows(
        History.read(spark, history_dir)
    ) == collect_history_rows(History.read(spark, data_dir))
    assert store.unused_segments() == []

    monkeypatch.setattr(snapshot, "stage_capture", stop)
    for _ in range(2):
        snapshot.snapshot_everything(
            HistoryStore(spark, history_dir), catalog, day(120)
        )
    history = History.read(spark, history_dir)
    assert rows(history.headers, "snapshot_id") == [(1,), (2,), (10,), (11,), (12,)]
    assert rows(history.users, "snapshot_id", "user_name") == [
        (1, "old"),
        (2, "old"),
        (12, "ann"),
    ]


def test_purge_is_atomic_and_retains_snapshots_at_cutoff(
    spark, fleet, tmp_path, monkeypatch
):
    for snapshot_id, captured_at, db in [
        (1, day(9.99), "shop"),
        (2, day(9), SERVER_SNAPSHOT),
        (3, day(10), "shop"),
    ]:
        fleet.header(snapshot_id, captured_at, db)
    for snapshot_id in [1, 2, 3, 3, 4]:
        fleet.server_fact(snapshot_id, "ann", "sysadmin")
    data_dir = fleet.write()
    history_dir = str(tmp_path / "history")
    store = HistoryStore(spark, history_dir, seed=data_dir)

    monkeypatch.setattr(store, "commit", stop)
    with pytest.raises(SimulatedCrash):
        retention.purge_snapshots(store, day(40), 30)
    assert collect_history_rows(
        History.read(spark, history_dir)
    ) == collect_history_rows(History.read(spark, data_dir))

    def purge():
        summary_df = queries.purge_snapshots(spark, data_dir, history_dir, day(40), 30)
        return rows(summary_df.where("rows_deleted > 0"), "table_name", "rows_deleted")

    assert purge() == [("snapshot_headers", 2), ("snapshot_server_permissions", 2)]
    assert purge() == []
    assert rows(History.read(spark, history_dir).server_permissions, "snapshot_id") == [
        (3,),
        (3,),
        (4,),
    ]


def test_purge_of_migrated_history_rewrites_only_oldest_weekly_segment(
    spark, shop, tmp_path
):
    source_history = History.read(spark, shop.write())
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.take_over(source_history)
    assert (
        collect_history_rows(store.history()) == collect_history_rows(source_history)
        and store.unused_segments() == []
    )

    oldest_segment, newer_segment = store.segments("snapshot_users")
    retention.purge_snapshots(store, day(120), 90)
    assert (
        store.segments("snapshot_users") == [newer_segment]
        and oldest_segment in store.unused_segments()
    )


def test_nightly_run_resumes_after_crash_and_refreshes_report(
    spark, shop, tmp_path, monkeypatch
):
    data_dir = shop.write()
    history_dir = str(tmp_path / "history")
    HistoryStore(spark, history_dir, seed=data_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(nightly, "current_permissions", stop)
        queries.nightly_run(spark, data_dir, history_dir, day(120))
    with monkeypatch.context() as patch:
        patch.setattr(snapshot, "stage_capture", stop)
        patch.setattr(nightly, "purge_snapshots", stop)
        assert rows(queries.nightly_run(spark, data_dir, history_dir, day(120))) == [
            ("srv", 3, 1, 4, 5)
        ]

    shop.live_grant(5, "SHOWPLAN")
    for run_time, expected_summary in [
        (day(121), ("srv", 3, 0, 7, 6)),
        (day(300), ("srv", 3, 7, 3, 5)),
    ]:
        assert rows(
            queries.nightly_run(spark, shop.write(), history_dir, run_time)
        ) == [expected_summary]
        store = HistoryStore(spark, history_dir)
        assert rows(store.read(REPORT_TABLE)) == rows(
            reports.current_permissions(store.history())
        )


def test_mixed_batch_plans_match_union_of_per_type_plans(spark, fleet, tmp_path):
    data_dir = fill_with_edge_cases(fleet, seed=5).write()
    answers_dir = str(tmp_path / "answers")
    queries.answer_requests(spark, data_dir, answers_dir)
    plans_df = (
        answer.open_answer_store(spark, answers_dir)
        .read("plans")
        .drop("phase", "section")
    )
    plan_names = [
        "executable_statements",
        "clone_plan",
        "remove_all_users_plan",
        "remove_login_plan",
        "restore_plan",
    ]
    expected_sql = " UNION ALL ".join(
        f"SELECT {', '.join(plans_df.columns)} FROM {plan}" for plan in plan_names
    )
    assert_matches_sql(plans_df, data_dir, prepend_definitions(expected_sql))


def test_reprocessing_request_replaces_its_plan_and_outcome(spark, shop, tmp_path):
    shop.request("remove_login", user="bob")
    shop.request("remove_all_users", "shop")
    shop.request("rename")
    answers_dir = str(tmp_path / "answers")
    queries.answer_requests(spark, shop.write(), answers_dir)
    store = answer.open_answer_store(spark, answers_dir)
    assert rows(store.read("set_aside"), "request_id", "outcome") == [
        (1, "no_databases"),
        (3, "unknown_type"),
    ]

    shop.principal(7, "bob", db="master")
    shop.login(301, "bob")
    del shop.rows["access_requests"][1:]
    queries.answer_requests(spark, shop.write(), answers_dir)
    store = answer.open_answer_store(spark, answers_dir)
    assert rows(store.read("outcomes"), "request_id", "outcome") == [
        (1, "ok"),
        (2, "ok"),
        (3, "unknown_type"),
    ]
    assert rows(store.read("plans"), "request_id", "seq") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert rows(store.read("set_aside"), "request_id") == [(3,)]


def test_late_arriving_and_duplicate_snapshots_do_not_change_current_grants(
    spark, fleet, tmp_path
):
    snapshots = [
        (1, 5, "a", "OLD"),
        (2, 5, "b", "B"),
        (3, 9, "a", "NEW"),
        (5, 7, "b", "LATE"),
    ]
    for snapshot_id, capture_day, db, permission in snapshots:
        fleet.header(snapshot_id, day(capture_day), db)
        fleet.grant(snapshot_id, "ann", permission)
    fleet.header(4, day(9), "b")
    history = History.read(spark, fleet.write())
    store = current_grants.open_current_grants(spark, str(tmp_path / "g"))

    def merge(snapshot_ids):
        current_grants.merge_snapshots(
            store, history.where(f"snapshot_id IN ({snapshot_ids})")
        )
        return (
            rows(store.read("grants"), "database_name", "permission_name"),
            store.version,
        )

    assert merge("1, 2") == ([("a", "OLD"), ("b", "B")], 1)
    assert merge("3, 4") == merge("3, 4") == merge("5") == ([("a", "NEW")], 2)


def test_invalid_history_rows_are_copied_to_quarantine(spark, shop, tmp_path):
    shop.grant(1, "ann", "SELECT", state="X", on="SCHEMA")
    shop.header(3, day(3))
    queries.validate_history(spark, shop.write(), str(tmp_path / "quarantine"))
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "snapshot_id",
        "problem",
        "user_name",
    ) == [
        (1, "bad_state", "ann"),
        (1, "missing_name", "ann"),
        (3, "no_facts", None),
        (9, "no_header", "leftover"),
    ]


@pytest.mark.parametrize("text_format", EXPORT_FORMATS)
def test_exports_round_trip_and_invalid_records_are_quarantined(
    spark, shop, tmp_path, text_format
):
    texts = [
        "",
        " padded ",
        'quo"te,comma\\',
        "line\nbreak",
        "試Ж\U0001d4b3",
        "null",
        "\\N",
        '""',
        "#hash",
        None,
    ]
    for i, text in enumerate(texts):
        shop.principal(
            100 + i, text or "x", sid=[b"", None, bytes(range(256))][i % 3], schema=text
        )
    valid_data_dir = shop.write()
    shop.principal(5, "stray", db="unlisted")
    shop.live_member(6, 77)
    shop.live_grant(5, "SELECT", "SCHEMA", 77)
    data_dir = shop.write()
    exports_dir = tmp_path / "exports"
    for table in CATALOG_TABLES:
        write_export(
            read_table(spark, data_dir, table), str(exports_dir), table, text_format
        )
    # The truncated records are synthetic test data.
    header = "server_name,name,database_id,state,state_desc,source_database_id\n"
    truncated_records = {
        "json": '{"server_name": "srv", "na',
        "csv": f"{header}srv,half",
    }
    (exports_dir / "sys_databases" / f"cut.{text_format}").write_text(
        truncated_records[text_format]
    )

    catalog_dir = str(tmp_path / "catalog")
    quarantine_dir = str(tmp_path / "quarantine")
    counts_df = load_catalog_exports(
        spark, str(exports_dir), catalog_dir, quarantine_dir, text_format
    )
    assert rows(
        counts_df.where("verdict <> 'ok'"), "table_name", "verdict", "n_rows"
    ) == [
        ("sys_databases", "malformed", 1),
        ("sys_permissions", "unknown_securable", 1),
        ("sys_principals", "unknown_database", 1),
        ("sys_role_members", "unknown_principal", 1),
    ]
    for table in CATALOG_TABLES:
        assert rows(read_table(spark, catalog_dir, table)) == rows(
            read_table(spark, valid_data_dir, table)
        )
