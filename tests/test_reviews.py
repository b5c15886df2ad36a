"""Tests for the reports used in access reviews."""

import pytest

from grantbook.operators import queries
from grantbook.plans.queries import access_at_request_time
from tests.checks import rows
from tests.fleets import day


@pytest.fixture
def nested(fleet):
    """Write a snapshot with nested roles: ann is a member of clerks, which is a member of staff."""
    fleet.header(1, day(1))
    fleet.user(1, "ann")
    fleet.member(1, "clerks", "ann")
    fleet.member(1, "staff", "clerks")
    grants = "ann:SELECT:G staff:SELECT:W ann:DELETE:G clerks:DELETE:D ann:INSERT:W clerks:INSERT:G public:CONNECT:G"
    for name, permission, state in (grant.split(":") for grant in grants.split()):
        fleet.grant(1, name, permission, state=state)
    return fleet.write()


def test_permissions_are_inherited_through_nested_roles_and_deny_takes_precedence(
    spark, nested
):
    permissions = queries.effective_permissions(spark, nested)
    assert rows(
        permissions, "permission_name", "effective_state", "n_sources", "is_direct"
    ) == [
        ("CONNECT", "G", 1, False),
        ("DELETE", "D", 2, True),
        ("INSERT", "W", 2, True),
        ("SELECT", "W", 2, True),
    ]


def test_only_plain_grant_covered_by_role_is_redundant(spark, nested):
    assert rows(
        queries.redundant_grants(spark, nested), "permission_name", "covered_by"
    ) == [("SELECT", "staff")]


def test_credential_changes_span_databases_and_ignore_null_hashes(spark, fleet):
    """The password hashes are dummy values."""
    credentials = [
        ("shop", b"a", b"1", False),
        ("crm", b"b", b"1", True),
        ("shop", None, b"2", False),
    ]
    for snapshot_id, (db, password_hash, sid, disabled) in enumerate(credentials, 1):
        fleet.header(snapshot_id, day(snapshot_id), db)
        fleet.user(snapshot_id, "ann", secret=password_hash, sid=sid, disabled=disabled)
    assert rows(
        queries.credential_changes(spark, fleet.write()), "snapshot_id", "change"
    ) == [
        *((2, "disabled"), (2, "password_changed")),
        *((3, "enabled"), (3, "sid_changed")),
    ]


def test_consecutive_unchanged_snapshots_reference_first_in_run(spark, fleet):
    for snapshot_id, roles in enumerate(["a", "aa", "a", "b", "a"], 1):
        fleet.header(snapshot_id, day(snapshot_id))
        for role in roles:
            fleet.member(snapshot_id, role, "ann")
    unchanged = queries.unchanged_snapshots(spark, fleet.write())
    assert rows(unchanged, "snapshot_id", "same_as_snapshot_id", "n_rows") == [
        (2, 1, 2),
        (3, 1, 1),
    ]


def test_role_drift_is_measured_against_majority_across_servers(spark, fleet):
    for snapshot_id, permission in enumerate(["SELECT", "SELECT", "DELETE"], 1):
        fleet.header(snapshot_id, day(1), server=f"s{snapshot_id}")
        fleet.role(snapshot_id, "clerks")
        fleet.grant(snapshot_id, "clerks", permission)
    drift = queries.role_drift_across_servers(spark, fleet.write())
    actual = rows(drift, "server_name", "permission_name", "drift")
    assert actual == [("s3", "DELETE", "extra"), ("s3", "SELECT", "missing")]


def test_access_lookup_uses_snapshot_as_of_request_time(spark, fleet):
    for snapshot_id, captured_at, roles in [(2, day(1), "a"), (1, day(40), "ab")]:
        fleet.header(snapshot_id, captured_at)
        for role in roles:
            fleet.member(snapshot_id, role, "ann")
    for day_offset in [0.5, 39.9, 40]:
        fleet.request("remove_login", user="Ann ", at=day(day_offset))
    access = access_at_request_time(spark, fleet.write())
    assert rows(access, "request_id", "snapshot_id", "n_roles", "n_grants") == [
        (2, 2, 1, 0),
        (3, 1, 2, 0),
    ]


def test_coverage_reports_most_severe_status_per_database(spark, fleet):
    capture_days = {
        "expiring": 20,
        "not_live": 121,
        "empty": 121,
        "stale": 100,
        "ok": 121,
    }
    for i, name in enumerate([*capture_days, "never_captured"], 5):
        if name != "not_live":
            fleet.database(name, i)
        if name in capture_days:
            fleet.header(i, day(capture_days[name]), name)
        if name != "empty":
            fleet.grant(i, "ann", "CONNECT")
    actual = rows(
        queries.snapshot_coverage(spark, fleet.write()), "database_name", "status"
    )
    assert actual == sorted((name, name) for name in [*capture_days, "never_captured"])


def test_grant_is_unrestorable_without_grantee_or_securable(spark, fleet):
    fleet.database()
    fleet.securable("SCHEMA", 5, "sales")
    fleet.securable("OBJECT", 50, "orders", schema_id=5)
    fleet.header(1, day(1))
    fleet.user(1, "ann")
    fleet.grant(1, "public", "CONNECT")
    for securable in [
        "sales",
        "sales.orders",
        "hr",
        "sales.refunds",
        "sales.orders.total",
    ]:
        fleet.grant(1, "ann", "SELECT", *securable.split("."))
    unrestorable = queries.unrestorable_grants(spark, fleet.write())
    assert rows(
        unrestorable, "concat_ws('.', schema_name, object_name, column_name)", "reason"
    ) == [
        ("", "unmapped_grantee"),
        ("hr", "missing_schema"),
        ("sales.orders.total", "missing_column"),
        ("sales.refunds", "missing_object"),
    ]


def test_duplicate_roles_require_identical_grants(spark, fleet):
    fleet.header(1, day(1))
    grants_by_role = {
        "a": ["SELECT", "UPDATE"],
        "b": ["UPDATE", "SELECT", "SELECT"],
        "c": ["SELECT"],
        "d": [],
        "e": [],
    }
    for role, permissions in grants_by_role.items():
        fleet.role(1, role)
        for permission in permissions:
            fleet.grant(1, role, permission)
    assert rows(queries.duplicate_roles(spark, fleet.write()), "role_name") == [
        ("a",),
        ("b",),
    ]
