"""Tests for drift reconciliation plans, preflight checks and post-run audits."""

from grantbook.plans import queries
from grantbook.sources.schemas import SERVER_SNAPSHOT
from tests.checks import rows
from tests.fleets import day

OBJECT = "OBJECT_OR_COLUMN"


def test_revokes_only_access_added_since_snapshot(spark, fleet):
    fleet.database()
    fleet.header(1, day(1))
    fleet.header(2, day(2))
    fleet.securable("SCHEMA", 5, "Sales")
    fleet.securable("OBJECT", 50, "orders", schema_id=5)
    fleet.securable("COLUMN", 50, "total", minor=1)
    fleet.principal(20, "CLERKS", "R")
    fleet.principal(21, "bosses", "R")
    for principal_id, recorded_name, live_name in [
        (5, "ann", "Ann"),
        (6, "maiden", "married"),
    ]:
        fleet.user(1, recorded_name, sid=bytes([principal_id]))
        fleet.member(1, "clerks", recorded_name)
        fleet.grant(1, recorded_name, "DELETE", "sales", "orders", state="D")
        fleet.principal(principal_id, live_name, sid=bytes([principal_id]))
        fleet.live_member(20, principal_id)
        fleet.live_grant(principal_id, "DELETE", OBJECT, 50, state="D")
    fleet.live_member(21, 5)
    fleet.live_grant(5, "UPDATE", OBJECT, 50, 1)
    fleet.live_grant(6, "ALTER", "SCHEMA", 5, state="W")

    assert rows(
        queries.revoke_surplus_plan(spark, fleet.write()), "seq", "statement"
    ) == [
        (1, "USE [shop]; ALTER ROLE [bosses] DROP MEMBER [Ann];"),
        (2, "USE [shop]; REVOKE ALTER ON SCHEMA :: [Sales] FROM [married] CASCADE;"),
        (3, "USE [shop]; REVOKE UPDATE ON [Sales].[orders] ([total]) FROM [Ann];"),
    ]


def test_changed_permissions_revert_to_recorded_state(spark, fleet):
    fleet.database()
    fleet.header(1, day(1))
    for principal_id, change in enumerate(
        ["G>W", "G>D", "G>DW", "D>G", "D>W", "W>G", "W>GW", "D>DG", "G>G", ">R"], 5
    ):
        fleet.principal(principal_id, change)
        recorded_states, live_states = change.split(">")
        for state in recorded_states:
            fleet.grant(1, change, "SELECT", state=state)
        for state in live_states:
            fleet.live_grant(principal_id, "SELECT", state=state)

    plan = rows(queries.revoke_surplus_plan(spark, fleet.write()), "seq", "statement")
    assert [statement.removeprefix("USE [shop]; ") for _, statement in plan] == [
        "DENY SELECT TO [D>G];",
        "DENY SELECT TO [D>W] CASCADE;",
        "GRANT SELECT TO [G>DW];",
        "GRANT SELECT TO [G>D];",
        "GRANT SELECT TO [W>G] WITH GRANT OPTION;",
        "REVOKE GRANT OPTION FOR SELECT FROM [G>DW] CASCADE;",
        "REVOKE GRANT OPTION FOR SELECT FROM [G>W] CASCADE;",
    ]


def test_server_restore_uses_latest_usable_snapshot_and_flags_unknown_securables(
    spark, fleet
):
    fleet.header(1, day(1), SERVER_SNAPSHOT)
    fleet.header(2, day(2), SERVER_SNAPSHOT)
    fleet.login(300, "ann")
    fleet.live_grant(300, "ALTER TRACE", "SERVER", db=None)
    for permission in ["ALTER TRACE", "CONNECT", "IMPERSONATE", "CONNECT SQL"]:
        fleet.server_fact(1, "ann", f"GRANT {permission}")
    fleet.server_fact(1, "ann", "GRANT_WITH_GRANT_OPTION CONTROL SERVER")
    for name in ["ann", "gone"]:
        fleet.server_fact(1, name, "sysadmin", "SERVER_ROLE")

    assert rows(
        queries.restore_server_plan(spark, fleet.write()), "seq", "status", "statement"
    ) == [
        (1, "unknown_securable", None),
        (2, "ok", "USE [master]; GRANT CONNECT SQL TO [ann];"),
        (3, "unknown_securable", None),
        (4, "ok", "USE [master]; GRANT CONTROL SERVER TO [ann] WITH GRANT OPTION;"),
        (5, "ok", "ALTER SERVER ROLE [sysadmin] ADD MEMBER [ann];"),
        (6, "no_login", None),
    ]


def test_orphaned_user_is_remapped_only_to_unmapped_login(spark, fleet):
    for login_id, name in enumerate(["ANN", "bob", "eve"], 1):
        fleet.login(300 + login_id, name, sid=bytes([login_id]))
    user_sids = {
        "ann": b"old",
        "ann ": b"older",
        "bob": b"lost",
        "robert": b"\x02",
        "cy": b"gone",
        "eve": None,
    }
    for principal_id, (name, sid) in enumerate(user_sids.items(), 5):
        fleet.principal(principal_id, name, sid=sid)

    assert rows(
        queries.repair_orphans_plan(spark, fleet.write()),
        "user_name",
        "status",
        "statement",
    ) == [
        ("ann", "ok", "USE [shop]; ALTER USER [ann] WITH LOGIN = [ANN];"),
        ("ann ", "login_has_user", None),
        ("bob", "login_has_user", None),
        ("cy", "no_login", None),
        ("eve", "no_sid", None),
    ]


def test_only_missing_removable_accounts_count_as_reprovisioned(spark, fleet):
    fleet.header(1, day(1))
    for name in ["gone", "stayed", "orphan", "signer", "later"]:
        fleet.user(1, name)
        fleet.request(
            "remove_login", user=name.upper(), at=day(9 if name == "later" else 2)
        )
    fleet.principal(5, "stayed")
    fleet.login(300, "stayed")
    fleet.principal(6, "orphan")
    fleet.principal(5, "signer", db="vault")
    fleet.securable("CERTIFICATE", 1, "seal", owner=5, db="vault")
    fleet.request("apply", "shop", at=day(5))

    reprovisioned = queries.revived_users(spark, fleet.write())
    assert rows(
        reprovisioned,
        "user_name",
        "creates_user",
        "creates_login",
        "removal_requested_at",
    ) == [
        ("gone", True, True, day(2)),
        ("orphan", False, True, day(2)),
    ]


def test_offboarding_gaps_include_renamed_users_and_logins_on_other_servers(
    spark, fleet
):
    fleet.login(300, "ann", sid=b"\x01")
    fleet.login(300, "a.smith", sid=b"\x01", server="other")
    fleet.login(301, "bob", sid=b"\x02")
    fleet.principal(5, "ann", sid=b"\x01")
    fleet.principal(5, "annie", sid=b"\x01", db="crm")
    for name in ["Ann", "bob"]:
        fleet.request("remove_login", user=name)
    assert rows(queries.offboarding_gaps(spark, fleet.write())) == [
        (1, "srv", "a.smith", 1, 1, 1)
    ]


def test_preflight_failures_propagate_from_login_to_user_to_grant(spark, fleet):
    """The password hashes are dummy values."""
    fleet.database()
    fleet.login(300, "squatter", sid=b"\x02")
    fleet.login(301, "cy", sid=b"\x03")
    fleet.principal(5, "cyrus", sid=b"\x03")
    fleet.securable("SCHEMA", 5, "SALES")
    fleet.securable("OBJECT", 50, "orders", schema_id=5)
    fleet.header(1, day(1))
    for i, name in enumerate(["ann", "bob", "cy", "dee"], 1):
        fleet.user(
            1, name, kind="S", sid=bytes([i]), secret=None if name == "ann" else b"\xfe"
        )
    fleet.role(1, "clerks")
    fleet.grant(1, "ann", "CONNECT")
    for role, column in [("clerks", None), ("dropped", "total")]:
        fleet.member(1, role, "dee")
        fleet.grant(1, "dee", "SELECT", "sales", "orders", column)
    fleet.request("apply", "shop")
    fleet.request("apply", "shop", user="clerks", destination="nowhere")

    assert rows(
        queries.apply_preflight(spark, fleet.write()),
        "request_id",
        "principal",
        "kind",
        "reason",
    ) == [
        (1, "ann", "database", "missing_principal"),
        (1, "ann", "login", "missing_credential"),
        (1, "ann", "user", "missing_login"),
        (1, "bob", "login", "sid_in_use"),
        (1, "bob", "user", "missing_login"),
        (1, "cy", "user", "login_has_user"),
        (1, "dee", "membership", "missing_role"),
        (1, "dee", "object", "missing_securable"),
        (2, "clerks", "role", "no_database"),
    ]


def test_changes_are_traced_to_requests_between_snapshots(spark, fleet):
    for snapshot_id, captured_at, names in [
        (1, day(1), ["left", "quit"]),
        (2, day(30), ["cloned", "intruder"]),
    ]:
        fleet.header(snapshot_id, captured_at)
        for name in names:
            fleet.grant(snapshot_id, name, "CONNECT")
    fleet.member(2, "db_owner", "intruder")
    fleet.request("remove_login", user="LEFT", at=day(30))
    fleet.request("remove_all_users", "Shop", at=day(10))
    fleet.request("clone", user="left", new_user="cloned", at=day(2))
    fleet.request("clone", user="left", new_user="intruder", at=day(1))
    fleet.request("remove_login", user="intruder", at=day(5))

    traced_changes = queries.trace_changes_to_requests(spark, fleet.write())
    assert rows(
        traced_changes,
        "user_name",
        "change",
        "n_grants",
        "n_roles",
        "n_requests",
        "request_id",
    ) == [
        ("cloned", "added", 1, 0, 1, 3),
        ("intruder", "added", 1, 1, 0, None),
        ("left", "removed", 1, 0, 2, 1),
        ("quit", "removed", 1, 0, 1, 2),
    ]
