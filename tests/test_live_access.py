"""Test effective user permissions derived from the live catalog."""

import random

import pytest

from grantbook import Catalog
from grantbook.definitions import build_definition_query
from grantbook.operators import readers
from grantbook.operators.readers import object_readers
from grantbook.scratch import materialize
from tests.checks import assert_matches_sql, rows
from tests.fleets import Fleet, fill_with_edge_cases

OBJECT = "OBJECT_OR_COLUMN"
SECURABLE_PATH_EXPR = (
    "concat_ws('.', coalesce(schema_name, ''), object_name, column_name)"
)
# Each entry is (user, permission, securable, allowed, reason).
EXPECTED_DECISIONS = [
    ("reader", "SELECT", "sales.orders", True, "fixed_role"),
    ("reader", "UPDATE", "sales.orders", False, None),
    ("reader", "SELECT", "hr.pay", False, "deny"),
    ("reader", "SELECT", "hr.pay.name", True, "grant"),
    ("reader", "SELECT", "hr.pay.amount", False, "deny"),
    ("reader", "EXECUTE", "sales.orders", True, "grant"),
    ("manager", "DELETE", "sales.orders", True, "grant"),
    ("manager", "TAKE OWNERSHIP", "sales.orders", True, "grant"),
    ("manager", "DELETE", "hr.pay", False, None),
    ("manager", "TAKE OWNERSHIP", "hr", True, "grant"),
    ("manager", "TAKE OWNERSHIP", "hr.pay", False, None),
    ("barred", "SELECT", "hr.pay.name", False, "fixed_role"),
    ("barred", "ALTER", "hr.pay", True, "fixed_role"),
    ("barred", "CREATE TABLE", "", True, "fixed_role"),
    ("barred", "INSERT", "sales.orders", False, "deny"),
    ("owner", "SELECT", "hr.pay", True, "owner"),
    ("owner", "SELECT", "sales.orders", False, "fixed_role"),
    ("admin", "SELECT", "hr.pay", True, "sysadmin"),
    ("auditor", "VIEW DEFINITION", "hr.pay", True, "server_permission"),
    ("auditor", "SELECT", "hr.pay", False, None),
    ("auditor", "VIEW DEFINITION", ".seal", True, "server_permission"),
    ("manager", "ALTER", ".seal", True, "owner"),
    ("barred", "ALTER", ".seal", True, "fixed_role"),
    ("owner", "ALTER", ".seal", False, None),
    ("dbo", "CONTROL", "hr.pay", True, "owner"),
]


@pytest.fixture(scope="module")
def office(spark, tmp_path_factory):
    fleet = Fleet(tmp_path_factory.mktemp("office"))
    principal_ids = {"public": 0, "dbo": 1}
    for (
        name
    ) in "reader manager barred owner admin auditor staff hr_team db_owner db_datareader".split():
        principal_ids[name] = len(principal_ids) + 5
    principal_ids["db_denydatareader"] = 99
    for name, principal_id in principal_ids.items():
        is_role = name in ("public", "staff", "hr_team") or name.startswith("db_")
        fleet.principal(
            principal_id,
            name,
            "R" if is_role else "S",
            name.encode(),
            fixed=name.startswith("db_"),
        )
    memberships = "staff:reader db_datareader:staff db_owner:barred hr_team:owner"
    for (
        pair
    ) in f"{memberships} db_denydatareader:barred db_denydatareader:owner db_denydatareader:admin".split():
        fleet.live_member(*(principal_ids[name] for name in pair.split(":")))

    fleet.securable("SCHEMA", 5, "sales", owner=1)
    fleet.securable("SCHEMA", 6, "hr", owner=principal_ids["hr_team"])
    fleet.securable("CERTIFICATE", 50, "seal", owner=principal_ids["manager"])
    fleet.securable("OBJECT", 50, "orders", schema_id=5)
    fleet.securable("OBJECT", 60, "pay", schema_id=6)
    fleet.securable("COLUMN", 60, "name", minor=1)
    fleet.securable("COLUMN", 60, "amount", minor=2)
    fleet.live_grant(principal_ids["public"], "EXECUTE", OBJECT, 50)
    fleet.live_grant(principal_ids["staff"], "SELECT", OBJECT, 60, state="D")
    fleet.live_grant(principal_ids["reader"], "SELECT", OBJECT, 60, 1)
    fleet.live_grant(principal_ids["barred"], "SELECT", OBJECT, 60, 1)
    fleet.live_grant(principal_ids["barred"], "CONTROL", "SCHEMA", 5, state="D")
    fleet.live_grant(principal_ids["manager"], "CONTROL", "SCHEMA", 5)
    fleet.live_grant(principal_ids["manager"], "TAKE OWNERSHIP", "SCHEMA", 6)

    fleet.principal(3, "sysadmin", "R", db=None)
    fleet.principal(20, "operators", "R", db=None)
    fleet.login(300, "root", sid=b"admin")
    fleet.login(301, "audit", sid=b"auditor")
    fleet.live_member(3, 20, db=None)
    fleet.live_member(20, 300, db=None)
    fleet.live_grant(301, "VIEW ANY DEFINITION", "SERVER", db=None)
    return Catalog.read(spark, fleet.write())


@pytest.mark.parametrize("large_role_size", [1, 3])
def test_reader_counts_do_not_depend_on_large_role_threshold(
    spark, fleet, large_role_size
):
    data_dir = fill_with_edge_cases(fleet, seed=large_role_size).write()
    reader_counts_df = object_readers(Catalog.read(spark, data_dir), large_role_size)
    assert_matches_sql(
        reader_counts_df, data_dir, build_definition_query("object_readers")
    )


def test_object_readers_join_size_scales_linearly_with_input(
    spark, tmp_path, monkeypatch
):
    join_row_counts = []

    def track_row_counts(join_fn):
        def join_and_count(*args):
            joined_df = materialize(join_fn(*args))
            join_row_counts.append(joined_df.count())
            return joined_df

        return join_and_count

    def measure_max_join_rows(n):
        fleet = Fleet(tmp_path / str(n))
        rng = random.Random(n)
        role_ids = range(10, 26)
        for role_id in role_ids:
            fleet.live_grant(role_id, "SELECT", "SCHEMA", 5)
        for i in range(100, 100 + n):
            fleet.principal(i, f"user {i}")
            fleet.securable("OBJECT", i, f"table {i}", schema_id=5)
            fleet.live_grant(0, "SELECT", OBJECT, i)
            for role_id in rng.sample(role_ids, 6):
                fleet.live_member(role_id, i)
        assert set(
            rows(object_readers(Catalog.read(spark, fleet.write())), "n_readers")
        ) == {(n,)}
        return max(join_row_counts)

    for name in ("join_on", "salted_join"):
        monkeypatch.setattr(readers, name, track_row_counts(getattr(readers, name)))
    assert 2.2 * measure_max_join_rows(500) > measure_max_join_rows(1000)
