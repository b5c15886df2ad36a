"""Tests for blocked user removals and the impact of dropping a role."""

import random

from grantbook.definitions import build_definition_query
from grantbook.operators import role_removal
from grantbook.operators.queries import role_drop_impact
from grantbook.plans.queries import blocked_removals
from tests.checks import assert_matches_sql, rows
from tests.fleets import day

IMPACT_COLUMNS = (
    "role_name",
    "n_users",
    "n_affected",
    "n_lost",
    "n_gained",
    "n_roles_lost",
)


def test_schema_and_object_ownership_blocks_user_removal(spark, fleet):
    for principal_id, name in [(1, "dbo"), (5, "Ann"), (6, "signer")]:
        fleet.principal(principal_id, name)
    fleet.securable("CERTIFICATE", 9, "seal", owner=6)
    for schema_id, name, owner in [
        (1, "dbo", 1),
        (5, "sa]les", 5),
        (16_384, "db_owner", 5),
        (16_385, "signed", 6),
    ]:
        fleet.securable("SCHEMA", schema_id, name, owner=owner)
    for object_id, name, schema_id, owner in [
        (50, "o]rders", 5, 5),
        (60, "stray", 77, 5),
        (70, "plain", 5, None),
    ]:
        fleet.securable("OBJECT", object_id, name, schema_id)
        fleet.rows["sys_object_details"] += [
            ("srv", "shop", object_id, "TABLE", owner)
        ] * 2
    fleet.header(1, day(1))
    remove_login = fleet.request("remove_login", user="ANN ")
    remove_all = fleet.request("remove_all_users", "Shop")
    restore = fleet.request("restore", "shop")
    fleet.request("remove_login", user="signer")
    fleet.request("restore", "shop", snapshot=2)

    common_blockers = [
        (50, "ALTER AUTHORIZATION ON OBJECT:: [sa]]les].[o]]rders] TO dbo;"),
        (60, None),
        (16_384, "ALTER AUTHORIZATION ON SCHEMA:: [db_owner] TO dbo;"),
    ]
    assert rows(
        blocked_removals(spark, fleet.write()), "request_id", "major_id", "statement"
    ) == [
        (remove_login, 5, "ALTER AUTHORIZATION ON SCHEMA:: [sa]]les] TO dbo;"),
        *(
            (request_id, *row)
            for request_id in (remove_login, remove_all, restore)
            for row in common_blockers
        ),
    ]


def test_role_drop_loses_only_access_with_no_other_source(spark, fleet):
    fleet.header(1, day(1))
    for name in ("ann", "bob", "cat"):
        fleet.user(1, name)
    for name in ("clerks", "seniors", "interns", "unused"):
        fleet.role(1, name)
    fleet.role(1, "billing app", "A")
    for (
        membership
    ) in "clerks:ann seniors:ann seniors:bob clerks:seniors db_datareader:clerks interns:cat".split():
        fleet.member(1, *membership.split(":"))
    for name, permission in [
        ("clerks", "SELECT"),
        ("clerks", "CONNECT"),
        ("public", "CONNECT"),
        ("ann", "SELECT"),
    ]:
        fleet.grant(1, name, permission, state="W" if name == "clerks" else "G")
    fleet.grant(1, "interns", "CONNECT", state="D")
    fleet.grant(1, "interns", "ALTER", state="D")
    assert rows(role_drop_impact(spark, fleet.write()), *IMPACT_COLUMNS) == [
        ("clerks", 2, 2, 1, 0, 2),
        ("interns", 1, 1, 0, 1, 0),
        ("seniors", 2, 1, 1, 0, 2),
        ("unused", 0, 0, 0, 0, 0),
    ]


def test_role_drop_impact_matches_reference_sql_with_nesting_cycles_and_name_collisions(
    spark, fleet
):
    rng = random.Random(1)
    for snapshot_id in range(150):
        fleet.header(snapshot_id, day(1), f"db {snapshot_id}")
        roles = ["public", *"abcdefgh"]
        users = ["a", "u", "v", "w", "x"]
        for name in users:
            fleet.user(snapshot_id, name)
        for name in rng.sample(roles, 7):
            fleet.role(snapshot_id, name)
        for _ in range(rng.randint(4, 24)):
            fleet.member(snapshot_id, rng.choice(roles), rng.choice(roles + users))
            fleet.grant(
                snapshot_id,
                rng.choice(roles + users),
                rng.choice("PQRS"),
                state=rng.choice("GGWDR"),
            )
    data_dir = fleet.write()
    assert_matches_sql(
        role_drop_impact(spark, data_dir),
        data_dir,
        build_definition_query("role_drop_impact"),
    )


def test_role_drop_impact_does_not_expand_role_grants_per_member(
    spark, fleet, monkeypatch
):
    n_users = 2_000
    fleet.header(1, day(1))
    fleet.role(1, "staff")
    for n in range(n_users):
        fleet.user(1, f"user {n}")
        fleet.member(1, "staff", f"user {n}")
        fleet.grant(1, f"user {n}", "CONTROL", f"home {n}")
        fleet.grant(1, "staff", "SELECT", "shared", f"table {n}")
    join_row_counts = []
    salted_join = role_removal.salted_join

    def spy_salted_join(*args):
        join_row_counts.append(salted_join(*args).count())
        return salted_join(*args)

    monkeypatch.setattr(role_removal, "salted_join", spy_salted_join)
    assert rows(role_drop_impact(spark, fleet.write()), *IMPACT_COLUMNS) == [
        ("staff", n_users, n_users, n_users**2, 0, 0)
    ]
    assert max(join_row_counts) <= n_users + 1
