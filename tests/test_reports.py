"""Tests for reports on small snapshot histories and for the accuracy of approximate aggregations."""

import random

from grantbook.definitions import build_definition_query, prepend_definitions
from grantbook.operators import queries
from tests.checks import assert_matches_sql, rows, run_duckdb_query
from tests.fleets import day


def test_access_report_formats_records_from_latest_snapshot(spark, fleet):
    for snapshot_id, captured_at in [(1, day(5)), (2, day(5)), (3, day(4))]:
        fleet.header(snapshot_id, captured_at)
        fleet.user(snapshot_id, "ann", f"login{snapshot_id}")
    fleet.role(2, "clerks")
    fleet.role(2, "till", "A")
    fleet.member(2, "clerks", "ann")
    fleet.grant(2, "ann", "SELECT", "hr", "pay", "amount", state="W")
    fleet.grant(2, "ann", "SELECT", "hr", "pay", "bonus", state="W")
    fleet.grant(2, "clerks", "ALTER", "hr", state="D")
    fleet.grant(2, "public", "CONNECT", state="W")
    assert rows(
        queries.current_permissions(spark, fleet.write()),
        "user_name",
        "perm_type",
        "perm",
    ) == [
        (
            "ann",
            "Object Permission",
            "GRANT SELECT ON [hr].[pay] TO [ann] (WITH GRANT OPTION)",
        ),
        ("ann", "Role Memberships", "clerks"),
        ("ann", "User-Login Mapping", " FROM LOGIN login2"),
        ("clerks", "Database Role", None),
        ("clerks", "Schema Permission", "DENY ALTER ON [hr] TO [clerks]"),
        ("public", "Database Permission", "GRANT_WITH_GRANT_OPTION CONNECT"),
        ("till", " Application Role", None),
    ]


def test_validity_period_ends_on_revocation_but_not_on_failed_capture(spark, fleet):
    for snapshot_id, permissions in enumerate(
        [["A", "B"], [], ["A", "B"], ["A"], ["A", "B"]]
    ):
        fleet.header(snapshot_id, day(snapshot_id))
        for permission in permissions:
            fleet.grant(snapshot_id, "ann", permission)
    periods = queries.grant_validity_periods(spark, fleet.write())
    assert rows(
        periods, "permission_name", "valid_from", "valid_to", "n_snapshots"
    ) == [
        ("A", day(0), None, 4),
        ("B", day(0), day(3), 2),
        ("B", day(4), None, 1),
    ]


def test_changes_match_reference_sql_over_long_history(spark, fleet):
    rng = random.Random(2)
    for position in range(1, 187):
        fleet.header(1000 - position, day(position))
        grants = ["always", f"only at {position}", *rng.sample("abcdef", 3)]
        grants += [
            f"{tag} {bound}"
            for bound in (61, 62, 63, 124)
            for tag in ["until" if position <= bound else "after"]
        ]
        for permission in grants:
            fleet.grant(1000 - position, "ann", permission)
    data_dir = fleet.write()
    assert_matches_sql(
        queries.snapshot_changes(spark, data_dir),
        data_dir,
        build_definition_query("snapshot_changes"),
    )
    assert_matches_sql(
        queries.grant_validity_periods(spark, data_dir),
        data_dir,
        build_definition_query("grant_validity_periods"),
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    _, exact_rows = run_duckdb_query(
        data_dir,
        """SELECT date_trunc('week', capture_date)::DATE AS week, count(*), count(DISTINCT user_name),
                  count(DISTINCT [server_name, database_name, schema_name, object_name])
                      FILTER (schema_name IS NOT NULL AND object_name IS NOT NULL)
           FROM snapshot_permissions JOIN snapshot_headers USING (snapshot_id)
           GROUP BY ROLLUP (week) ORDER BY week NULLS FIRST""",
    )
    for approx, exact in zip(
        rows(queries.approx_distinct_access(spark, data_dir)), exact_rows, strict=True
    ):
        assert approx[:2] == exact[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx[2:], exact[2:])
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    counts_sql = "SELECT class_desc, count(*) FROM distinct_grants GROUP BY class_desc, snapshot_id, user_name"
    _, grant_counts = run_duckdb_query(data_dir, prepend_definitions(counts_sql))
    quantiles = rows(queries.approx_grant_count_quantiles(spark, data_dir))
    assert len(quantiles) == 12
    for class_desc, percentile, n_grantees, n_grants in quantiles:
        counts = sorted(
            count for grant_class, count in grant_counts if grant_class == class_desc
        )
        target_rank, tolerance = percentile / 100 * len(counts), 0.002 * len(counts) + 1
        assert n_grantees == len(counts)
        assert n_grants in {
            count
            for rank, count in enumerate(counts, 1)
            if abs(rank - target_rank) <= tolerance
        }
