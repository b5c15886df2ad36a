"""Verify that every query with a SQL definition matches the result of running that definition in DuckDB."""

import pytest

from grantbook import limits
from grantbook.cli import get_commands
from grantbook.definitions import list_definition_names, build_definition_query
from tests.checks import assert_matches_sql, run_checks_concurrently
from tests.fleets import Fleet, fill_with_edge_cases

DEFINITIONS = {name: name for name in get_commands() if name in list_definition_names()}
DEFINITIONS["merge_current_grants"] = "current_grants"
# These queries use no counts, broadcasts, salting or row numbering, so size limits do not affect them.
SINGLE_PLAN_QUERIES = """
    select_databases current_snapshots expired_snapshots snapshot_coverage orphaned_users login_sid_mismatches
    resolve_snapshot parse_user_mappings schema_ownership_resets droppable_users protected_users""".split()
QUERIES_WITH_LARGE_DATA_PLANS = [
    name
    for name in DEFINITIONS
    if name not in SINGLE_PLAN_QUERIES and not name.startswith("capture_")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "odd": fill_with_edge_cases(
            Fleet(tmp_path_factory.mktemp("odd")), seed=1
        ).write(),
    }

    data_dirs["odd, as if large"] = data_dirs["odd"]
    low_limit_spark = spark.newSession()
    low_limit_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 2)
    for limit in (
        limits.MAX_LISTED_SNAPSHOTS,
        limits.MAX_WINDOW_ROWS,
        limits.MAX_UNSALTED_ROWS,
    ):
        low_limit_spark.conf.set(limit.setting, 2)

    def compare(name, dataset):
        result_df = get_commands()[name](
            low_limit_spark if dataset == "odd, as if large" else spark,
            data_dirs[dataset],
        )
        return assert_matches_sql(
            result_df, data_dirs[dataset], build_definition_query(DEFINITIONS[name])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    return run_checks_concurrently(
        compare, [(case["name"], case["data"]) for case in selected_cases]
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name, data):
    n_rows = comparisons[name, data].result()
    assert (
        n_rows or data == "sample"
    ), "the odd fleet should give every query something to find"


@pytest.mark.parametrize("data", ["odd, as if large"])
@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_DATA_PLANS)
def test_size_limits_do_not_change_the_result(comparisons, name, data):
    assert comparisons[name, data].result()
