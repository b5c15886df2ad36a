"""Verify that every query handles empty tables, as found in a new installation."""

import inspect

import pytest

from grantbook.cli import get_commands
from tests.checks import rows, run_checks_concurrently
from tests.fleets import Fleet

QUERIES = [
    name
    for name, function in get_commands().items()
    if inspect.getmodule(function).__name__.endswith(".queries")
]
EMPTY_INPUT_ROW_COUNTS = {
    "access_rollup": 1,
    "approx_distinct_access": 1,
    "purge_snapshots": 6,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = Fleet(tmp_path_factory.mktemp("empty")).write()
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "empty_results" in item.fixturenames
    ]
    return run_checks_concurrently(
        lambda name: rows(get_commands()[name](spark, data_dir)),
        [(case["name"],) for case in selected_cases],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, name):
    result_rows = empty_results[name,].result()
    assert len(result_rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(row[-1] == 0 for row in result_rows)
