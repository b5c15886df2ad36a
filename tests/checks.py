"""Test helpers for collecting and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
from pyspark.sql import DataFrame

from grantbook.sources.schemas import INPUT_TABLES


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by all columns with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_query(
    data_dir: str, query: str, tables: Iterable[str] = INPUT_TABLES
) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB over the tables in ``data_dir``, and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, tables: Iterable[str] = INPUT_TABLES
) -> int:
    """Assert that ``df`` has exactly the columns and rows of ``query``, and return the row count."""
    columns, expected_rows = run_duckdb_query(data_dir, query, tables)
    assert df.columns == columns
    actual = Counter(rows(df))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
    return len(expected_rows)


def run_checks_concurrently(
    check: Callable, cases: Iterable[tuple]
) -> dict[tuple, Future]:
    """Run ``check`` on the cases concurrently, since a query on small tables uses only one core."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(check, *case) for case in cases}
