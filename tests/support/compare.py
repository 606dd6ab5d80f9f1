"""Helpers for comparing tables as multisets of rows and running reference SQL in DuckDB."""

import math
from functools import cache

import duckdb

from duetrail.definitions import build_definition_sql
from tests.support.books import SCHEMAS


def collect_rows(table) -> list[dict]:
    """Collect a DataFrame, or an iterable of dicts, into a list of dicts."""
    return table.toArrow().to_pylist() if hasattr(table, "toArrow") else list(table)


def collect_sorted_values(table, *columns) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(table)),
        key=_sort_key,
    )


@cache
def defined_rows(data_dir: str, name: str) -> list[dict]:
    """Run the reference SQL for `name` on the tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(build_definition_sql(name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def _sort_key(values):
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value)
        for value in values
    ]
    return exact_key, [value for value in values if isinstance(value, float)]


def _values_match(first, second) -> bool:
    if isinstance(first, float) and second is not None:
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        sorted(collect_rows(table), key=lambda row: _sort_key(row.values()))
        for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
