"""Helpers for comparing results as multisets of rows. Values must match exactly, except for a tolerance on doubles."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.plain_sql import get_sql_statement
from tillbook.queries import Query

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*[column.to_pylist() for column in table.columns], strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_duckdb_query(data_dir: Path | str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    query: Query, result_df: DataFrame, data_dir: Path | str
) -> list[tuple]:
    """Assert that ``result_df`` has the same schema and rows as the query's reference SQL, and return the rows."""
    rows = collect_sorted_rows(result_df)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_sql_statement(query))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_schema = list(zip(expected.columns, expected_types, strict=True))
        assert (
            result_df.dtypes == expected_schema
        ), f"found {result_df.dtypes}, expected {expected_schema}"
        assert_same_rows(rows, expected.fetchall())
    return rows


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
