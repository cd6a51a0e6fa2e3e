"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake import tables


def connect(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table and feed in ``extract_dir``."""
    connection = duckdb.connect()
    for table in (*tables.WAREHOUSE_TABLES, *tables.FEEDS):
        path = Path(extract_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only floating-point columns use a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def assert_matches_sql(df: DataFrame, sql: str, extract_dir: str) -> int:
    """Assert that ``df`` matches the result of ``sql`` on the tables in ``extract_dir``, and return the row count."""
    with connect(extract_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(df.toArrow(), expected)
    return expected.num_rows
