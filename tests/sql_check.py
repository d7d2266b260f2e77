"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance."""
    with connect(data_dir) as connection:
        connection.register(
            "actual", result if isinstance(result, pa.Table) else result.toArrow()
        )
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = (
            connection.sql(f"SELECT * FROM {name} ORDER BY ALL").to_arrow_table()
            for name in ("actual", "expected")
        )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name
