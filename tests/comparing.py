"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> int:
    """Assert that columns, types and rows match the SQL result, ignoring row order. Return the row count."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(statement, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )
    return actual.num_rows
