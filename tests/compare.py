"""Helpers for comparing a job's output with its DuckDB reference query or another result."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.schema import TABLE_SCHEMAS


def run_sql(query: str, tables: str) -> pa.Table:
    """Run a DuckDB query with each input table in the ``tables`` folder registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, dtype in zip(actual.schema.names, actual.schema.types):
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(dtype):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(differences)} values differ in {name}: {differences[:5]}"
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
