"""Helpers for running DuckDB SQL on Parquet tables and comparing the results with Spark's."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _sort_canonically(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Tolerances apply only to floats."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
