"""Helpers for comparing tables as multisets of rows."""

import io
import os
import re
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa

from matinee.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def _field_signature(field: pa.Field):
    return field.name, (
        ["list", field.type.value_type] if pa.types.is_list(field.type) else field.type
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 2e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within the tolerance."""
    assert list(map(_field_signature, actual.schema)) == list(
        map(_field_signature, expected.schema)
    )
    assert len(actual) == len(expected)
    sortable = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                0,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.cast(expected_col.type).equals(expected_col), field.name


def rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
