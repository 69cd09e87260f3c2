"""Comparing a query's result with that of a DuckDB statement over the same input folder."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.sources import schemas


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of a statement over views named like the inputs."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The same columns in the same order and types, and the same rows, with doubles equal to within 1e-9."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=doubles.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if name in doubles:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name
