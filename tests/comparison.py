"""Compare a job's output against its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return db


def assert_matches_sql(result: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that the schema and rows match the query's, ignoring row order and comparing floats with a tolerance."""
    db = connect(data_dir)
    db.register("result", result.toArrow())
    db.execute(f"CREATE TABLE expected AS {query}")
    actual, expected = db.sql("FROM result"), db.sql("FROM expected")
    schema = list(zip(actual.columns, map(str, actual.types), strict=True))
    assert schema == list(zip(expected.columns, map(str, expected.types), strict=True))
    order_by = ", ".join(
        f'"{name}"'
        for name, dtype in sorted(schema, key=lambda column: column[1] == "DOUBLE")
    )
    actual, expected = (
        relation.order(order_by).to_arrow_table() for relation in (actual, expected)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-11, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), _describe_first_difference(
                actual, expected, name
            )


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{column}: {left} != {right}"
        for left, right in row_pairs
        if left[column] != right[column]
    )
