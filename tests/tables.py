"""Helpers for building small input tables row by row. All test rows are synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fairfunnel.schemas import TABLES

BASE_MONDAY = datetime(2024, 12, 2, tzinfo=UTC)


def timestamp_at(seconds: float = 0, *, days: float = 0) -> datetime:
    """Return a timestamp offset from ``BASE_MONDAY``, six weeks before the jobs' default as-of time."""
    return BASE_MONDAY + timedelta(days=days, seconds=seconds)


def session(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-000000000000"


def make_event(**values: object) -> dict:
    """Build a valid, on-time view event. Keyword arguments override the defaults."""
    defaults = {
        "event_time": timestamp_at(),
        "event_type": "view",
        "product_id": 1,
        "category_id": 10,
        "category_code": "home.audio",
        "brand": "acme",
        "price": 10,
        "user_id": 1,
        "user_session": session(1),
        "received_at": values.get("event_time") or timestamp_at(),
    }
    return defaults | values


def location(
    user_id: int | None, pct_minority: float | None, zip_code: str = "01234"
) -> dict:
    return {"user_id": user_id, "pct_minority": pct_minority, "zip": zip_code}


def make_account_change(
    change_id: int, user_id: int, changed_at: datetime, **values: object
) -> dict:
    """Build an on-time account update. Keyword arguments override the defaults."""
    defaults = {"change_type": "update", "received_at": changed_at}
    return (
        {"change_id": change_id, "user_id": user_id, "changed_at": changed_at}
        | defaults
        | values
    )


def recommendation(rec_id: int, **values: object) -> dict:
    """Build a valid recommendation matching the :func:`make_event` view. Keyword arguments override the defaults."""
    defaults = {
        "user_id": 1,
        "session_uuid": session(1),
        "product_id": 1,
        "model_version_id": 1,
        "rec_timestamp": timestamp_at(),
        "rank": 1,
        "score": 0.5,
    }
    return {"rec_id": rec_id} | defaults | values


def make_feature_snapshots(features: Iterable[tuple[int, str, object]]) -> list[dict]:
    """Build snapshot rows from ``(rec_id, name, value)`` tuples, assigning sequential IDs in input order."""
    return [
        {
            "snapshot_id": snapshot_id,
            "rec_id": rec_id,
            "feature_name": name,
            "feature_value": value,
        }
        for snapshot_id, (rec_id, name, value) in enumerate(features, start=1)
    ]


def model(
    version: int,
    deployed_at: datetime = BASE_MONDAY,
    retired_at: datetime | None = None,
) -> dict:
    identifiers = {"model_version_id": version, "version_string": f"v{version}"}
    return identifiers | {"deployed_at": deployed_at, "retired_at": retired_at}


def _to_arrow(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(TABLES[table])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    assert all(
        row.keys() <= set(schema.names) for row in converted_rows
    ), f"a row has a column that {table} lacks"
    return pa.Table.from_pylist(converted_rows, schema)


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow(table, rows), TABLES[table])


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)


def write_tables(folder: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write the input tables to a directory. Omitted tables are written empty; tables set to None are skipped."""
    assert tables.keys() <= TABLES.keys()
    for table in TABLES:
        if (rows := tables.get(table, [])) is not None:
            write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def list_parquet_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory, including hidden subdirectories."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def find_tables_with_user(folder: str, user_id: int) -> set[str]:
    """Return the names of tables with a row for the user, checking every copy under the directory."""
    matching_files = (
        file
        for file in list_parquet_files(folder)
        if user_id in pq.ParquetFile(file).read().to_pydict().get("user_id", [])
    )
    return {
        next(part for part in file.parts if part.endswith(".parquet")).removesuffix(
            ".parquet"
        )
        for file in matching_files
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def count_row_values(rows: DataFrame | Iterable[Mapping], *columns: str) -> Counter:
    """Count occurrences of each combination of values in the given columns (default: all)."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    rows = (tuple(row[name] for name in columns or row) for row in collect_dicts(df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, name)]
