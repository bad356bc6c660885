"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def database(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that both have the same rows, including duplicates, in the columns of ``expected``."""
    assert [
        name for name in actual.column_names if name in expected.columns
    ] == expected.columns
    actual_rows = Counter(zip(*(actual[name].to_pylist() for name in expected.columns)))
    expected_rows = Counter(expected.fetchall())
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )
