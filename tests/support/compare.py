"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_schema(table: DataFrame | pa.Table) -> pa.Table:
    """Convert `table` to Arrow with timezone-naive timestamps and all columns nullable."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert `table` to pandas, sorting by float columns last so rounding can't reorder rows."""
    table = _normalize_schema(table)
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas, null counts and rows match, within floating-point tolerance."""
    actual, expected = _normalize_schema(actual), _normalize_schema(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema} differs from {expected.schema}"
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        to_pandas(actual), to_pandas(expected), rtol=1e-10, atol=1e-12
    )
