"""Compare tables as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from towerline.schemas import TABLE_SCHEMAS


def run_sql(
    sql: str, data_dir: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run DuckDB SQL over the feeds in ``data_dir``; ``tables`` add to or override them."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir or "") / f"{name}.parquet"
            if data_dir and name not in tables and path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def _normalize_timestamp_type(dtype: pa.DataType) -> pa.DataType:
    return (
        pa.timestamp("us", "UTC")
        if pa.types.is_timestamp(dtype) and dtype.tz
        else dtype
    )


def _column_values(column: pa.ChunkedArray) -> list:
    """Return a column's values, cast to strings if any is outside Python's datetime range."""
    column = column.cast(_normalize_timestamp_type(column.type))
    try:
        return column.to_pylist()
    except OverflowError:
        return column.cast(pa.string()).to_pylist()


def sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*map(_column_values, table.columns), strict=True)
    return sorted(map(tuple, table), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if a != b and not _is_close(a, b)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(_normalize_timestamp_type(dtype))
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    data_dir: str | Path | None = None,
    allow_empty: bool = False,
    **tables: pa.Table,
) -> None:
    """Assert the schema and rows match the SQL output, which must be non-empty by default."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir, **tables)
    assert allow_empty or len(expected) > 0
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)
