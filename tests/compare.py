"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# These columns are compared as parsed JSON, since whitespace and number formatting may differ.
JSON_COLUMNS = ("features", "payload")


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 4})
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that column names, types and rows (in any order) match `sql`; return the row count."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(_to_rows(actual), _to_rows(expected))
    return actual.num_rows


def assert_has_sql_rows(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that `sql` returns rows and that `actual_df` matches them, ignoring extra columns."""
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(
        _to_rows(actual_df.select(*expected.column_names).toArrow()), _to_rows(expected)
    )


def assert_same_rows(actual: list, expected: list) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _normalize_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list of {_normalize_type(kind.value_type)}"
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def _to_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns):
        normalized = (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        )
        values = normalized.to_pylist()
        columns.append(
            list(map(_try_parse_json, values)) if name in JSON_COLUMNS else values
        )
    return list(zip(*columns))


def _try_parse_json(text: str | None) -> object:
    def reject_non_finite(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_non_finite)
    except (TypeError, ValueError):
        return text


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | list | dict)])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
