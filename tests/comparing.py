"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [result[name].to_pylist() for name in columns or result.column_names]
    return sort_rows(zip(*values))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df`` is collected, this includes the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def shuffles_each_input_once(plan: str) -> bool:
    """Return whether a plan has no more shuffles than scans."""
    return plan.count("Exchange hashpartitioning") <= plan.count("Scan ")


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 4))
    return (1, value)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the SQL result have the same columns, types and rows, within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
