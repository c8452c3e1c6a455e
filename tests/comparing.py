"""Order-insensitive assertions for comparing job results with DuckDB results."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(rows: list[dict]) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: [
            str(row[name]) for name in sorted(row) if not isinstance(row[name], float)
        ],
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or repr(left) == repr(
            right
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows, including duplicates, match on the expected columns. Floats are compared with a tolerance."""
    if expected:
        actual = [{name: row[name] for name in expected[0]} for row in actual]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _same_value(actual_row[name], value)
        }
        assert not differences, f"(got, expected) {differences} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the query's column names, types and rows, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def assert_rows(result_df: DataFrame, columns: str, *rows: tuple) -> None:
    """Assert that the DataFrame contains exactly the given rows in the named columns."""
    assert_same_rows(
        result_df.toArrow().to_pylist(),
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )
