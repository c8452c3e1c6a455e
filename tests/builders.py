"""Test data builders. All people, addresses and contact details in the tests are fictional."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flockroll.schemas import (
    FORM_TABLES,
    INPUT_TABLES,
    NOTE_TABLES,
    STORED_TABLES,
    TABLES,
)
from flockroll.sources.warehouse import read_table

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

FIXTURE_TABLES = STORED_TABLES | NOTE_TABLES | INPUT_TABLES | FORM_TABLES

NOON = datetime(2026, 6, 7, 12, tzinfo=UTC)
WEEK = timedelta(weeks=1)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. ``unit_id`` defaults to 1 and all other columns to null."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()
    )
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist([{"unit_id": 1} | row for row in rows], schema)


def append_table_file(data_dir: str | Path, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table's directory, with a later modification time than the existing files."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    mtimes = [path.stat().st_mtime for path in table_dir.iterdir()]
    temp_path = table_dir / ".arriving"
    pq.write_table(arrow_table(name, rows), temp_path)
    if mtimes:
        os.utime(temp_path, (max(mtimes) + 1, max(mtimes) + 1))
    temp_path.rename(table_dir / f"{len(mtimes):04d}.parquet")


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all fixture tables to ``data_dir``. Unspecified tables are written empty."""
    for name in FIXTURE_TABLES:
        append_table_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from an unversioned data directory without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, value: str | None = None) -> dict:
    """Collect rows, or only their ``value`` column, into a dict keyed by ``key``, which must be unique."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[key]: row[value] if value else row for row in rows}


def read_published_rows(spark: SparkSession, output_dir: str, name: str) -> list[dict]:
    return collect_rows(read_table(spark, output_dir, name))


def make_pull(
    pull_ts: datetime,
    *people: dict,
    unit_id: int = 1,
    received_at: datetime | None = None,
) -> list[dict]:
    """Build the export rows of one pull, numbered in the order given."""
    pull_fields = {
        "unit_id": unit_id,
        "pull_ts": pull_ts,
        "received_at": received_at or pull_ts,
    }
    return [
        pull_fields | {"row_no": row_no} | person
        for row_no, person in enumerate(people, 1)
    ]


def requests(
    request_type: str, target_table: str, *details: dict, first_id: int = 1
) -> list[dict]:
    """Build request rows of one type, timestamped one minute apart in the order given."""
    common_fields = {
        "request_type": request_type,
        "target_table": target_table,
        "verb": "update",
    }
    return [
        common_fields
        | {
            "request_id": request_id,
            "requested_at": NOON + timedelta(minutes=request_id),
            "received_at": NOON,
        }
        | detail
        for request_id, detail in enumerate(details, first_id)
    ]


def listed(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row. Trailing values may be omitted."""
    return [dict(zip(columns.split(), row)) for row in rows]
