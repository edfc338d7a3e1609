"""Test helpers for building small tables and comparing results against DuckDB."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from keyloom import settings

START = datetime(2026, 3, 2, tzinfo=UTC)
TINY_LIMITS = {
    settings.BLOCK_ROWS: 8,
    settings.TASK_ROWS: 8,
    settings.BROADCAST_ROWS: 1,
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_POSITION_FIELDS = [
    ("partition_id", pa.int64()),
    ("log_offset", pa.int64()),
    ("ts", _TIMESTAMP_TYPE),
]
TEXT_RECORD_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("msg_key", pa.string()), ("msg_value", pa.string())]
)
RAW_RECORD_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        *_POSITION_FIELDS,
        ("key_bytes", pa.binary()),
        ("value_bytes", pa.binary()),
    ]
)
FORMATS_SCHEMA = pa.schema([("topic", pa.string()), ("value_format", pa.string())])
COMMITS_SCHEMA = pa.schema(
    [
        ("group_id", pa.string()),
        ("topic", pa.string()),
        ("partition_id", pa.int64()),
        ("next_offset", pa.int64()),
        ("commit_ts", _TIMESTAMP_TYPE),
    ]
)
LOG_LINES_SCHEMA = pa.schema(
    [("run_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
)
DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def records(*rows) -> pa.Table:
    """Build one partition of text records from ``(seconds, key, value)`` tuples in arrival order."""
    return table(
        TEXT_RECORD_SCHEMA,
        [(0, offset, at(s), k, v) for offset, (s, k, v) in enumerate(rows)],
    )


def add_file(directory, rows: pa.Table) -> str:
    """Add a Parquet file to a directory with an increasing mtime, as streams read in mtime order."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    staging_path = directory / "_arriving"
    pq.write_table(rows, staging_path)
    os.utime(staging_path, (at(file_index).timestamp(),) * 2)
    staging_path.rename(directory / f"part-{file_index:04d}.parquet")
    return str(directory)


def write_tables(data_dir, tables: dict[str, pa.Table]) -> str:
    """Write one Parquet file per table to ``data_dir``."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def load(data_dir: str, name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_multiset(result) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows for unordered comparison."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(tuple(map(_to_hashable, row)) for row in result)


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as the DuckDB query result."""
    expected = query_duckdb(data_dir, sql)
    assert result_df.columns == expected.column_names
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def time_order(row: dict) -> tuple:
    """Return the sort key that orders records across partitions."""
    return row["ts"], row["partition_id"], row["log_offset"]


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
