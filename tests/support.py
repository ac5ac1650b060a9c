"""Helpers for building small test archives and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spreadline.plans import catalog
from spreadline.sources.archive import TABLE_SCHEMAS, table_path

START_TIME = datetime(2025, 3, 12, 22)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def build_message(seconds: float, prices: dict, pair: str = "BTC/USDT") -> bytes:
    """Build a snapshot message with an event time `seconds` after `START_TIME`."""
    fields = {
        "timestamp": timestamp_at(seconds).isoformat(),
        "trading_pair": pair,
        "prices": prices,
    }
    return json.dumps(fields).encode()


def opportunity(
    seconds: float, profit: float | None = 1.0, pair: str = "BTC/USDT"
) -> tuple:
    """Build an opportunity history row with a timestamp `seconds` after `START_TIME`."""
    return timestamp_at(seconds), pair, "x", "y", 100.0, 101.0, profit, 0.0


def write_rows(path, schema: str, rows) -> str:
    """Write tuples to a single Parquet file and return its path."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def write_archive(data_dir, **tables) -> str:
    """Write an archive with the given rows per table, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(data_dir, name), schema, tables.pop(name, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def get_physical_plan(df) -> str:
    """Return the formatted physical plan of a DataFrame, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an archive's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            # Materialize the table: a direct scan would rely on Parquet statistics that omit NaN.
            connection.read_parquet(table_path(data_dir, name)).create(name)
        return connection.sql(statement).to_arrow_table()


def run_exact_query(data_dir, name: str) -> list[tuple]:
    """Run the named query from `sql/exact` and return its rows."""
    return to_tuples(run_sql(data_dir, catalog.render_sql_statement(f"exact/{name}")))


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple):
    non_float_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return non_float_values, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}; rows: {len(actual), len(expected)}"
    assert len(actual) == len(expected)
