"""Test helpers for building small DataFrames and comparing results."""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronodim.customers.model import TABLE_SCHEMAS


def day(number: float | None) -> datetime | None:
    """Return the timestamp ``number`` days after 2024-01-01, or None if ``number`` is None."""
    return None if number is None else datetime(2024, 1, 1) + timedelta(days=number)


def plain_hash(*values: str | None) -> str:
    return hashlib.md5("|".join(value or "" for value in values).encode()).hexdigest()


def arrow_table(rows: Iterable[tuple | dict], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(schema_ddl: str, rows: Iterable[tuple | dict] = ()) -> DataFrame:
    """Create a DataFrame with the given DDL schema in the active session."""
    return SparkSession.active().createDataFrame(
        arrow_table(rows, schema_ddl), schema_ddl
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(map(to_hashable, value.values()))
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def lose_connection(*args, **options):
    raise ConnectionError("made-up failure")


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each file to its modification time, for asserting that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def spans(dim_df: DataFrame) -> list[tuple]:
    """Validate ``is_current`` and list one key's versions as (``v``, start day, end day), oldest first."""

    def to_day_offset(timestamp: datetime | None) -> float | None:
        return timestamp and (timestamp - day(0)) / timedelta(days=1)

    rows = sorted(dim_df.collect(), key=lambda row: (row.valid_from, row.v))
    assert all(row.is_current == (row.valid_to is None) for row in rows)
    return [
        (row.v, to_day_offset(row.valid_from), to_day_offset(row.valid_to))
        for row in rows
    ]
