"""Helpers for building test data and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.schemas import TABLES, TRIPS
from spokehouse.sources.files import FileSystem

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}

at = datetime.fromisoformat


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from in-memory rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def rides(
    spark: SparkSession, *starts_and_durations: tuple[str, int | None]
) -> DataFrame:
    """Create a trips DataFrame with only the start time and duration populated."""
    rows = [
        {"starttime": at(start), "tripduration": duration}
        for start, duration in starts_and_durations
    ]
    return create_df(spark, TRIPS, rows)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a directory as Parquet. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each available input table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def records(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def count_rides_per_route(data_dir: str) -> Counter:
    """Count trips per (start, end) station pair, excluding null station IDs."""
    trips = records(data_dir, "trips")
    routes = ((trip["start_station_id"], trip["end_station_id"]) for trip in trips)
    return Counter(route for route in routes if None not in route)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for the query."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for change detection."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


def interrupt_before_write(
    job: Callable[[], Any], at_write: int, error: type[BaseException] = SimulatedCrash
) -> bool:
    """Run a job and fail it just before its n-th write commits. Return False if it finishes first."""
    write_counter = count(1)
    original_appearing_at = FileSystem.appearing_at

    @contextmanager
    def fail_before_commit(fs: FileSystem, target: str) -> Iterator[str]:
        with original_appearing_at(fs, target) as staging_path:
            yield staging_path
            if next(write_counter) == at_write:
                raise error

    with patch.object(FileSystem, "appearing_at", fail_before_commit):
        try:
            job()
        except (error, StreamingQueryException):
            assert next(write_counter) > at_write, "the job failed by itself"
            return True
    return False
