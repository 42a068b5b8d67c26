"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlens.sources.tables import SCHEMAS

# Simulate large-scale query plans by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def append_rows(
    data_dir: Path, table_name: str, rows: Sequence[Mapping] | pd.DataFrame
) -> str:
    """Append rows to a table in ``data_dir`` as one Parquet file. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table = (
        pa.Table.from_pandas(rows, schema)
        if isinstance(rows, pd.DataFrame)
        else pa.Table.from_pylist(rows, schema)
    )
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an entire table into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def submit_jobs(run_job: Callable, jobs: Iterable[Callable]) -> dict[Callable, Future]:
    """Run jobs in a thread pool and return their futures. Failures are raised by ``Future.result()``."""
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by an action. Files are polled while it runs because Spark may clean them up."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]
    file_sizes = {}

    def poll_shuffle_bytes() -> int:
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(file_sizes.values())

    baseline_bytes = poll_shuffle_bytes()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], 0.1).not_done:
            poll_shuffle_bytes()
    future.result()
    return poll_shuffle_bytes() - baseline_bytes


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle files currently on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, round(value, 6) if isinstance(value, float) else value)
        for value in floats_last
    ]
