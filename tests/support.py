"""Helpers for building small tables and comparing results."""

import math
import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.plans.catalog import QUERIES, load_reference_sql
from quotemill.sources import files
from quotemill.sources.schemas import INPUT_SCHEMAS

at = datetime.fromisoformat

# Floating-point error makes a zero slope or spread slightly nonzero, so use an absolute tolerance.
_TOLERANCES = {"stock_risk_profile": 1e-9}
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(RuntimeError):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at_commit(chosen=lambda path: True):
    """Simulate a crash after a table load writes its files but before it commits."""
    original_publish = files.publish_text

    def publish_or_crash(spark, path, text):
        if chosen(path):
            raise SimulatedCrash("made-up crash")
        original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_crash):
        yield


def run_with_crashes(job) -> int:
    """Retry ``job`` until it succeeds and return the number of simulated crashes.

    Each commit crashes once, except the first commit of each attempt.
    """
    crashed_paths, commit_paths = set(), []

    def should_crash(path):
        commit_paths.append(path)
        return len(commit_paths) > 1 and path not in crashed_paths

    while len(crashed_paths) < 30:
        commit_paths.clear()
        try:
            with crash_at_commit(should_crash):
                job()
            return len(crashed_paths)
        except (SimulatedCrash, StreamingQueryException) as error:
            assert "made-up crash" in str(error)
            crashed_paths.add(commit_paths[-1])
    raise AssertionError("the job makes no progress")


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a plan and count the rows output by its file scans. The plan must have no shuffles."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows_shuffled(rows: DataFrame) -> int:
    """Execute a plan and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


@contextmanager
def written_frames():
    """Capture the DataFrames written as Parquet within the context."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield captured_dfs


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_input_file(folder: Path, name: str, rows) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(INPUT_SCHEMAS[name], rows)
    )
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(arrow_table, temp_path)
    # Streaming file sources order files by modification time, so each needs a distinct mtime.
    os.utime(temp_path, (time.time(), time.time() + file_index))
    temp_path.rename(table_dir / f"{file_index}.parquet")


def sql(folder: Path, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the input tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := folder / f"{name}.parquet").exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')"
                )
        return connection.execute(statement).fetchall()


def assert_rows_equal(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Doubles match within a small relative tolerance or the absolute ``tolerance``.
    """
    values_match = partial(_values_match, tolerance)
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, folder: Path, name: str) -> None:
    """Assert that the result's schema and rows match the named query's reference SQL."""
    actual_schema = [
        (column, _SQL_TYPES.get(dtype, dtype.upper()))
        for column, dtype in result_df.dtypes
    ]
    expected_schema = [
        column[:2] for column in sql(folder, f"DESCRIBE\n{load_reference_sql(name)}")
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(
        result_df, sql(folder, load_reference_sql(name)), _TOLERANCES.get(name, 0.0)
    )


def check_query(spark, folder: Path, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, str(folder)), folder, name)


@contextmanager
def checked_concurrently(request, check):
    """Submit ``check`` for the query of each selected test that uses the requesting fixture.

    Planning dominates the runtime of small queries, so running them concurrently saves minutes.
    Yields a dict of futures keyed by query name.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


def _values_match(tolerance, left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def _row_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]
