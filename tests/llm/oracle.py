"""Compare a job's output with its reference SQL, run in DuckDB."""

import duckdb
from pyspark.sql import DataFrame

from quotemill.llm.queries import load_reference_sql
from tests.support import assert_rows_equal


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, **tables: DataFrame
) -> None:
    """Assert that ``actual_df`` matches the reference query on every column the query returns."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        expected = connection.sql(load_reference_sql(query_name))
        assert_rows_equal(actual_df.select(expected.columns), expected.fetchall())
