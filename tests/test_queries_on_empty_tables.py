"""Tests for catalog queries on empty input tables."""

import pytest

from quotemill.plans.catalog import QUERIES, has_sql
from quotemill.sources.schemas import INPUT_SCHEMAS
from tests.support import check_query, checked_concurrently, append_input_file


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        append_input_file(input_dir, table_name, [])

    def check(name):
        if has_sql(name):
            check_query(spark, input_dir, name)
        else:
            assert QUERIES[name](spark, str(input_dir)).isEmpty()

    with checked_concurrently(request, check) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
