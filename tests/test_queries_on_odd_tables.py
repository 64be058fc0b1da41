"""Query tests on nulls, ties and duplicates, with auto-broadcast off and a non-UTC time zone."""

from functools import partial

import pytest

from quotemill.plans.catalog import QUERIES, has_sql
from tests.builders import write_edge_case_tables
from tests.support import check_query, checked_concurrently, settings

ALTERNATE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(input_dir, seed=5)
    check = partial(check_query, spark, input_dir)
    with settings(spark, ALTERNATE_SPARK_CONF), checked_concurrently(
        request, check
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_handles_edge_cases_with_alternate_spark_conf(on_odd_tables, name):
    on_odd_tables[name].result()
