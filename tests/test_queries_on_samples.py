"""Tests that queries match their reference SQL, where available, on the sample tables."""

from functools import partial

import pytest

from quotemill.plans.catalog import QUERIES, has_sql
from tests.support import check_query, checked_concurrently


@pytest.fixture(scope="module")
def on_samples(request, spark, data_root):
    with checked_concurrently(
        request, partial(check_query, spark, data_root / "sf0.01")
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(on_samples, name):
    on_samples[name].result()
