"""Test the physical plan properties that performance at scale depends on."""

import re
from itertools import pairwise

import pytest

from quotemill.marts.periods import period
from quotemill.plans.catalog import QUERIES
from quotemill.plans.context import AS_OF, read_quotes_and_caps
from quotemill.staging.loads import load_staged
from quotemill.staging.model import STAGED_QUOTES


def get_final_plan(df, capsys) -> str:
    """Execute the DataFrame and return its final AQE plan, excluding the initial plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["val_today", "vol_this_month", "most_valuable_stocks", "most_traded_sectors"],
)
def test_ranking_scans_quotes_once_with_period_filter_pushed_down(
    spark, data_root, capsys, name
):
    plan = get_final_plan(QUERIES[name](spark, str(data_root / "sf0.01")), capsys)
    (scan,) = re.findall(r"FileScan parquet \[call_at.*", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(call_at", scan)
    assert "hq_location" not in scan and "loaded_at" not in scan
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_ranking_shuffles_distinct_values_once(spark, data_root, capsys):
    plan = get_final_plan(
        QUERIES["vol_today"](spark, str(data_root / "sf0.01")), capsys
    )
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*_shard#\d+, _key#", plan))
        == 1
    )


def test_single_day_staged_read_prunes_partitions_and_row_groups(
    spark, data_root, warehouse, capsys
):
    staged_table = warehouse.table(STAGED_QUOTES)
    load_staged(
        *read_quotes_and_caps(spark, str(data_root / "sf0.001")),
        staged_table,
        "overwrite"
    )
    plan = get_final_plan(staged_table.read(period("today", AS_OF).days()), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*part_month#\d+ = 2025-12-01", plan)
    assert "EqualTo(part_day,2025-12-18)" in plan


@pytest.mark.parametrize("name", ["symbol_one_letter_pairs", "office_radius_pairs"])
def test_similarity_queries_use_equi_joins(spark, data_root, capsys, name):
    plan = get_final_plan(QUERIES[name](spark, str(data_root / "sf0.01")), capsys)
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "vol_this_year",
        "chg_today",
        "most_traded_stocks",
        "most_traded_sectors",
        "busiest_periods",
        "hq_geography_summary",
    ],
)
def test_queries_are_lazy_and_aggregate_before_joining_large_caps_table(
    spark, data_root, as_if_large, capsys, name
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    df = QUERIES[name](spark, str(data_root / "sf0.01"))
    assert max(get_job_ids(), default=-1) == last_job_id
    plan = get_final_plan(df, capsys)
    plan_nodes = re.findall(
        r"Exchange \w+\([^)]*\)|Aggregate|Scan parquet \S*(?:vol|price|name)#", plan
    )
    scan_consumers = sorted(
        consumer for consumer, node in pairwise(plan_nodes) if node.startswith("Scan")
    )
    assert scan_consumers[0] == "Aggregate"
    # Only price change queries need a second scan, to fetch the starting and ending prices.
    assert ["call_at" in node for node in scan_consumers[1:]] == [
        True
    ] * name.startswith("chg")
