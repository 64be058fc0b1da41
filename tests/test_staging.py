"""Tests for full, incremental and upsert staging loads and the flows that run them."""

from datetime import date

import pytest

from quotemill import flows
from quotemill.ingest.caps import MARKET_CAPS
from quotemill.ingest.quotes import RAW_QUOTES
from quotemill.marts.leaderboards import VALUE, read_published_leaderboards, view_name
from quotemill.operators.scratch import materialize, scratch_scope
from quotemill.operators.sizing import estimate_size_bytes
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Warehouse
from quotemill.staging import loads
from quotemill.staging.model import STAGED_QUOTES, StagingRules, stage_quotes
from quotemill.staging.upsert import LATEST_QUOTES, upsert_quotes
from tests.builders import cap, list_page, quote
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    crash_at_commit,
    create_dataframe,
    append_input_file,
    count_scanned_rows,
    rows_shuffled,
    run_with_crashes,
    settings,
    written_frames,
)

TEN = "2025-12-18 10:00"
ELEVEN = "2025-12-18 11:00"
NOON = "2025-12-18 12:00"


@pytest.fixture
def caps(spark):
    return create_dataframe(spark, "market_caps", [cap("A", 1.0), cap("UNQUOTED", 3.0)])


@pytest.fixture
def staged(warehouse):
    return warehouse.table(STAGED_QUOTES)


@pytest.fixture
def raw(spark):
    return lambda *rows: create_dataframe(spark, "raw_quotes", rows)


@pytest.mark.parametrize(
    ("cap_rows", "indexes"),
    [
        ([cap("A", 1.0), cap("UNQUOTED", 3.0)], [2.5]),
        ([cap("A", 1.0), cap("A", 2.0), cap("A", None)], [3.33, 6.67, None]),
        ([cap("A", 1.0), cap("B", -1.0)], [None]),
        ([cap("a", 1.0), cap("A ", 1.0)], []),
    ],
)
def test_stock_index_is_computed_per_matching_cap_row(spark, raw, cap_rows, indexes):
    staged_df = stage_quotes(
        raw(quote("A", TEN)), create_dataframe(spark, "market_caps", cap_rows)
    )
    assert_rows_equal(staged_df.select("stock_index"), [(index,) for index in indexes])


def test_state_list_is_configurable(raw, caps):
    quotes_df = raw(quote("A", TEN), quote("A", TEN, hq_location="Washington, D.C."))
    staged_df = stage_quotes(quotes_df, caps, StagingRules(states=["D.C."]))
    expected = [(None, "Texas"), ("D.C.", "United States of America")]
    assert_rows_equal(staged_df.select("hq_state", "hq_country"), expected)


def test_malformed_fields_are_counted_and_fail_strict_load(raw, caps, staged):
    # The malformed fields are synthetic test data.
    malformed_df = raw(
        quote("A", TEN, total_vol="xK", hq_location="Oslo"),
        quote("A", TEN, total_vol="3B", hq_location=None),
    )
    assert loads.load_staged(malformed_df, caps, staged, "overwrite") == (2, 1, 2)
    strict_rules = StagingRules(strict=True)
    assert loads.load_staged(
        raw(quote("A", TEN)), caps, staged, "overwrite", strict_rules
    ) == (1, 0, 0)
    with pytest.raises(loads.MalformedQuotesError):
        loads.load_staged(malformed_df, caps, staged, "overwrite", strict_rules)
    assert staged.read().count() == 1


def test_incremental_load_appends_only_quotes_after_high_water_mark(raw, caps, staged):
    def run_incremental_load(*rows):
        return loads.append_new_quotes(raw(*rows), caps, staged).rows

    assert run_incremental_load() == 0
    assert (
        run_incremental_load(
            quote("A", ELEVEN), quote("A", ELEVEN), quote("UNMATCHED", "2030-01-01")
        )
        == 2
    )
    assert loads.high_water_mark(staged) == at(ELEVEN)
    next_batch = quote("A", TEN), quote("A", ELEVEN, 99.0), quote("A", NOON)
    with crash_at_commit(), pytest.raises(SimulatedCrash):
        run_incremental_load(*next_batch)
    assert run_incremental_load(*next_batch) == 1
    assert run_incremental_load(*next_batch) == 0
    assert staged.read().count() == 3


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_upsert_is_idempotent_and_order_independent(spark, raw, warehouse, order):
    correction_fields = {"loaded_at": at(NOON)}
    batches = [
        raw(quote("A", TEN, 50.0), quote("A", "2025-12-17 10:00", 1.0)),
        raw(
            quote("A", TEN, None, **correction_fields),
            quote("A", TEN, 5.0, total_vol=None, **correction_fields),
            quote("A", TEN, 5.0, total_vol="2K", **correction_fields),
        ),
    ]
    caps_df = create_dataframe(
        spark,
        "market_caps",
        [cap("A", 9.0, "2025-01-01"), cap("A", 2.0), cap("A", None)],
    )
    table = warehouse.table(LATEST_QUOTES)
    for index in order:
        with crash_at_commit(), pytest.raises(SimulatedCrash):
            upsert_quotes(batches[index], caps_df, table)
        upsert_quotes(batches[index], caps_df, table)
    latest_df = table.read().select("price", "total_volume", "market_cap")
    assert_rows_equal(latest_df, [(1.0, 1000.0, 2.0), (5.0, 2000.0, 2.0)])


def test_catch_up_preserves_historical_market_caps_across_crashes(
    spark, warehouse, tmp_path
):
    landing = Inputs(spark, str(tmp_path))
    call_at = at("2026-01-07 10:00")
    append_input_file(tmp_path, "raw_quotes", [quote("A", "2026-01-02 10:00")])
    append_input_file(tmp_path, "market_caps", [cap("A", 1.0), cap("B", 1.0)])
    append_input_file(tmp_path, "list_pages", [(1, call_at, "list", list_page("A"))])
    append_input_file(tmp_path, "quote_replies", [(1, "A", call_at, '{"price": 20}')])
    append_input_file(tmp_path, "cap_replies", [("A", call_at, '{"marketCap": 7}')])
    for spec in (RAW_QUOTES, MARKET_CAPS):
        warehouse.table(spec).adopt(landing.path(spec.name))

    assert (
        run_with_crashes(lambda: flows.catch_up(landing, warehouse, call_at.date()))
        >= 5
    )
    flows.catch_up(landing, warehouse, call_at.date())

    staged_df = (
        warehouse.table(STAGED_QUOTES)
        .read()
        .select("price", "market_cap", "stock_index")
    )
    assert_rows_equal(staged_df, [(10.0, 1.0, 5.0), (20.0, 7.0, 20.0)])
    assert warehouse.table(RAW_QUOTES).read().count() == 2


def test_republishing_replaces_views_without_duplicating_rows(
    spark, raw, caps, warehouse
):
    today = f"{date.today()} 10:00"
    warehouse.table(RAW_QUOTES).load(
        raw(quote("A", "2001-06-05 10:00"), quote("A", today, 40.0))
    )
    warehouse.table(MARKET_CAPS).load(caps)

    flows.transform(warehouse, date(2001, 6, 6))
    assert read_published_leaderboards(warehouse).count() == 12
    assert spark.table(view_name(warehouse, VALUE, "today")).isEmpty()
    views = flows.transform(warehouse)
    assert read_published_leaderboards(warehouse).count() == 15
    leaderboard_df = spark.table(view_name(warehouse, VALUE, "today"))
    assert_rows_equal(leaderboard_df, [(1, date.today(), "A", "A Ltd", "Flour", 10.0)])
    assert warehouse.table(STAGED_QUOTES).read().count() == 2
    schemas = {view.split(".")[0] for view in views}
    view_counts = [
        spark.sql(f"SHOW VIEWS IN {schema}").filter("NOT isTemporary").count()
        for schema in schemas
    ]
    assert view_counts == [5, 5, 5]


def test_views_are_isolated_per_warehouse_and_survive_scratch_cleanup(
    spark, raw, caps, tmp_path
):
    warehouse_a, warehouse_b = (
        Warehouse(spark, str(tmp_path / name / "quotes")) for name in "ab"
    )
    with scratch_scope():
        for warehouse, price in ((warehouse_a, 40.0), (warehouse_b, 400.0)):
            warehouse.table(RAW_QUOTES).load(raw(quote("A", TEN, price)))
            warehouse.table(MARKET_CAPS).load(caps)
            flows.transform(warehouse, at(TEN).date())
        warehouse_a.table(RAW_QUOTES).load(raw(quote("A", NOON, 80.0)))
        flows.stage(warehouse_a)
    leaderboard_dfs = (
        spark.table(view_name(warehouse, VALUE, "today"))
        for warehouse in (warehouse_a, warehouse_b)
    )
    assert [df.first().avg_index for df in leaderboard_dfs] == [15.0, 100.0]


def test_incremental_load_after_history_import_scans_only_recent_quotes(
    warehouse, data_root, monkeypatch
):
    for spec in (RAW_QUOTES, MARKET_CAPS):
        warehouse.table(spec).adopt(f"{data_root}/sf0.01/{spec.name}.parquet")
    flows.stage(warehouse)
    monkeypatch.setattr(
        flows, "append_new_quotes", lambda quotes_df, *_: count_scanned_rows(quotes_df)
    )
    assert (
        0
        < flows.stage(warehouse)
        < count_scanned_rows(warehouse.table(RAW_QUOTES).read()) / 10
    )


@pytest.mark.parametrize(("thresholds", "shuffles"), [(2, 0), (10, 1)])
def test_staging_shuffles_quotes_only_when_caps_far_exceed_broadcast_threshold(
    spark, raw, caps, staged, thresholds, shuffles
):
    quotes_df = materialize(raw(*[quote("A", TEN, 40.0)] * 200))
    caps = materialize(caps)
    broadcast_threshold = (
        estimate_size_bytes(caps.select("ticker_symbol", "market_cap")) // thresholds
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        with written_frames() as written_dfs:
            loads.load_staged(quotes_df, caps, staged, "overwrite")
        assert sum(map(rows_shuffled, written_dfs)) // 200 == shuffles
    assert_rows_equal(staged.read().select("stock_index"), [(10.0,)] * 200)
