"""Tests that streams match batch results regardless of batching, arrival order or crashes."""

import random
import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from quotemill import flows
from quotemill.ingest.caps import MARKET_CAPS
from quotemill.ingest.freshness import get_table_modified_time
from quotemill.ingest.quotes import RAW_QUOTES, REJECTED_QUOTE_RESPONSES, ingest_quotes
from quotemill.reports.audits import late_quotes
from quotemill.reports.quality import QUALITY_REPORT
from quotemill.reports.reconciliation import reconcile_slots
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Warehouse
from quotemill.staging.model import STAGED_QUOTES
from quotemill.staging.upsert import LATEST_QUOTES, upsert_quotes
from quotemill.streaming import activity, bars, loads
from quotemill.streaming.runner import Schedule
from tests.builders import cap, quote
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_at_commit,
    create_dataframe,
    append_input_file,
    run_with_crashes,
)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def landing(spark, tmp_path, data_root):
    for name in ("market_caps", "list_pages"):
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", tmp_path)
    return Inputs(spark, str(tmp_path))


@pytest.fixture
def in_three_files(landing, tmp_path, data_root):
    """Return a factory that streams a sample table as three files, one per micro-batch.

    Rows are in random order unless a sort key is given.
    """

    def create_stream(name, sort_key=None):
        rows = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        shuffled_indices = random.Random(6).sample(range(len(rows)), len(rows))
        rows, rows_per_file = (
            rows.sort_by(sort_key) if sort_key else rows.take(shuffled_indices)
        ), len(rows) // 3 + 1
        for offset in range(0, len(rows), rows_per_file):
            append_input_file(tmp_path, name, rows.slice(offset, rows_per_file))
        return landing.stream(name, files_per_batch=1)

    return create_stream


def assert_recovers_from_crashes(start_query, *args):
    assert run_with_crashes(lambda: start_query(*args).awaitTermination()) >= 2


def test_streams_with_different_checkpoints_have_distinct_writer_ids(landing, tmp_path):
    append_input_file(tmp_path, "raw_quotes", [quote("A", "2025-12-18")])
    quotes_stream = landing.stream("raw_quotes")
    batches = []
    for checkpoint_dir in ("first", "second"):
        schedule = Schedule(str(tmp_path / checkpoint_dir))
        schedule.start(
            quotes_stream, lambda _, batch: batches.append(batch)
        ).awaitTermination()
    assert [batch.number for batch in batches] == [0, 0] and batches[0] != batches[1]


def test_response_stream_matches_batch_ingestion(
    spark, in_three_files, landing, warehouse, schedule, tmp_path
):
    responses_stream = in_three_files("quote_replies")
    pages_df = landing.read("list_pages")
    assert_recovers_from_crashes(
        loads.stream_replies, responses_stream, pages_df, warehouse, schedule
    )
    loaded_df = warehouse.table(RAW_QUOTES).read().filter("loaded_at IS NOT NULL")
    assert_matches_sql(loaded_df.drop("loaded_at"), tmp_path, "ingest_quotes")

    batch_warehouse = Warehouse(spark, str(tmp_path / "at-once"))
    ingest_quotes(pages_df, landing.read("quote_replies"), batch_warehouse)
    assert_rows_equal(
        *(
            wh.table(REJECTED_QUOTE_RESPONSES).read()
            for wh in (warehouse, batch_warehouse)
        )
    )


def test_staging_stream_matches_reference_sql(
    in_three_files, landing, warehouse, schedule, tmp_path
):
    caps_table = warehouse.table(MARKET_CAPS)
    staged_table = warehouse.table(STAGED_QUOTES)
    caps_table.adopt(landing.path("market_caps"))
    assert_recovers_from_crashes(
        loads.stream_staging,
        in_three_files("raw_quotes"),
        caps_table,
        staged_table,
        schedule,
    )
    assert_matches_sql(staged_table.read(), tmp_path, "stg_quotes")


def test_running_stream_uses_updated_market_caps(spark, landing, warehouse, tmp_path):
    caps_table = warehouse.table(MARKET_CAPS)
    staged_table = warehouse.table(STAGED_QUOTES)
    schedule = Schedule(str(tmp_path / "progress"), every="200 milliseconds")
    query = loads.stream_staging(
        landing.stream("raw_quotes"), caps_table, staged_table, schedule
    )
    try:
        for value in (1.0, 2.0):
            caps_table.load(
                create_dataframe(spark, "market_caps", [cap("A", value)]), "overwrite"
            )
            append_input_file(tmp_path, "raw_quotes", [quote("A", "2025-12-18", value)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        staged_table.read().select("price", "market_cap"), [(1.0, 1.0), (2.0, 2.0)]
    )


def test_high_water_mark_stream_matches_reference_sql(
    in_three_files, landing, warehouse, schedule, tmp_path
):
    quotes_stream = in_three_files("raw_quotes", "loaded_at")
    caps_df = landing.read("market_caps")
    accepted_table = warehouse.table(loads.ACCEPTED_QUOTES)
    assert_recovers_from_crashes(
        loads.stream_above_high_water, quotes_stream, caps_df, accepted_table, schedule
    )
    assert_matches_sql(
        accepted_table.read().drop("mark"), tmp_path, "stream_high_water_append"
    )


def test_load_split_across_batches_uses_high_water_mark_of_earlier_loads(
    spark, landing, warehouse, schedule, tmp_path
):
    def make_quote(call_hour, load_hour):
        return quote(
            "A",
            f"2025-12-18 {call_hour}:00",
            loaded_at=at(f"2025-12-19 0{load_hour}:00"),
        )

    append_input_file(tmp_path, "raw_quotes", [make_quote(10, 1), make_quote(14, 2)])
    append_input_file(
        tmp_path,
        "raw_quotes",
        [make_quote(10, 2), make_quote(12, 2), make_quote(13, 3), make_quote(15, 3)],
    )
    quotes_stream = landing.stream("raw_quotes", files_per_batch=1)
    caps_df = create_dataframe(spark, "market_caps", [cap("A", 1.0)])
    accepted_table = warehouse.table(loads.ACCEPTED_QUOTES)
    loads.stream_above_high_water(
        quotes_stream, caps_df, accepted_table, schedule
    ).awaitTermination()
    assert_rows_equal(
        accepted_table.read().selectExpr("hour(call_at)"), [(10,), (12,), (14,), (15,)]
    )


def test_half_hour_bars_match_reference_sql(
    in_three_files, warehouse, schedule, tmp_path
):
    table = warehouse.table(bars.HALF_HOUR_BARS)
    assert_recovers_from_crashes(
        bars.stream_half_hour_bars, in_three_files("raw_quotes"), table, schedule
    )
    bars_df = table.read().drop("opened_at", "closed_at")
    assert_matches_sql(bars_df, tmp_path, "stream_half_hour_bars")


def test_daily_movers_match_reference_sql(
    in_three_files, landing, warehouse, schedule, tmp_path
):
    quotes_stream = in_three_files("raw_quotes")
    caps_df = landing.read("market_caps")
    assert_recovers_from_crashes(
        bars.stream_daily_movers, quotes_stream, caps_df, warehouse, schedule
    )
    assert_matches_sql(
        warehouse.table(bars.DAILY_MOVERS).read(), tmp_path, "stream_daily_movers"
    )


def test_poll_activity_matches_reference_sql(
    in_three_files, warehouse, schedule, tmp_path
):
    quotes_stream = in_three_files("raw_quotes")
    table = warehouse.table(activity.POLL_ACTIVITY)
    assert_recovers_from_crashes(
        activity.stream_poll_activity, quotes_stream, table, schedule
    )
    assert_matches_sql(table.read(), tmp_path, "stream_poll_activity")


def test_table_stream_emits_each_load_once_despite_failures_and_compaction(
    spark, warehouse, schedule
):
    raw_table = warehouse.table(RAW_QUOTES)
    streamed_rows = []
    for price in range(10):
        raw_table.load(
            create_dataframe(
                spark, "raw_quotes", [quote("A", "2025-12-18", float(price))]
            )
        )
        if price in (2, 9):
            with crash_at_commit(), pytest.raises(SimulatedCrash):
                raw_table.load(raw_table.read())
            schedule.start(
                raw_table, lambda batch_df, _: streamed_rows.extend(batch_df.collect())
            ).awaitTermination()
    assert len(raw_table.folders()) < 10 and sorted(
        row.price for row in streamed_rows
    ) == list(range(10))


def test_live_flow_feeds_all_jobs_from_one_raw_table(
    landing, warehouse, tmp_path, data_root
):
    for name in ("raw_quotes", "quote_replies", "cap_replies"):
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", tmp_path)
    raw_table = warehouse.table(RAW_QUOTES)
    caps_table = warehouse.table(MARKET_CAPS)
    for table in (raw_table, caps_table):
        table.adopt(landing.path(table.spec.name))

    def run_over_two_days():
        start_time = get_table_modified_time(caps_table).first().last_updated
        clock_times = iter([start_time, start_time + timedelta(days=1)])
        flows.run_live(landing, warehouse, lambda: next(clock_times), date(2026, 1, 7))

    assert run_with_crashes(run_over_two_days) >= 8
    assert_matches_sql(reconcile_slots(warehouse), tmp_path, "stream_poll_to_reports")
    report_df = warehouse.table(QUALITY_REPORT).read()
    assert (
        report_df.selectExpr("sum(quote_count)").first()[0] == raw_table.read().count()
    )
    assert len(raw_table.folders()) == 4
    assert (
        late_quotes(raw_table.read(), caps_table.read())
        .filter("load_date IS NULL")
        .isEmpty()
    )
    latest_table = warehouse.table(LATEST_QUOTES)
    upsert_quotes(raw_table.read(), caps_table.read(), latest_table)
    assert latest_table.last_day() == date(2026, 1, 7)
