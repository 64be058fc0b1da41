"""Streaming jobs that process all available input files and then stop."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill import flows
from quotemill.ingest.caps import MARKET_CAPS
from quotemill.ingest.freshness import get_table_modified_time
from quotemill.ingest.quotes import RAW_QUOTES
from quotemill.operators.scratch import create_scratch_folder
from quotemill.plans.context import LAST_POLL_DAY, create_warehouse, read
from quotemill.reports.reconciliation import reconcile_slots
from quotemill.sources.inputs import Inputs
from quotemill.staging.model import STAGED_QUOTES
from quotemill.streaming import activity, bars, loads
from quotemill.streaming.runner import Schedule


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quote responses into the raw quote table and return it."""
    warehouse = create_warehouse(spark, data_dir)
    responses = Inputs(spark, data_dir).stream("quote_replies")
    pages = read(spark, data_dir, "list_pages")
    loads.stream_replies(
        responses, pages, warehouse, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.table(RAW_QUOTES).read().drop("loaded_at")


def stream_stg_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes, including late-arriving ones, into the staging table and return it."""
    warehouse = create_warehouse(spark, data_dir, MARKET_CAPS)
    caps_table = warehouse.table(MARKET_CAPS)
    staging_table = warehouse.table(STAGED_QUOTES)
    loads.stream_staging(
        _read_quote_stream(spark, data_dir),
        caps_table,
        staging_table,
        _run_once_schedule(spark),
    ).awaitTermination()
    return staging_table.read()


def stream_high_water_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the streamed quotes newer than the high-water mark of all earlier loads."""
    accepted_table = create_warehouse(spark, data_dir).table(loads.ACCEPTED_QUOTES)
    quotes = _read_quote_stream(spark, data_dir)
    caps = read(spark, data_dir, "market_caps")
    loads.stream_above_high_water(
        quotes, caps, accepted_table, _run_once_schedule(spark)
    ).awaitTermination()
    return accepted_table.read().drop("mark")


def stream_half_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote stream into half-hour price bars."""
    table = create_warehouse(spark, data_dir).table(bars.HALF_HOUR_BARS)
    bars.stream_half_hour_bars(
        _read_quote_stream(spark, data_dir), table, _run_once_schedule(spark)
    ).awaitTermination()
    return table.read().drop("opened_at", "closed_at")


def stream_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gainers in each day's top 25 ranks from the quote stream."""
    warehouse = create_warehouse(spark, data_dir)
    quotes = _read_quote_stream(spark, data_dir)
    caps = read(spark, data_dir, "market_caps")
    bars.stream_daily_movers(
        quotes, caps, warehouse, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.table(bars.DAILY_MOVERS).read()


def stream_poll_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, duration and delay of each half-hourly poll from the quote stream."""
    table = create_warehouse(spark, data_dir).table(activity.POLL_ACTIVITY)
    activity.stream_poll_activity(
        _read_quote_stream(spark, data_dir), table, _run_once_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_poll_to_reports(
    spark: SparkSession, data_dir: str, cap_date: date = LAST_POLL_DAY
) -> DataFrame:
    """Stream responses through to staging, bars and the quality report, then reconcile the tables.

    The simulated clock advances one day during ingestion so that the responses are processed
    against refreshed market caps.
    """
    warehouse = create_warehouse(spark, data_dir, RAW_QUOTES, MARKET_CAPS)
    caps_updated_at = (
        get_table_modified_time(warehouse.table(MARKET_CAPS)).first().last_updated
    )
    clock_times = iter([caps_updated_at, caps_updated_at + timedelta(days=1)])
    flows.run_live(
        Inputs(spark, data_dir), warehouse, lambda: next(clock_times), cap_date
    )
    return reconcile_slots(warehouse)


def _read_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("raw_quotes")


def _run_once_schedule(spark: SparkSession) -> Schedule:
    return Schedule(create_scratch_folder(spark, "progress").path)
