"""Batch ingestion and staging jobs."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import flows
from quotemill.functions.clock import wall_time
from quotemill.ingest import caps, constituents, freshness, poller, quotes, requests
from quotemill.marts.leaderboards import (
    VALUE,
    leaderboard,
    publish_leaderboards,
    read_published_leaderboards,
)
from quotemill.marts.periods import period
from quotemill.plans.context import (
    AS_OF,
    LAST_POLL_DAY,
    create_warehouse,
    read_quotes_and_caps,
    read,
)
from quotemill.sources.inputs import Inputs
from quotemill.staging.loads import append_new_quotes, load_staged
from quotemill.staging.model import STAGED_QUOTES
from quotemill.staging.upsert import LATEST_QUOTES, upsert_quotes

# Timestamp column used to determine when each source table was last updated.
UPDATE_TIME_COLUMNS = {
    "raw_quotes": "loaded_at",
    "market_caps": "call_at",
    "quote_replies": "called_at",
    "cap_replies": "called_at",
}


def poll_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the poller over all landed runs and return its run log."""
    return poller.poll(
        Inputs(spark, data_dir), create_warehouse(spark, data_dir, caps.MARKET_CAPS)
    )


def constituents_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the index constituents from every fetched list page."""
    pages = read(spark, data_dir, "list_pages")
    return constituents.extract_members(pages, create_warehouse(spark, data_dir))


def constituent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect constituents added, removed or changed between successive fetches of each list."""
    return constituents.detect_membership_changes(read(spark, data_dir, "list_pages"))


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed quote responses to a raw quote table and return the appended rows."""
    pages = read(spark, data_dir, "list_pages")
    responses = read(spark, data_dir, "quote_replies")
    return quotes.ingest_quotes(pages, responses, create_warehouse(spark, data_dir))


def refresh_market_caps(
    spark: SparkSession, data_dir: str, today: date = LAST_POLL_DAY
) -> DataFrame:
    """Return the market cap table, overwriting it from the responses for ``today`` if stale."""
    warehouse = create_warehouse(spark, data_dir, caps.MARKET_CAPS)
    return caps.refresh_market_caps(
        read(spark, data_dir, "cap_replies"), warehouse, [today]
    )


def unanswered_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's constituents with no price in any response, so they can be retried."""
    pages = read(spark, data_dir, "list_pages")
    responses = read(spark, data_dir, "quote_replies")
    return requests.find_missing_quotes(pages, responses)


def unanswered_cap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's constituents with no market cap in any response, which staging would drop."""
    pages = read(spark, data_dir, "list_pages")
    responses = read(spark, data_dir, "cap_replies")
    return requests.find_missing_caps(pages, responses)


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = (
        datetime(2026, 1, 7, 17),
        datetime(2026, 2, 1, 9),
    ),
    max_ages: Sequence[str] = ("1d", "5D", "8h", "400M", "45s", "2w"),
    by_modification: bool = False,
) -> DataFrame:
    """Report each source table's freshness for every combination of check time and maximum age.

    A table's update time is its latest row timestamp, or its latest file modification time if
    ``by_modification`` is set.
    """
    inputs = Inputs(spark, data_dir)
    if by_modification:
        update_times = {
            name: freshness.get_files_modified_time(spark, inputs.path(name))
            for name in UPDATE_TIME_COLUMNS
        }
    else:
        update_times = {
            name: freshness.get_latest_timestamp(
                inputs.read(name), UPDATE_TIME_COLUMNS[name]
            )
            for name in UPDATE_TIME_COLUMNS
        }
    return freshness.build_freshness_report(update_times, check_times, max_ages)


def stg_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the staging table and return it."""
    staging_table = create_warehouse(spark, data_dir).table(STAGED_QUOTES)
    load_staged(*read_quotes_and_caps(spark, data_dir), staging_table, "overwrite")
    return staging_table.read()


def stg_quotes_incremental(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (
        date(2025, 7, 1),
        date(2025, 12, 17),
        date(2025, 12, 19),
    ),
) -> DataFrame:
    """Load the staging table incrementally and return it.

    Runs one load as of the start of each run date, then a final load with no cutoff.
    """
    raw_quotes, cap_snapshot = read_quotes_and_caps(spark, data_dir)
    staging_table = create_warehouse(spark, data_dir).table(STAGED_QUOTES)
    for run_date in (*run_dates, None):
        append_new_quotes(
            _filter_by_load_time(raw_quotes, None, run_date),
            cap_snapshot,
            staging_table,
        )
    return staging_table.read()


def stg_quotes_upsert(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 12, 17), date(2025, 12, 19)),
) -> DataFrame:
    """Upsert quotes in batches and return the latest version of each quote.

    Merges one batch as of the start of each run date, then a final batch of the remaining rows.
    """
    raw_quotes, cap_snapshot = read_quotes_and_caps(spark, data_dir)
    target_table = create_warehouse(spark, data_dir).table(LATEST_QUOTES)
    for since, before in pairwise((None, *run_dates, None)):
        upsert_quotes(
            _filter_by_load_time(raw_quotes, since, before), cap_snapshot, target_table
        )
    return target_table.read()


def publish_marts(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 30)
) -> DataFrame:
    """Stage the quotes, publish the fifteen leaderboard views and return all their rows."""
    warehouse = create_warehouse(spark, data_dir)
    load_staged(
        *read_quotes_and_caps(spark, data_dir),
        warehouse.table(STAGED_QUOTES),
        "overwrite"
    )
    publish_leaderboards(warehouse, as_of)
    return read_published_leaderboards(warehouse)


def marts_follow_staging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_run: datetime = datetime(2025, 12, 18, 13),
) -> DataFrame:
    """Publish the fifteen views once and return their rows before and after a later staging run."""
    raw_quotes = read(spark, data_dir, "raw_quotes")
    warehouse = create_warehouse(spark, data_dir, caps.MARKET_CAPS)
    return flows.run_incremental_staging(
        warehouse,
        [_filter_by_load_time(raw_quotes, None, first_run), raw_quotes],
        as_of,
    )


def poll_to_leaderboard(
    spark: SparkSession, data_dir: str, today: date = LAST_POLL_DAY
) -> DataFrame:
    """Process the backlog of landed pages and responses, then rank stocks by value for the year."""
    warehouse = create_warehouse(spark, data_dir, quotes.RAW_QUOTES, caps.MARKET_CAPS)
    flows.catch_up(Inputs(spark, data_dir), warehouse, today)
    year = period("this_year", today)
    return leaderboard(warehouse.table(STAGED_QUOTES).read(year.days()), VALUE, year)


def _filter_by_load_time(
    df: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    if since:
        df = df.filter(col("loaded_at") >= wall_time(since))
    return df.filter(col("loaded_at") < wall_time(before)) if before else df
