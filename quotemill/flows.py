"""Scheduled pipelines, each safe to restart after any step."""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotemill.ingest.caps import (
    MARKET_CAPS,
    MAX_CAP_AGE,
    refresh_market_caps,
    replace_market_caps,
)
from quotemill.ingest.freshness import is_modified_within
from quotemill.ingest.quotes import RAW_QUOTES, ingest_quotes
from quotemill.marts.leaderboards import (
    publish_leaderboards,
    read_published_leaderboards,
)
from quotemill.reports.quality import QUALITY_REPORT, QUARANTINE, validate_quotes
from quotemill.sources.files import exists
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Batch, Warehouse
from quotemill.staging.loads import StagingReport, append_new_quotes, load_staged
from quotemill.staging.model import DEFAULT_RULES, STAGED_QUOTES, StagingRules
from quotemill.streaming.bars import HALF_HOUR_BARS, stream_half_hour_bars
from quotemill.streaming.loads import stream_replies, stream_staging
from quotemill.streaming.runner import Schedule


def stage(
    warehouse: Warehouse, rebuild: bool = False, rules: StagingRules = DEFAULT_RULES
) -> StagingReport:
    """Update the staged table from the warehouse's raw quotes and current market caps.

    Reads incrementally from the last staged date onward, unless ``rebuild`` forces a full refresh.
    """
    raw = warehouse.table(RAW_QUOTES)
    staged = warehouse.table(STAGED_QUOTES)
    caps_df = warehouse.table(MARKET_CAPS).read()
    if rebuild:
        return load_staged(raw.read(), caps_df, staged, "overwrite", rules)
    return append_new_quotes(raw.read_since(staged.last_day()), caps_df, staged, rules)


def transform(
    warehouse: Warehouse,
    as_of: date | None = None,
    rebuild: bool = False,
    rules: StagingRules = DEFAULT_RULES,
    iso_year: bool = True,
) -> list[str]:
    """Stage, publish all leaderboards as of a date (default: today), and return their names."""
    stage(warehouse, rebuild, rules)
    return publish_leaderboards(warehouse, as_of, iso_year)


def run_incremental_staging(
    warehouse: Warehouse, batches: Iterable[DataFrame], as_of: date | None = None
) -> DataFrame:
    """Stage each batch of raw quotes incrementally and snapshot the leaderboards after each.

    The views are published once, after the first batch. ``run_no`` is the 1-based batch number.
    """
    staged = warehouse.table(STAGED_QUOTES)
    snapshots = []
    for run_no, quotes_df in enumerate(batches, 1):
        append_new_quotes(quotes_df, warehouse.table(MARKET_CAPS).read(), staged)
        if run_no == 1:
            publish_leaderboards(warehouse, as_of)
        snapshots.append(
            read_published_leaderboards(warehouse).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.union, snapshots)


def catch_up(landing: Inputs, warehouse: Warehouse, today: date) -> None:
    """Ingest a daily batch of pages and replies and load it into the staged table.

    Existing quotes are staged first so they use the market caps from before the refresh.
    Reruns are idempotent: the batch is keyed by its date, and the other steps determine the
    remaining work from table state.
    """
    batch = Batch("catch-up", today.toordinal())
    if not warehouse.table(RAW_QUOTES).has(batch):
        stage(warehouse)
        pages = landing.read("list_pages")
        replies = landing.read("quote_replies")
        ingest_quotes(pages, replies, warehouse, batch=batch)
    refresh_market_caps(landing.read("cap_replies"), warehouse, [today])
    stage(warehouse)


def run_live(
    landing: Inputs,
    warehouse: Warehouse,
    clock: Callable[[], datetime],
    cap_date: date | None = None,
) -> None:
    """Stream landed replies into the raw table, and from there into staging, bars and reports.

    On the first run, historical quotes are streamed with their original market caps before any
    replies are ingested. Caps are overwritten from the replies for ``cap_date`` (default: the
    ``clock`` date) only if their table was last modified before the ``clock`` date in the session
    time zone.
    """
    raw = warehouse.table(RAW_QUOTES)
    start_time = clock()
    ingest_schedule = Schedule.of(warehouse, "replies")
    if not exists(warehouse.spark, ingest_schedule.checkpoint):
        _stream_raw_quotes(landing, warehouse, start_time, cap_date)
    replies = landing.stream("quote_replies")
    pages = landing.read("list_pages")
    stream_replies(
        replies, pages, warehouse, ingest_schedule, day_by_day=True
    ).awaitTermination()
    _stream_raw_quotes(landing, warehouse, clock(), cap_date)
    report = validate_quotes(raw.read(), warehouse.table(QUARANTINE))
    warehouse.table(QUALITY_REPORT).load(report, "overwrite")


def _stream_raw_quotes(
    landing: Inputs, warehouse: Warehouse, now: datetime, cap_date: date | None
) -> None:
    """Refresh stale market caps, then stream unprocessed raw quotes into staging and bars."""
    raw = warehouse.table(RAW_QUOTES)
    caps = warehouse.table(MARKET_CAPS)
    staged = warehouse.table(STAGED_QUOTES)
    bars = warehouse.table(HALF_HOUR_BARS)
    if not is_modified_within(caps, now, MAX_CAP_AGE):
        replace_market_caps(
            landing.read("cap_replies"), warehouse, [cap_date or now.date()]
        )
    stream_staging(
        raw, caps, staged, Schedule.of(warehouse, "staging")
    ).awaitTermination()
    stream_half_hour_bars(raw, bars, Schedule.of(warehouse, "bars")).awaitTermination()
