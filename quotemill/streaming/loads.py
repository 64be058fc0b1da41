"""Streams into the raw and staged quote tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, when
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import round_to_half_hour, wall_time
from quotemill.ingest.quotes import (
    RAW_QUOTES,
    REJECTED_QUOTE_RESPONSES,
    get_accepted_quotes,
    join_responses_to_members,
    get_pre_close_members,
    get_rejected_responses,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import cached, materialize
from quotemill.sources.tables import (
    Batch,
    Table,
    TableSpec,
    Warehouse,
    collect_distinct_days,
)
from quotemill.staging.loads import load_staged, high_water_marks_by_load
from quotemill.staging.model import (
    DEFAULT_RULES,
    StagingRules,
    apply_cap_weights,
    filter_with_known_cap,
)
from quotemill.streaming.runner import Schedule, Source

# ``mark`` is the high-water mark that the quote had to exceed to be accepted.
ACCEPTED_QUOTES = TableSpec(
    "accepted_quotes",
    "call_at timestamp_ntz, aprx_datetime timestamp_ntz, loaded_at timestamp_ntz, "
    "ticker_symbol string, price double, market_cap double, stock_index double, "
    "mark timestamp_ntz",
    dated_by="call_at",
)


def stream_replies(
    replies: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    day_by_day: bool = False,
) -> StreamingQuery:
    """Append incoming responses to the raw quote table and quarantine the rejected ones.

    ``pages`` is static and parsed once per query start. With ``day_by_day``, a backlog is split
    into one load per call date, oldest first, as if it had been loaded on schedule.
    """
    members_df = get_pre_close_members(pages)
    raw_table = warehouse.table(RAW_QUOTES)
    rejected_table = warehouse.table(REJECTED_QUOTE_RESPONSES)

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(join_responses_to_members(batch_df, members_df)) as joined_df:
            rejected_table.load(get_rejected_responses(joined_df, pages), batch=batch)
            quotes = get_accepted_quotes(joined_df)
            for day in (
                collect_distinct_days(quotes, "call_at") if day_by_day else [date.max]
            ):
                load_df = (
                    quotes.filter(col("call_at").cast("date") == day)
                    if day_by_day
                    else quotes
                )
                batch_id = batch.number * date.max.toordinal() + day.toordinal()
                raw_table.load(load_df, batch=batch._replace(number=batch_id))

    return schedule.start(replies, ingest_batch)


def stream_staging(
    quotes: Source,
    caps: Table,
    staged: Table,
    schedule: Schedule,
    rules: StagingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Stage every quote, including late arrivals, using the market caps as of processing time."""

    def stage_batch(batch_df: DataFrame, batch: Batch) -> None:
        load_staged(batch_df, caps.read(), staged, "append", rules, batch)

    return schedule.start(quotes, stage_batch)


def stream_above_high_water(
    quotes: Source, caps: DataFrame, accepted: Table, schedule: Schedule
) -> StreamingQuery:
    """Stage only quotes that are newer than every quote staged by earlier loads.

    Loads must arrive in ``loaded_at`` order. A micro-batch may contain several loads, or only part
    of one. The high-water mark is stored in the target table, so it stays consistent with the rows.
    """

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        marks_df = high_water_marks_by_load(filter_with_known_cap(batch_df, caps))
        marks_df = materialize(
            marks_df.withColumn(
                "mark", greatest("mark", _stored_high_water_mark(accepted))
            )
        )
        new_quotes_df = lookup_join(
            batch_df, marks_df, "loaded_at", spread="call_at"
        ).filter("mark IS NULL OR call_at > mark")
        weighted_df = apply_cap_weights(new_quotes_df, caps).withColumn(
            "aprx_datetime", round_to_half_hour(col("call_at"))
        )
        accepted.load(weighted_df, batch=batch)

    return schedule.start(
        quotes, append_batch, ("call_at", "loaded_at", "ticker_symbol", "price")
    )


def _stored_high_water_mark(accepted: Table) -> Column:
    """Return the stored high-water mark for each ``loaded_at``, excluding that load's own rows."""
    latest_row = (
        accepted.read_since(accepted.last_day()).orderBy(desc("call_at")).first()
    )
    if latest_row is None:
        return wall_time(None)
    is_same_load = col("loaded_at") == wall_time(latest_row.loaded_at)
    return when(is_same_load, wall_time(latest_row.mark)).otherwise(
        wall_time(latest_row.call_at)
    )
