"""Streaming activity metrics for each half-hourly poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import SLOT_MINUTES
from quotemill.sources.tables import Batch, Table, TableSpec
from quotemill.streaming.runner import Schedule, Source


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("aprx_datetime").agg(
        *(F.sum(name).alias(name) for name in ("quote_count", "priced_quotes")),
        F.min("first_call").alias("first_call"),
        *(F.max(name).alias(name) for name in ("last_call", "last_loaded")),
    )


POLL_ACTIVITY = TableSpec(
    "poll_activity",
    "aprx_datetime timestamp_ntz, quote_count bigint, priced_quotes bigint, "
    "first_call timestamp_ntz, last_call timestamp_ntz, last_loaded timestamp_ntz",
    merge=_merge_slots,
)


def poll_activity(quotes: DataFrame) -> DataFrame:
    """Aggregate total and priced quote counts, call time range and latest load time per slot.

    Supports batch and streaming input. A slot is a tumbling window centred on the half hour.
    """
    window_offset = f"{SLOT_MINUTES // 2} minutes"
    return (
        quotes.groupBy(
            window("call_at", f"{SLOT_MINUTES} minutes", startTime=window_offset)
        )
        .agg(
            count("*").alias("quote_count"),
            count_if(col("price") > 0).alias("priced_quotes"),
            F.min("call_at").alias("first_call"),
            F.max("call_at").alias("last_call"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .selectExpr(
            f"window.start + INTERVAL {window_offset} AS aprx_datetime",
            "* EXCEPT (window)",
        )
    )


def stream_poll_activity(
    quotes: Source, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Stream updates to ``POLL_ACTIVITY``. No watermark is needed, so no late quote is dropped."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.load(poll_activity(batch_df), batch=batch)

    return schedule.start(quotes, process_batch, ("call_at", "loaded_at", "price"))
