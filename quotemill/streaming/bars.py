"""Streaming price bars and a leaderboard of top daily gainers.

Quotes can arrive weeks late and must still be included, so a watermark could never evict streaming
state. The stored bars serve as the state instead: each micro-batch appends bars for its own quotes,
which the table merges with the existing ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import round_to_half_hour
from quotemill.functions.rounding import percent_change
from quotemill.marts.series import BAR_FIELDS, bars, merge_bars, single_quote_bars
from quotemill.operators.ranking import top_n_per_group
from quotemill.sources.tables import (
    Batch,
    Table,
    TableSpec,
    Warehouse,
    collect_distinct_days,
)
from quotemill.staging.model import count_cap_rows
from quotemill.streaming.runner import Schedule, Source


def _bar_table_spec(name: str, interval_col: str, interval_type: str) -> TableSpec:
    schema = f"ticker_symbol string, {interval_col} {interval_type}, {BAR_FIELDS}"
    return TableSpec(
        name,
        schema,
        interval_col,
        partial(merge_bars, keys=["ticker_symbol", interval_col]),
    )


HALF_HOUR_BARS = _bar_table_spec("half_hour_bars", "aprx_datetime", "timestamp_ntz")
MEMBER_DAY_BARS = _bar_table_spec("member_day_bars", "trade_date", "date")
DAILY_MOVERS = TableSpec(
    "daily_movers",
    "trade_date date, price_change_rank bigint, ticker_symbol string, starting_price double, "
    "ending_price double, pcnt_change double",
    dated_by="trade_date",
)
_TICK_COLUMNS = ["ticker_symbol", "call_at", "price", "total_vol"]


def stream_half_hour_bars(
    quotes: Source, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Stream updates to ``HALF_HOUR_BARS``. Late quotes update previously written bars."""
    slot = round_to_half_hour(col("call_at")).alias("aprx_datetime")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.load(single_quote_bars(batch_df, slot), batch=batch, gather=False)

    return schedule.start(quotes, process_batch, _TICK_COLUMNS)


def stream_daily_movers(
    quotes: Source,
    caps: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    top: int = 25,
) -> StreamingQuery:
    """Stream updates to ``DAILY_MOVERS``, each day's ``top`` ranks of index members by price gain.

    Bars are stored for all members because a late quote can move any of them into the top ranks.
    """
    daily_bars_table = warehouse.table(MEMBER_DAY_BARS)
    movers_table = warehouse.table(DAILY_MOVERS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_bars = bars(batch_df, col("call_at").cast("date").alias("trade_date"))
        daily_bars_table.load(
            new_bars.join(count_cap_rows(caps), "ticker_symbol"), batch=batch
        )
        affected_days = collect_distinct_days(batch_df, "call_at")
        price_changes = (
            daily_bars_table.read(affected_days)
            .withColumnsRenamed(
                {"open_price": "starting_price", "close_price": "ending_price"}
            )
            .withColumn("pcnt_change", percent_change("starting_price", "ending_price"))
        )
        top_gainers = top_n_per_group(
            price_changes, "price_change_rank", "pcnt_change", ["trade_date"], top
        )
        movers_table.replace_days(top_gainers, affected_days, batch)

    return schedule.start(quotes, process_batch, _TICK_COLUMNS)
