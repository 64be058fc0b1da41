"""Upsert quotes by ticker and call time, supporting late-arriving data and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quotemill.functions.fields import parse_volume
from quotemill.sources.tables import Table, TableSpec
from quotemill.staging.model import apply_cap_weights

_KEY = ("ticker_symbol", "call_at")
# Deduplication compares versions by these columns in order and keeps the maximum. Nulls sort first.
_VERSION_COLUMNS = ("loaded_at", "price", "total_volume", "market_cap", "stock_index")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*_KEY).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("winner")
    )
    return latest_df.select(*_KEY, "winner.*")


LATEST_QUOTES = TableSpec(
    "latest_quotes",
    "ticker_symbol string, call_at timestamp_ntz, loaded_at timestamp_ntz, price double, "
    "total_volume double, market_cap double, stock_index double",
    dated_by="call_at",
    merge=_get_latest_versions,
)


def latest_caps(caps: DataFrame) -> DataFrame:
    """Return the latest market cap for each ticker, breaking ties by the highest value."""
    latest = F.max(struct("call_at", "market_cap"))
    return caps.groupBy("ticker_symbol").agg(latest["market_cap"].alias("market_cap"))


def upsert_quotes(quotes: DataFrame, caps: DataFrame, table: Table) -> None:
    """Upsert a batch of quotes, writing only the rows in that batch.

    Keeping the maximum version makes the upsert idempotent and independent of batch order.
    """
    weighted_df = apply_cap_weights(quotes, latest_caps(caps))
    table.load(weighted_df.withColumn("total_volume", parse_volume(col("total_vol"))))
