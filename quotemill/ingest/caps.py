"""Refresh the market-cap snapshot from the cap service's responses once it is a day old."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from quotemill.functions.fields import to_member_ticker
from quotemill.functions.payloads import parse_error_reason, parse_json_object
from quotemill.ingest.freshness import is_fresh, get_latest_timestamp
from quotemill.operators.scratch import cached
from quotemill.sources.schemas import INPUT_SCHEMAS
from quotemill.sources.tables import TableSpec, Warehouse

MAX_CAP_AGE = "1d"

MARKET_CAPS = TableSpec("market_caps", INPUT_SCHEMAS["market_caps"])
REJECTED_CAP_RESPONSES = TableSpec(
    "rejected_cap_replies",
    f"{INPUT_SCHEMAS['cap_replies']}, reason string",
    dated_by="called_at",
)


def parse_cap_responses(responses: DataFrame) -> DataFrame:
    """Parse ``market_cap`` from each response; invalid ones keep ``body`` and get a ``reason``."""
    body, record = col("body"), col("record")
    market_cap = record["marketCap"]
    return responses.withColumn(
        "record", parse_json_object(body, ["marketCap"])
    ).select(
        "symbol",
        "called_at",
        market_cap.alias("market_cap"),
        when(market_cap.isNull(), body).alias("body"),
        coalesce(
            parse_error_reason(body, record), when(market_cap.isNull(), "no_market_cap")
        ).alias("reason"),
    )


def get_stale_dates(market_caps: DataFrame, check_dates: Sequence[date]) -> list[date]:
    """Return the ``check_dates`` on which the ``market_caps`` snapshot is stale."""
    checks = get_latest_timestamp(market_caps, "call_at").withColumn(
        "day", explode(lit(list(check_dates)).cast("array<date>"))
    )
    stale = checks.filter(~is_fresh(col("last_updated"), col("day"), MAX_CAP_AGE))
    return [row.day for row in stale.collect()]


def refresh_market_caps(
    responses: DataFrame, warehouse: Warehouse, check_dates: Sequence[date]
) -> DataFrame:
    """For each date on which the cap table is stale, overwrite it with that date's valid responses.

    Returns the resulting table contents.
    """
    table = warehouse.table(MARKET_CAPS)
    if stale_dates := get_stale_dates(table.read(), check_dates):
        replace_market_caps(responses, warehouse, stale_dates)
    return table.read()


def replace_market_caps(
    responses: DataFrame, warehouse: Warehouse, dates: Sequence[date]
) -> None:
    """Overwrite the cap table with valid responses from ``dates`` and quarantine invalid ones.

    Dates without valid responses leave the cap table unchanged. Each refresh is a full overwrite,
    so only the latest snapshot is written.
    """
    call_date = col("called_at").cast("date")
    with cached(
        parse_cap_responses(responses.filter(call_date.isin(*dates)))
    ) as parsed:
        rejected = parsed.filter("reason IS NOT NULL")
        valid = parsed.filter("reason IS NULL")
        warehouse.table(REJECTED_CAP_RESPONSES).replace_days(rejected, dates)
        if latest_date := valid.agg(F.max(call_date)).first()[0]:
            snapshot = valid.filter(call_date == latest_date).withColumns(
                {
                    "ticker_symbol": to_member_ticker(col("symbol")),
                    "call_at": col("called_at"),
                }
            )
            warehouse.table(MARKET_CAPS).load(snapshot, "overwrite")
