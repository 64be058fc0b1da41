"""Find the outstanding requests that the fetcher must send to the quote and market cap services."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from quotemill.functions.fields import to_cap_service_symbol
from quotemill.functions.payloads import parse_json_object
from quotemill.ingest.caps import parse_cap_responses
from quotemill.ingest.quotes import get_pre_close_members


def find_missing_quotes(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each pre-close run's members that have no price yet, with their ``attempts`` count."""
    keys = ["run_id", "ticker_symbol"]
    has_price = parse_json_object(col("body"), ["price"])["price"].isNotNull()
    attempts = responses.select(*keys, has_price.alias("answered"))
    return _find_unfulfilled_requests(
        get_pre_close_members(pages).select(keys), attempts
    )


def find_missing_caps(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each day's members that lack a market cap, as cap service symbols with ``attempts``."""
    run_dates = pages.select(
        "run_id", col("started_at").cast("date").alias("poll_date")
    )
    symbol = to_cap_service_symbol(col("ticker_symbol")).alias("symbol")
    attempts = parse_cap_responses(responses).selectExpr(
        "date(called_at) AS poll_date", "symbol", "market_cap IS NOT NULL AS answered"
    )
    expected = (
        get_pre_close_members(pages)
        .join(run_dates, "run_id")
        .select("poll_date", symbol)
    )
    return _find_unfulfilled_requests(expected, attempts)


def _find_unfulfilled_requests(expected: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the expected keys that have no successful attempt.

    Uses one aggregation instead of a join, so duplicates on both sides combine before the shuffle.
    """
    return (
        expected.withColumn("is_wanted", lit(True))
        .unionByName(attempts, allowMissingColumns=True)
        .groupBy(expected.columns)
        .agg(
            count("answered").alias("attempts"),
            expr("count(is_wanted) > 0 AND count_if(answered) = 0 AS is_open"),
        )
        .filter("is_open")
        .drop("is_open")
    )
