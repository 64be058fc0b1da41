"""Price growth trends."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, regr_slope

from quotemill.functions.clock import seconds_between, wall_time

_SECONDS_PER_DAY = 86400


def price_trends(quotes: DataFrame, origin: datetime) -> DataFrame:
    """Fit a least-squares regression of log price on time for each ticker.

    This is more stable than comparing the first and last prices. ``daily_growth`` is the fitted
    daily growth factor and ``latest_fit`` is the fitted price at the last quote. Duplicate quotes
    count as one observation, and a ticker needs at least two distinct call times. ``origin`` only
    centres the time axis for numerical precision.
    """
    elapsed_seconds = seconds_between(wall_time(origin), col("call_at")).cast("double")
    return (
        quotes.filter("price > 0")
        .select("ticker_symbol", "call_at", "price")
        .distinct()
        .select(
            "ticker_symbol",
            elapsed_seconds.alias("time"),
            log("price").alias("log_price"),
        )
        .groupBy("ticker_symbol")
        .agg(
            count("*").alias("observations"),
            regr_slope("log_price", "time").alias("slope"),
            avg("log_price").alias("level"),
            (F.max("time") - avg("time")).alias("lead"),
            (F.max("time") > F.min("time")).alias("spans_time"),
        )
        .filter("spans_time")
        .selectExpr(
            "ticker_symbol",
            "observations",
            f"exp(slope * {_SECONDS_PER_DAY}) AS daily_growth",
            "exp(level + slope * lead) AS latest_fit",
        )
    )
