"""Index point attribution and per-stock risk metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    regr_slope,
    stddev_samp,
    struct,
    weekday,
    when,
)

from quotemill.functions.clock import is_weekday
from quotemill.marts.series import cap_weights
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize

# The range of market returns must exceed this threshold to estimate beta.
_FLAT_MARKET_THRESHOLD = 1e-6


def index_moves(quotes: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Count risers, fallers, unchanged stocks and entrants per date and sector, with index points.

    Changes are measured against the previous close, however old, and attributed to the sector on
    the closing quote. Over all dates, points gained plus entered minus lost sum to the index level.
    """
    price_change = col("move")
    weight = col("weight")
    return (
        _daily_closes(quotes, "sector")
        .join(cap_weights(market_caps).filter("weight IS NOT NULL"), "ticker_symbol")
        .withColumn("move", col("close") - lag("close").over(_date_window()))
        .groupBy("trade_date", "sector")
        .agg(
            count_if(price_change > 0).alias("risers"),
            count_if(price_change < 0).alias("fallers"),
            count_if(price_change == 0).alias("unchanged"),
            count_if(price_change.isNull()).alias("entrants"),
            F.sum(when(price_change > 0, weight * price_change)).alias("points_gained"),
            F.sum(when(price_change < 0, weight * -price_change)).alias("points_lost"),
            F.sum(when(price_change.isNull(), weight * col("close"))).alias(
                "points_entered"
            ),
        )
        .fillna(0.0)
    )


def risk_profiles(quotes: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Compute daily return volatility, beta and maximum drawdown for each ticker.

    A return requires closes on two consecutive weekdays. The market return is the cap-weighted mean
    of each date's returns, using only positive market caps. Metrics are not annualised.
    """
    trade_date = col("trade_date")
    close = col("close")
    is_consecutive = lag(trade_date).over(_date_window()) == trade_date - when(
        weekday(trade_date) == 0, 3
    ).otherwise(1)
    daily_returns = materialize(
        _daily_closes(quotes.filter(is_weekday(col("call_at")))).select(
            "ticker_symbol",
            trade_date,
            when(is_consecutive, close / lag(close).over(_date_window()) - 1).alias(
                "own"
            ),
            (1 - close / F.max(close).over(_date_window())).alias("drawdown"),
        )
    )
    caps_by_ticker = market_caps.filter("market_cap > 0").groupBy("ticker_symbol")
    market_returns = materialize(
        daily_returns.filter("own IS NOT NULL")
        .join(caps_by_ticker.agg(F.sum("market_cap").alias("cap")), "ticker_symbol")
        .groupBy(trade_date)
        .agg(expr("sum(own * cap) / sum(cap) AS market"))
    )
    paired_market_return = when(isnotnull("own"), col("market"))
    can_estimate_beta = (
        F.max(paired_market_return) - F.min(paired_market_return)
        > _FLAT_MARKET_THRESHOLD
    )
    return (
        lookup_join(
            daily_returns,
            market_returns,
            "trade_date",
            spread="ticker_symbol",
            how="left",
        )
        .groupBy("ticker_symbol")
        .agg(
            count("own").alias("return_days"),
            stddev_samp("own").alias("volatility"),
            when(can_estimate_beta, regr_slope("own", "market")).alias("beta"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def _daily_closes(quotes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each ticker's last positive price per date, breaking ties by the greatest row."""
    return (
        quotes.filter("price > 0")
        .groupBy("ticker_symbol", col("call_at").cast("date").alias("trade_date"))
        .agg(
            F.max(struct("call_at", col("price").alias("close"), *extra_cols)).alias(
                "last"
            )
        )
        .select("ticker_symbol", "trade_date", "last.*")
    )


def _date_window() -> Window:
    """Return a per-ticker window by date. It holds one row per date regardless of quote count."""
    return Window.partitionBy("ticker_symbol").orderBy("trade_date")
