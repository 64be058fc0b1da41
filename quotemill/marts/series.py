"""Time series: OHLC bars per ticker and cap-weighted index levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    struct,
    try_divide,
)

from quotemill.functions.clock import round_to_half_hour
from quotemill.functions.fields import parse_volume
from quotemill.functions.rounding import exact_sum

BAR_FIELDS = (
    "opened_at timestamp_ntz, open_price double, high_price double, low_price double, "
    "closed_at timestamp_ntz, close_price double, max_volume double, quote_count bigint"
)
# Each magnitude band spans a factor of 2^12, so its fixed-point values use 51 to 62 bits of a long.
_BAND_BITS, _UNITS_PER_BAND_START = 12, 1 << 50
_LOWEST_BAND = -85


def bars(quotes: DataFrame, interval: Column) -> DataFrame:
    """Build one OHLC bar per ticker and ``interval``, an aliased expression over ``call_at``.

    Only positive prices are included. Quotes are ordered by call time, then by price.
    """
    ticks = single_quote_bars(quotes, interval)
    return merge_bars(ticks, ticks.columns[:2])


def single_quote_bars(quotes: DataFrame, interval: Column) -> DataFrame:
    """Convert each quote with a positive price into a partial bar for ``merge_bars``."""
    call_at, price = col("call_at"), col("price")
    return quotes.filter(price > 0).select(
        "ticker_symbol",
        interval,
        *(call_at.alias(name) for name in ("opened_at", "closed_at")),
        *(price.alias(f"{name}_price") for name in ("open", "high", "low", "close")),
        parse_volume(col("total_vol")).alias("max_volume"),
        lit(1).alias("quote_count"),
    )


def merge_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial bars by ``keys``. The merge is commutative and associative."""
    return (
        partial_bars.groupBy(*keys)
        .agg(
            F.min(struct("opened_at", "open_price")).alias("open"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max(struct("closed_at", "close_price")).alias("close"),
            F.max("max_volume").alias("max_volume"),
            F.sum("quote_count").alias("quote_count"),
        )
        .select(
            *keys,
            "open.*",
            "high_price",
            "low_price",
            "close.*",
            "max_volume",
            "quote_count",
        )
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Build daily bars, including the return since the ticker's previous quoted day.

    Quoted volumes are cumulative, so the daily volume is their maximum. Each window partition has
    one row per day, regardless of the ticker's quote count.
    """
    previous_close = lag("close_price").over(
        Window.partitionBy("ticker_symbol").orderBy("trade_date")
    )
    return (
        bars(quotes, col("call_at").cast("date").alias("trade_date"))
        .drop("opened_at", "closed_at")
        .withColumnRenamed("max_volume", "day_volume")
        .withColumn("previous_close", previous_close)
        .withColumn("close_ratio", col("close_price") / col("previous_close"))
    )


def cap_weights(caps: DataFrame) -> DataFrame:
    """Return each ticker's cap row count, summed market cap and share of the total (``weight``)."""
    market_cap = col("market_cap")
    total_market_cap = exact_sum(caps, "market_cap")
    return (
        caps.groupBy("ticker_symbol")
        .agg(count("*").alias("cap_rows"), F.sum(market_cap).alias("market_cap"))
        .withColumn("weight", try_divide(market_cap, total_market_cap))
    )


def index_levels(quotes: DataFrame, caps: DataFrame) -> DataFrame:
    """Compute the cap-weighted index per half-hour slot, forward-filling each ticker's last price.

    An explicit forward fill would need a row per ticker per slot. Instead, the level is a running
    sum of deltas: each weighted price is added in its slot and subtracted in the ticker's next
    quoted slot. Deltas are fixed-point integers scaled per magnitude band, so they cancel exactly
    and even extreme outliers leave no residual error. The running-sum windows hold at most one row
    per slot and band.
    """
    slot_col = "aprx_datetime"
    previous_points = lag("points").over(
        Window.partitionBy("ticker_symbol").orderBy(slot_col)
    )
    band = f"greatest(floor(log2(abs(points)) / {_BAND_BITS}), {_LOWEST_BAND})"
    band_start = f"power(2, band * {_BAND_BITS})"
    scaled_points = (
        f"try_cast(points / {band_start} * {_UNITS_PER_BAND_START} AS bigint)"
    )
    deltas = (
        bars(quotes, round_to_half_hour(col("call_at")).alias(slot_col))
        .join(cap_weights(caps).filter("weight IS NOT NULL"), "ticker_symbol")
        .withColumn("points", expr("weight * close_price"))
        .withColumn("earlier", previous_points)
        .selectExpr(slot_col, "stack(2, 1, points, -1, earlier) AS (sign, points)")
        .filter("points IS NOT NULL")
        .withColumn("band", expr(band))
        .groupBy(slot_col, "band")
        .agg(
            expr(f"sum(cast(sign * {scaled_points} AS decimal(20, 0))) AS units"),
            F.sum("sign").alias("newcomers"),
            count_if(col("sign") > 0).alias("quoted"),
        )
    )
    # Each slot needs the running sum of every band, including bands with no delta in that slot.
    running_window = Window.partitionBy("band").orderBy(slot_col)
    zero_filled = (
        f"if(band = other, {c}, 0) AS {c}" for c in ("units", "newcomers", "quoted")
    )
    return (
        deltas.withColumn("bands", collect_set("band").over(Window.partitionBy()))
        .withColumn("other", explode("bands"))
        .selectExpr(slot_col, "other AS band", *zero_filled)
        .groupBy(slot_col, "band")
        .agg(
            F.sum(F.sum("units")).over(running_window).alias("units"),
            F.sum(F.sum("newcomers")).over(running_window).alias("priced"),
            F.sum("quoted").alias("quoted"),
        )
        .groupBy(slot_col)
        .agg(
            expr(
                f"sum(double(units) / {_UNITS_PER_BAND_START} * {band_start}) AS index_level"
            ),
            F.sum("priced").alias("tickers_priced"),
            F.sum("quoted").alias("tickers_quoted"),
        )
    )
