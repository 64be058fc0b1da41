"""Schema and transformations for staged quotes."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, quarter, year

from quotemill.functions.clock import (
    round_to_half_hour,
    month_name,
    sunday_week_of_year,
    weekday_name,
)
from quotemill.functions.fields import (
    US_REGIONS,
    VOLUME_UNITS,
    parse_volume,
    split_location,
)
from quotemill.functions.rounding import exact_sum, weighted_price
from quotemill.operators.joins import lookup_join
from quotemill.operators.sizing import can_broadcast
from quotemill.sources.tables import TableSpec

STAGED_QUOTES = TableSpec(
    "staged_quotes",
    "call_at timestamp_ntz, aprx_datetime timestamp_ntz, call_at_year int, call_at_quarter int, "
    "call_at_month string, call_at_week int, call_at_weekday string, ticker_symbol string, "
    "stock_name string, sector string, industry string, hq_city string, hq_state string, "
    "hq_country string, total_volume double, price double, change_point double, "
    "change_percentage double, market_cap double, stock_index double",
    dated_by="call_at",
)
# Cap rows have only two columns, and broadcasting them avoids shuffling the wide quote history,
# so caps are broadcast up to this multiple of the session's broadcast threshold.
_CAP_BROADCAST_MULTIPLIER = 4


@dataclass(frozen=True)
class StagingRules:
    """Parsing rules for the text fields of a quote.

    With ``strict``, a malformed K or M volume or a location missing its second component fails the
    load instead of becoming null.
    """

    states: Collection[str] = US_REGIONS
    volume_units: Mapping[str, int] = field(default_factory=VOLUME_UNITS.copy)
    strict: bool = False


DEFAULT_RULES = StagingRules()


def apply_cap_weights(quotes: DataFrame, caps: DataFrame) -> DataFrame:
    """Join each quote to every cap row for its ticker, adding ``market_cap`` and ``stock_index``.

    The index is the price weighted by the cap's share of total market cap, including tickers with
    no quotes. Quotes without a matching cap row are dropped.
    """
    total_cap = exact_sum(caps, "market_cap")
    stock_index = weighted_price("price", "market_cap", "total_cap")
    caps = caps.select("ticker_symbol", "market_cap")
    if can_broadcast(caps, _CAP_BROADCAST_MULTIPLIER):
        joined_df = quotes.join(broadcast(caps), "ticker_symbol")
    else:
        joined_df = lookup_join(quotes, caps, "ticker_symbol", spread="call_at")
    return (
        joined_df.withColumn("total_cap", total_cap)
        .withColumn("stock_index", stock_index)
        .drop("total_cap")
    )


def filter_with_known_cap(df: DataFrame, caps: DataFrame) -> DataFrame:
    """Keep rows whose ticker appears in ``caps``, using a semi join to avoid fan-out."""
    cap_tickers = caps.select("ticker_symbol").distinct()
    return lookup_join(df, cap_tickers, "ticker_symbol", spread="call_at", how="semi")


def count_cap_rows(caps: DataFrame) -> DataFrame:
    """Count ``cap_rows`` per ticker, which is the number of staged rows each quote produces."""
    return caps.groupBy("ticker_symbol").agg(count("*").alias("cap_rows"))


def staged_sums(
    quotes: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    cap_counts: DataFrame | None,
) -> DataFrame:
    """Compute partial counts and sums of staged quotes by ``keys`` for the caller to aggregate.

    Given ``cap_counts`` from ``count_cap_rows``, ``quotes`` need only the derived columns, not full
    staging. They are pre-aggregated by ticker so the join runs on totals instead of every quote.
    """
    if cap_counts is None:
        return quotes.groupBy(*keys).agg(*agg_exprs)
    keys = list(dict.fromkeys([*keys, "ticker_symbol"]))
    totals = quotes.groupBy(keys).agg(*agg_exprs)
    scaled_exprs = (
        f"{name} * cap_rows AS {name}" for name in totals.columns[len(keys) :]
    )
    return totals.join(cap_counts, "ticker_symbol").selectExpr(*keys, *scaled_exprs)


def stage_quotes(
    quotes: DataFrame, caps: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich ``quotes`` with all ``STAGED_QUOTES`` columns, keeping the input columns."""
    return add_derived_columns(apply_cap_weights(quotes, caps), rules)


def add_derived_columns(
    quotes: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the staged columns that do not depend on market caps."""
    call_at = col("call_at")
    day = call_at.cast("date")
    return quotes.select(
        "*",
        round_to_half_hour(call_at).alias("aprx_datetime"),
        year(day).alias("call_at_year"),
        quarter(day).alias("call_at_quarter"),
        month_name(day).alias("call_at_month"),
        sunday_week_of_year(day).alias("call_at_week"),
        weekday_name(day).alias("call_at_weekday"),
        *split_location(col("hq_location"), rules.states),
        parse_volume(col("total_vol"), rules.volume_units).alias("total_volume"),
    )
