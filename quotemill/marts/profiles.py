"""Quote data profiles: headquarters geography, monthly ticker coverage and volume distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_format,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    xxhash64,
    year,
)

from quotemill.functions.fields import parse_volume
from quotemill.staging.model import staged_sums

# HyperLogLog (HLL) sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def geography_summary(
    staged: DataFrame, cap_rows: DataFrame | None = None
) -> DataFrame:
    """Return ticker, city and quote counts and mean volume per headquarters country and state.

    See ``staged_sums`` for ``cap_rows``.
    """
    location_cols = ("hq_country", "hq_state")
    aggregates = [
        count("*").alias("quotes"),
        F.sum("total_volume").alias("shares"),
        count("total_volume").alias("volumes"),
    ]
    return (
        staged_sums(
            staged, [*location_cols, "hq_city", "ticker_symbol"], aggregates, cap_rows
        )
        .groupBy(*location_cols)
        .agg(
            count_distinct("ticker_symbol").alias("tickers"),
            count_distinct("hq_city").alias("cities"),
            F.sum("quotes").alias("quote_count"),
            try_divide(F.sum("shares"), F.sum("volumes")).alias("avg_volume"),
        )
    )


def ticker_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct ticker counts per month and sector, per month, and overall.

    HLL sketches are built once at the finest grain, then merged for the higher rollup levels.
    """
    level = lit(["month_sector", "month", "all"])[bit_count(grouping_id())]
    merged_sketch = hll_union_agg("sketch")
    # Union the sketch with itself so the estimate is independent of input order and duplicates.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        quotes.groupBy(trunc("call_at", "month").alias("first_day"), "sector")
        .agg(
            count("*").alias("quotes"),
            # Hash first because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64("ticker_symbol"), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("month", date_format("first_day", "yyyy-MM"))
        .rollup("month", "sector")
        .agg(
            level.alias("level"),
            F.sum("quotes").alias("quote_count"),
            estimate.alias("tickers"),
        )
        .select("level", "month", "sector", "quote_count", "tickers")
    )


def volume_quantiles(quotes: DataFrame) -> DataFrame:
    """Return exact min/max and approximate quantiles of parseable volumes per year and sector."""
    estimates = percentile_approx(
        "volume", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        quotes.withColumn("volume", parse_volume(col("total_vol")))
        .groupBy(year("call_at").alias("year"), "sector")
        .agg(
            count("volume").alias("quote_count"),
            F.min("volume").alias("min_volume"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("volume").alias("max_volume"),
        )
        .filter("quote_count > 0")
    )
