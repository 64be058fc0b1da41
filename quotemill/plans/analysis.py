"""Audits, time series, profiles and models of the quote history."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from quotemill.marts import attribution, dimension, profiles, series
from quotemill.plans.context import (
    AS_OF,
    create_warehouse,
    read_quotes_and_caps,
    read,
    unjoined_view,
)
from quotemill.reports import audits, quality, trends, volumes
from quotemill.sources.inputs import Inputs


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw quotes and count validation failures by type and load day."""
    quarantine = create_warehouse(spark, data_dir).table(quality.QUARANTINE)
    return quality.validate_quotes(
        Inputs(spark, data_dir).read_checked("raw_quotes"), quarantine
    )


def cap_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickers that staging drops or duplicates, and market caps with no matching quotes."""
    return audits.cap_coverage(*read_quotes_and_caps(spark, data_dir))


def late_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving quotes that the high-water mark would skip on each load day."""
    return audits.late_quotes(*read_quotes_and_caps(spark, data_dir))


def poll_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed scheduled polls per ticker for each weekday on which it was quoted."""
    return audits.poll_gaps(read(spark, data_dir, "raw_quotes"))


def index_level_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap-weighted index level for each half-hour slot."""
    return series.index_levels(*read_quotes_and_caps(spark, data_dir))


def index_move_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily positive and negative contributions in index points."""
    return attribution.index_moves(*read_quotes_and_caps(spark, data_dir))


def stock_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility, market beta and maximum drawdown."""
    return attribution.risk_profiles(*read_quotes_and_caps(spark, data_dir))


def stock_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped history of each ticker's name, sector, industry and headquarters."""
    return dimension.detail_history(read(spark, data_dir, "raw_quotes"))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low, close and volume (OHLCV) per ticker."""
    return series.daily_bars(read(spark, data_dir, "raw_quotes"))


def hq_geography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listed companies and trading activity by headquarters country and state."""
    return profiles.geography_summary(*unjoined_view(spark, data_dir))


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker counts per month and sector, per month, and overall."""
    return profiles.ticker_coverage(read(spark, data_dir, "raw_quotes"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of traded volume per year and sector."""
    return profiles.volume_quantiles(read(spark, data_dir, "raw_quotes"))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each stock's daily growth rate over its full history."""
    return trends.price_trends(
        read(spark, data_dir, "raw_quotes"), datetime.combine(AS_OF, time())
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = AS_OF
) -> DataFrame:
    """Predict the volume of each quote on or after ``first_day``, training on earlier quotes."""
    return volumes.forecast_volumes(read(spark, data_dir, "raw_quotes"), first_day)


def unusual_volumes(
    spark: SparkSession, data_dir: str, first_day: date = AS_OF
) -> DataFrame:
    """Find quotes from ``first_day`` on with at least twice or at most half the forecast volume."""
    return volumes.unusual_volumes(read(spark, data_dir, "raw_quotes"), first_day)
