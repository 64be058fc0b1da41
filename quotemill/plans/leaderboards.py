"""Leaderboards by index value, traded volume and price change."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.marts import highlights
from quotemill.marts.history import RANK_HISTORY, backfill_rank_history
from quotemill.marts.leaderboards import CHANGE, VALUE, VOLUME, Metric, leaderboard
from quotemill.marts.periods import all_periods, period
from quotemill.plans.context import (
    AS_OF,
    create_warehouse,
    read_quotes_and_caps,
    staged_view,
    unjoined_view,
)


def val_today(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by mean index contribution over the day."""
    return _build_leaderboard(spark, data_dir, VALUE, "today", as_of)


def val_this_week(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by mean index contribution over the ISO week."""
    return _build_leaderboard(spark, data_dir, VALUE, "this_week", as_of)


def val_this_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stocks by mean index contribution over the month."""
    return _build_leaderboard(spark, data_dir, VALUE, "this_month", as_of)


def val_this_quarter(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stocks by mean index contribution over the quarter."""
    return _build_leaderboard(spark, data_dir, VALUE, "this_quarter", as_of)


def val_this_year(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by mean index contribution over the year."""
    return _build_leaderboard(spark, data_dir, VALUE, "this_year", as_of)


def vol_today(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by mean traded volume over the day."""
    return _build_leaderboard(spark, data_dir, VOLUME, "today", as_of)


def vol_this_week(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by mean traded volume over the ISO week."""
    return _build_leaderboard(spark, data_dir, VOLUME, "this_week", as_of)


def vol_this_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stocks by mean traded volume over the month."""
    return _build_leaderboard(spark, data_dir, VOLUME, "this_month", as_of)


def vol_this_quarter(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stocks by mean traded volume over the quarter."""
    return _build_leaderboard(spark, data_dir, VOLUME, "this_quarter", as_of)


def vol_this_year(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by mean traded volume over the year."""
    return _build_leaderboard(spark, data_dir, VOLUME, "this_year", as_of)


def chg_today(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by percent price change over the day."""
    return _build_leaderboard(spark, data_dir, CHANGE, "today", as_of)


def chg_this_week(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by percent price change over the ISO week."""
    return _build_leaderboard(spark, data_dir, CHANGE, "this_week", as_of)


def chg_this_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stocks by percent price change over the month."""
    return _build_leaderboard(spark, data_dir, CHANGE, "this_month", as_of)


def chg_this_quarter(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stocks by percent price change over the quarter."""
    return _build_leaderboard(spark, data_dir, CHANGE, "this_quarter", as_of)


def chg_this_year(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank stocks by percent price change over the year."""
    return _build_leaderboard(spark, data_dir, CHANGE, "this_year", as_of)


def most_valuable_stocks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return stocks in the top 25 ranks by index contribution for each of the five periods."""
    periods = all_periods(as_of)
    return highlights.most_valuable_stocks(
        staged_view(spark, data_dir, periods), periods
    )


def most_traded_stocks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return stocks in the top 25 ranks by traded volume for each of the five periods."""
    quotes, cap_counts = unjoined_view(spark, data_dir)
    return highlights.most_traded_stocks(
        quotes, all_periods(as_of), cap_rows=cap_counts
    )


def most_valuable_sectors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sectors in the top 25 ranks by index contribution for each of the five periods."""
    periods = all_periods(as_of)
    return highlights.most_valuable_sectors(
        staged_view(spark, data_dir, periods), periods
    )


def most_traded_sectors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all sectors by traded volume for each of the five periods."""
    quotes, cap_counts = unjoined_view(spark, data_dir)
    return highlights.most_traded_sectors(quotes, all_periods(as_of), cap_counts)


def busiest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekdays, weeks, months and years by traded volume."""
    return highlights.busiest_periods(*unjoined_view(spark, data_dir))


def trailing_movers(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2025, 12, 18, 16, 30)
) -> DataFrame:
    """Return the top gainers and losers over the trailing day, week, month, quarter and year."""
    return highlights.trailing_movers(*read_quotes_and_caps(spark, data_dir), until)


def daily_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily value and volume ranks for every date and return the history table."""
    history_table = create_warehouse(spark, data_dir).table(RANK_HISTORY)
    backfill_rank_history(staged_view(spark, data_dir), history_table)
    return history_table.read()


def _build_leaderboard(
    spark: SparkSession, data_dir: str, metric: Metric, period_name: str, as_of: date
) -> DataFrame:
    report_period = period(period_name, as_of)
    if metric is VALUE:
        return leaderboard(
            staged_view(spark, data_dir, [report_period]), metric, report_period
        )
    quotes, cap_counts = unjoined_view(spark, data_dir)
    return leaderboard(quotes, metric, report_period, cap_counts)
