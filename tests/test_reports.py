"""Tests for quote validation and quarantine, price trends and volume forecasting."""

import logging
import math
from datetime import date

import pytest

from quotemill.plans import analysis
from quotemill.plans.catalog import load_reference_sql
from quotemill.plans.context import AS_OF
from quotemill.reports import quality, trends, volumes
from quotemill.sources.schemas import SchemaMismatchError
from tests.builders import quote
from tests.support import (
    assert_rows_equal,
    at,
    create_dataframe,
    rows_shuffled,
    sql,
    written_frames,
)

HOLDOUT_WITH_BASELINE_SQL = f"""
    WITH quotes AS (
        SELECT *, CASE WHEN volume > 0 THEN ln(volume) END AS actual
        FROM ({load_reference_sql("parsed_quotes")})
    ), training AS (
        SELECT *, avg(actual) OVER (PARTITION BY ticker_symbol) AS mean
        FROM quotes WHERE call_at < '{AS_OF}' AND actual IS NOT NULL
    ), hours AS (
        SELECT hour(call_at) AS clock_hour, avg(actual - mean) AS effect FROM training GROUP BY ALL
    )
    SELECT ticker_symbol, call_at, actual,
           coalesce(mean, (SELECT avg(actual) FROM training)) + coalesce(effect, 0)
    FROM quotes
    LEFT JOIN (SELECT DISTINCT ticker_symbol, mean FROM training) USING (ticker_symbol)
    LEFT JOIN hours ON clock_hour = hour(call_at)
    WHERE call_at >= '{AS_OF}'
"""


def test_validation_quarantines_invalid_rows_with_reasons(spark, warehouse):
    # The malformed fields are synthetic test data.
    quotes = [
        *[quote("A", "2025-12-18 10:00")] * 3,
        quote("A", "2025-12-18 10:00", 0.0, loaded_at=at("2025-12-19")),
        quote("B", "2025-12-20 10:00", total_vol="xK", hq_location="Oslo"),
        quote("C", "2025-12-18 09:30"),
    ]
    quarantine = warehouse.table(quality.QUARANTINE)
    quality.validate_quotes(create_dataframe(spark, "raw_quotes", quotes), quarantine)
    assert_rows_equal(
        quarantine.read().select("ticker_symbol", "reasons", "copies"),
        [
            ("A", ["repeated"], 2),
            ("A", ["no_price", "repeated"], 1),
            ("B", ["malformed_volume", "bad_location", "after_hours"], 1),
        ],
    )


def test_validation_shuffles_only_keys_for_unique_quotes(spark, warehouse, as_if_large):
    # The zero prices are synthetic test data.
    quotes = [
        quote(f"T{n}", "2025-12-18 10:00", float(n % 2)) for n in (*range(1000), 0, 1)
    ]
    quarantine = warehouse.table(quality.QUARANTINE)
    with written_frames() as written_dfs:
        report_df = quality.validate_quotes(
            create_dataframe(spark, "raw_quotes", quotes), quarantine
        )
    assert_rows_equal(
        report_df.select("quote_count", "no_price", "repeated"), [(1002, 501, 2)]
    )
    assert sum(map(rows_shuffled, written_dfs)) < 1.1 * len(quotes)


def test_validation_rejects_schema_mismatch(spark, warehouse):
    quotes_df = create_dataframe(spark, "raw_quotes", [])
    wrong_type_df = quotes_df.withColumn("price", quotes_df.price.cast("string"))
    with pytest.raises(SchemaMismatchError, match="price"):
        quality.validate_quotes(wrong_type_df, warehouse.table(quality.QUARANTINE))


def test_price_trends_fit_constant_growth_rate_at_any_price_level(spark):
    quotes = [
        quote(ticker, f"2025-01-{day:02}", base_price * 1.1**day)
        for ticker, base_price in (("A", 1.0), ("B", 500.0))
        for day in (1, 2, 2, 9)
    ]
    quotes += [
        quote("A", "2025-02-01", 0.0),
        *(quote("C", "2025-01-01", p) for p in (1.0, 2.0)),
    ]
    trends_df = trends.price_trends(
        create_dataframe(spark, "raw_quotes", quotes), at("2025-12-18")
    )
    assert_rows_equal(trends_df, [("A", 3, 1.1, 1.1**9), ("B", 3, 1.1, 500 * 1.1**9)])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_rmse_is_at_most_five_percent_above_baseline(
    spark, data_root, caplog, scale
):
    input_dir = data_root / scale
    with caplog.at_level(logging.INFO, "quotemill"):
        rows = analysis.volume_forecast(spark, str(input_dir)).collect()
    predicted = {
        (ticker, call_at): math.log(volume) for ticker, call_at, volume in rows
    }
    holdout_rows = sql(input_dir, HOLDOUT_WITH_BASELINE_SQL)
    assert len(rows) == len(predicted) and predicted.keys() == {
        row[:2] for row in holdout_rows
    }

    labeled_rows = [row for row in holdout_rows if row[2] is not None]
    actual = [row[2] for row in labeled_rows]
    sqrt_n = math.sqrt(len(labeled_rows))
    model_rmse = (
        math.dist(actual, [predicted[row[:2]] for row in labeled_rows]) / sqrt_n
    )
    baseline_rmse = math.dist(actual, [row[3] for row in labeled_rows]) / sqrt_n
    assert model_rmse <= 1.05 * baseline_rmse
    assert caplog.records[-1].args == pytest.approx(
        {
            "quote_count": len(labeled_rows),
            "model_error": model_rmse,
            "baseline_error": baseline_rmse,
        }
    )


def test_unusual_volumes_flags_large_deviations_from_forecast(spark, data_root):
    input_dir = data_root / "sf0.01"
    predicted = {
        row[:2]: row[2]
        for row in analysis.volume_forecast(spark, str(input_dir)).collect()
    }
    expected = {
        (ticker, call_at)
        for ticker, call_at, actual, _ in sql(input_dir, HOLDOUT_WITH_BASELINE_SQL)
        if actual is not None
        and abs(actual - math.log(predicted[ticker, call_at])) >= math.log(2)
    }
    outliers_df = analysis.unusual_volumes(spark, str(input_dir)).filter("ratio > 0")
    assert (
        set(outliers_df.select("ticker_symbol", "call_at").collect())
        == expected
        != set()
    )


def test_holdout_volumes_do_not_leak_into_training(spark):
    train_rows = [
        quote("A", "2025-01-02 10:00", total_vol=text)
        for text in ("1K", "4K", "0K", None)
    ]
    holdout_rows = [
        quote("A", "2025-02-03 10:00", total_vol="9M"),
        quote("A", "2025-02-03 03:00", total_vol="2.5K"),
        quote("NEW", "2025-02-03 10:00", total_vol="0.5K"),
    ]
    quotes_df = create_dataframe(spark, "raw_quotes", train_rows + holdout_rows)
    cutoff_date = date(2025, 2, 1)
    forecast_df = volumes.forecast_volumes(quotes_df, cutoff_date)
    assert_rows_equal(forecast_df.select("predicted_volume"), [(2000.0,)] * 3)
    outliers_df = volumes.unusual_volumes(quotes_df, cutoff_date).select(
        "ticker_symbol", "ratio"
    )
    assert_rows_equal(outliers_df, [("A", 4500.0), ("NEW", 0.25)])
    assert volumes.forecast_volumes(quotes_df, date(2020, 1, 1)).isEmpty()
