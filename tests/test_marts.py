"""Test reporting periods, leaderboards, time series and approximate aggregates."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from quotemill.marts import profiles, series
from quotemill.marts.history import RANK_HISTORY, backfill_rank_history
from quotemill.marts.leaderboards import CHANGE, METRICS, VALUE, leaderboard
from quotemill.marts.periods import period
from quotemill.plans import analysis
from quotemill.plans.catalog import load_reference_sql
from quotemill.plans.context import AS_OF, read, staged_view
from quotemill.staging.model import stage_quotes
from tests.builders import cap, quote
from tests.support import assert_rows_equal, create_dataframe, sql


def create_staged_quotes(spark, *quotes):
    caps_df = create_dataframe(spark, "market_caps", [cap("A", 1.0), cap("B", 1.0)])
    return stage_quotes(create_dataframe(spark, "raw_quotes", quotes), caps_df)


@pytest.mark.parametrize(
    ("name", "iso_year", "key"),
    [
        ("today", True, lambda day: day),
        ("this_week", True, lambda day: day.isocalendar()[:2]),
        ("this_month", True, lambda day: (day.isocalendar().year, day.month)),
        (
            "this_quarter",
            True,
            lambda day: (day.isocalendar().year, (day.month - 1) // 3),
        ),
        ("this_month", False, lambda day: (day.year, day.month)),
        ("this_quarter", False, lambda day: (day.year, (day.month - 1) // 3)),
        ("this_year", True, lambda day: day.year),
    ],
)
def test_period_contains_all_days_with_same_key(name, iso_year, key):
    days = [date(2014, 1, 1) + timedelta(n) for n in range(5500)]
    days_by_key = defaultdict(list)
    for day in days:
        days_by_key[key(day)].append(day)
    for day in days[400:-400]:
        assert period(name, day, iso_year).days() == days_by_key[key(day)]


def test_unknown_period_raises():
    with pytest.raises(ValueError, match="period"):
        period("this_decade")


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.prefix)
def test_leaderboards_are_sorted_by_rank(spark, data_root, as_if_large, metric):
    staged = staged_view(spark, str(data_root / "sf0.001"))
    ranks = [
        row[0]
        for row in leaderboard(staged, metric, period("this_year", AS_OF)).collect()
    ]
    assert ranks == sorted(ranks) and set(ranks) == set(range(1, ranks[-1] + 1))


def test_stock_with_null_prices_ranks_last(spark):
    staged = create_staged_quotes(
        spark, quote("A", "2025-12-18", None), quote("B", "2025-12-18", 5.0)
    )
    leaderboard_df = leaderboard(staged, VALUE, period("today", AS_OF))
    assert_rows_equal(
        leaderboard_df.select("stock_value_rank", "avg_index"), [(1, 3.0), (2, None)]
    )


def test_renamed_stock_pairs_every_start_price_with_every_end_price(spark):
    staged = create_staged_quotes(
        spark,
        *[quote("A", "2025-12-18 10:00", 100.0)] * 2,
        quote("A", "2025-12-18 11:00", 110.0),
        quote("A", "2025-12-18 12:00", 200.0, stock_name=None),
    )
    leaderboard_df = leaderboard(staged, CHANGE, period("today", AS_OF))
    assert_rows_equal(
        leaderboard_df.select("price_change_rank", "stock_name", "pcnt_change"),
        [(1, "A Ltd", 100.0), (2, "A Ltd", 10.0)] * 2
        + [(3, None, 0.0), (4, None, -45.0)],
    )


def test_ticker_with_many_boundary_prices_emits_each_pair_once(spark):
    prices = [float(price) for price in range(1, 301)]
    quotes = [
        quote("A", f"2025-12-18 {hour}:00", price)
        for hour in (10, 11)
        for price in prices
    ]
    leaderboard_df = leaderboard(
        create_staged_quotes(spark, *quotes), CHANGE, period("today", AS_OF)
    )
    pair_counts_df = leaderboard_df.selectExpr(
        "count(*)", "count(DISTINCT starting_price, ending_price)"
    )
    assert tuple(pair_counts_df.first()) == (90_000, 90_000)


def test_backfill_overwrites_only_requested_dates(spark, warehouse):
    history_table = warehouse.table(RANK_HISTORY)
    days = ["2025-12-16", "2025-12-17", "2025-12-18"]
    backfill_rank_history(
        create_staged_quotes(spark, *(quote("A", day) for day in days)), history_table
    )
    revised = create_staged_quotes(spark, quote("B", days[0]), quote("B", days[2]))
    backfill_rank_history(
        revised, history_table, [date.fromisoformat(day) for day in days[1:]]
    )
    result_df = history_table.read().selectExpr("string(date)", "ticker_symbol")
    assert_rows_equal(result_df, [(days[0], "A"), (days[2], "B")])


@pytest.mark.parametrize("absurd", [1e15, 1e20, 1e300])
def test_outlier_price_does_not_affect_later_index_levels(spark, absurd):
    prices = [("B", 10, 0.2), ("A", 10, 10.1), ("A", 11, absurd), ("A", 12, 10.3)]
    quotes = [
        quote(ticker, f"2025-12-18 {hour}:00", price) for ticker, hour, price in prices
    ]
    caps_df = create_dataframe(spark, "market_caps", [cap("A", 1.0), cap("B", 1.0)])
    levels_df = series.index_levels(
        create_dataframe(spark, "raw_quotes", quotes), caps_df
    ).drop("aprx_datetime")
    assert_rows_equal(levels_df, [(5.15, 2, 2), (absurd / 2, 2, 1), (5.25, 2, 1)])


def test_ticker_counts_are_within_five_percent(spark, data_root):
    input_dir = data_root / "sf0.1"
    exact_counts = sql(
        input_dir,
        """SELECT ['month_sector', 'month', 'all'][grouping(month) + grouping(sector) + 1], month,
                  sector, count(*), count(DISTINCT ticker_symbol)
           FROM (SELECT *, strftime(call_at, '%Y-%m') AS month FROM raw_quotes)
           GROUP BY ROLLUP (month, sector)""",
    )
    rows = analysis.approx_ticker_coverage(spark, str(input_dir)).collect()
    estimates = {row[:-1]: row.tickers for row in rows}
    assert len(rows) == len(exact_counts)
    for *group, count in exact_counts:
        assert abs(estimates[tuple(group)] - count) <= max(2, 0.05 * count)


def test_ticker_counts_are_unaffected_by_duplicates_and_row_order(spark, data_root):
    quotes_df = read(spark, str(data_root / "sf0.1"), "raw_quotes")
    duplicated_df = (
        quotes_df.union(quotes_df)
        .repartition(5, "price")
        .sortWithinPartitions("total_vol")
    )
    baseline_df = profiles.ticker_coverage(quotes_df)
    expected_df = baseline_df.withColumn("quote_count", baseline_df.quote_count * 2)
    assert_rows_equal(profiles.ticker_coverage(duplicated_df), expected_df)


def test_ticker_counts_distinguish_case_whitespace_and_empty_symbols(spark):
    quotes = [
        quote(ticker, "2025-03-01", sector=None) for ticker in ["", "A", "A", "a", "A "]
    ]
    assert_rows_equal(
        profiles.ticker_coverage(create_dataframe(spark, "raw_quotes", quotes)),
        [
            ("month_sector", "2025-03", None, 5, 4),
            ("month", "2025-03", None, 5, 4),
            ("all", None, None, 5, 4),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_volume_quantile_rank_error_is_within_one_percent(spark, data_root, scale):
    input_dir = data_root / scale
    groups = sql(
        input_dir,
        f"""SELECT year(call_at), sector, list(volume::VARCHAR::DOUBLE ORDER BY volume)
            FROM ({load_reference_sql("parsed_quotes")}) WHERE volume IS NOT NULL GROUP BY ALL""",
    )
    rows = analysis.approx_volume_quantiles(spark, str(input_dir)).collect()
    rows_by_group = {(row.year, row.sector): row for row in rows}
    assert len(rows) == len(groups)
    for year, sector, volumes in groups:
        row, count = rows_by_group[year, sector], len(volumes)
        assert (row.quote_count, row.min_volume, row.max_volume) == (
            count,
            volumes[0],
            volumes[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_index = max(math.floor((quantile - 0.01) * count) - 1, 0)
            assert value in volumes[lower_index : math.ceil((quantile + 0.01) * count)]
