"""Stock rankings by value, volume and price change.

Rankings are defined in SQL so that DataFrames and catalog views share one definition.
Each query selects from a ``quotes`` relation containing the staged quotes for one period.
"""

from typing import NamedTuple

from quotemill.functions.rounding import (
    exact_mean_sql,
    percent_change_sql,
    point_change_sql,
)
from quotemill.operators.joins import TILE_SIDE, repeat_in_order_sql
from quotemill.operators.ranking import dense_rank_sql

# A stock that is renamed or reclassified within a period is ranked once per name and industry.
STOCK = ("ticker_symbol", "stock_name", "industry")

_STOCK = ", ".join(STOCK)


class RankingScope(NamedTuple):
    """The period to rank and the number of salt buckets used to distribute tied rows.

    If set, ``cap_rows`` names a relation produced by ``count_cap_rows``. In that case ``quotes``
    has not been joined to the caps, and the ranking applies the counts to its per-ticker
    aggregates instead.
    """

    period_name: str
    shards: int
    cap_rows: str | None = None


def rank_by_value(scope: RankingScope) -> str:
    """Build SQL to rank stocks by mean index contribution (0 decimals for ``today``, else 2)."""
    mean_sql = exact_mean_sql("stock_index", 0 if scope.period_name == "today" else 2)
    return _rank_by_mean_sql(scope, "stock_value_rank", "avg_index", mean_sql)


def rank_by_volume(scope: RankingScope) -> str:
    """Build SQL to rank stocks by mean traded volume, rounded to whole shares."""
    return _rank_by_mean_sql(
        scope, "stock_volume_rank", "avg_volume", exact_mean_sql("total_volume", 0)
    )


def rank_by_change(scope: RankingScope) -> str:
    """Build SQL to rank stocks by percent change from their first to last quote in the period.

    A ticker can have several (name, industry) versions. Each version's first timestamp is paired
    with every version's last timestamp, giving one row per pair of the ticker's quotes at those
    timestamps. Duplicate quotes are collapsed into a count and exploded only after ranking and
    sorting. Tickers with many start and end quotes are split into tiles to limit skew.
    """
    ranked_sql = dense_rank_sql(
        "moves", {"price_change_rank": "pcnt_change"}, scope.shards
    )
    return f"""
        WITH moments AS (
            -- Ends carry no description, so those of all descriptions of a ticker fold together.
            SELECT ticker_symbol,
                   stack(2, true, opens, stock_name, industry, false, closes, NULL, NULL)
                       AS (is_start, call_at, stock_name, industry)
            FROM (SELECT {_STOCK}, min(call_at) opens, max(call_at) closes FROM quotes GROUP BY ALL)
        ), boundary AS (
            SELECT {_STOCK}, is_start, if(is_start, date(call_at), NULL) AS day, price,
                   count(*) AS tally
            FROM (SELECT ticker_symbol, call_at, price FROM quotes)
            JOIN moments USING (ticker_symbol, call_at)
            GROUP BY ALL
        ), sized AS (
            SELECT ticker_symbol, is_start,
                   struct(stock_name, industry, day, price, tally * cap_rows AS copies) AS quote,
                   ceil(count_if(is_start) OVER ticker / {TILE_SIDE}) AS start_parts,
                   ceil(count_if(NOT is_start) OVER ticker / {TILE_SIDE}) AS end_parts
            FROM ({_with_cap_rows_sql("boundary", scope)})
            WINDOW ticker AS (PARTITION BY ticker_symbol)
        ), placed AS (
            -- A fixed width, since small inputs would be coalesced however many pairs they make.
            SELECT /*+ REPARTITION({scope.shards}, ticker_symbol, start_part, end_part) */
                   ticker_symbol, is_start, quote,
                   if(is_start, pmod(hash(quote), start_parts), other) AS start_part,
                   if(is_start, other, pmod(hash(quote), end_parts)) AS end_part
            FROM sized
            LATERAL VIEW explode(sequence(0, if(is_start, end_parts, start_parts) - 1)) AS other
        ), tiles AS (
            SELECT ticker_symbol, collect_list(quote) FILTER (WHERE is_start) AS starts,
                   collect_list(quote) FILTER (WHERE NOT is_start) AS ends
            FROM placed GROUP BY ticker_symbol, start_part, end_part
        ), moves AS (
            SELECT ticker_symbol, s.stock_name, s.industry, s.day, s.copies * e.copies AS copies,
                   s.price AS starting_price, e.price AS ending_price,
                   {percent_change_sql("s.price", "e.price")} AS pcnt_change
            FROM tiles LATERAL VIEW inline(starts) s LATERAL VIEW inline(ends) e
        )
        SELECT *, {_calendar_columns_sql("month(day)")},
               {point_change_sql("starting_price", "ending_price")} AS point_change
        FROM ({repeat_in_order_sql(f"({ranked_sql})", "copies", ["price_change_rank", *STOCK])})
    """


def _rank_by_mean_sql(
    scope: RankingScope, rank_col: str, measure: str, mean_sql: str
) -> str:
    """Build SQL to rank stocks by a mean.

    Duplicate cap rows replicate all of a ticker's quotes equally, so they do not affect the mean.
    """
    return f"""
        WITH means AS (
            SELECT {_STOCK}, date(max(call_at)) AS day, {mean_sql} AS {measure} FROM quotes GROUP BY ALL
        ), stocks AS ({_with_cap_rows_sql("means", scope)})
        SELECT *, {_calendar_columns_sql("date_format(day, 'MMMM')")}
        FROM ({dense_rank_sql("stocks", {rank_col: measure}, scope.shards)})
        ORDER BY {rank_col}, {_STOCK}
    """


def _with_cap_rows_sql(relation: str, scope: RankingScope) -> str:
    if scope.cap_rows:
        return f"SELECT * FROM {relation} JOIN {scope.cap_rows} USING (ticker_symbol)"
    return f"SELECT *, 1 AS cap_rows FROM {relation}"


def _calendar_columns_sql(month_sql: str) -> str:
    return (
        f"day AS date, year(day) AS year, quarter(day) AS quarter, {month_sql} AS month, "
        "int((dayofyear(day) + 7 - dayofweek(day)) / 7) AS week"
    )
