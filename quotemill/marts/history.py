"""Historical daily value and volume leaderboards."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.rounding import exact_mean
from quotemill.marts.rankings import STOCK
from quotemill.operators.ranking import dense_rank
from quotemill.operators.scratch import materialize
from quotemill.sources.tables import Table, TableSpec

RANK_HISTORY = TableSpec(
    "daily_rank_history",
    "date date, ticker_symbol string, stock_name string, industry string, avg_index double, "
    "stock_value_rank bigint, avg_volume double, stock_volume_rank bigint",
    dated_by="date",
)


def daily_ranks(staged_quotes: DataFrame) -> DataFrame:
    """Rank stocks by mean index and mean volume within each date, as the daily leaderboards do."""
    daily_means = staged_quotes.groupBy(
        col("call_at").cast("date").alias("date"), *STOCK
    ).agg(
        exact_mean("stock_index", 0).alias("avg_index"),
        exact_mean("total_volume", 0).alias("avg_volume"),
    )
    rank_metrics = {"stock_value_rank": "avg_index", "stock_volume_rank": "avg_volume"}
    return dense_rank(materialize(daily_means), rank_metrics, within=["date"])


def backfill_rank_history(
    staged_quotes: DataFrame, history_table: Table, days: Collection[date] | None = None
) -> None:
    """Rebuild the full rank history, or overwrite only the rows for ``days`` if given."""
    if days is None:
        history_table.load(daily_ranks(staged_quotes), "overwrite")
    else:
        date_filter = col("call_at").cast("date").isin(*days)
        history_table.replace_days(daily_ranks(staged_quotes.filter(date_filter)), days)
