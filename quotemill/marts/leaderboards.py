"""Build the 15 leaderboards (three metrics by five periods) and publish them as views."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemill.marts.periods import PERIOD_NAMES, Period, all_periods
from quotemill.marts.rankings import (
    STOCK,
    RankingScope,
    rank_by_change,
    rank_by_value,
    rank_by_volume,
)
from quotemill.operators.scratch import materialize
from quotemill.operators.sizing import get_shuffle_partitions
from quotemill.sources.tables import Warehouse, day_pruning_predicate
from quotemill.sources.views import schema_prefix_for, replace_view
from quotemill.staging.model import STAGED_QUOTES

_CALENDAR_COLUMNS = {
    "today": ("date",),
    "this_week": ("year", "quarter", "month", "week"),
    "this_month": ("year", "quarter", "month"),
    "this_quarter": ("year", "quarter"),
    "this_year": ("year",),
}


@dataclass(frozen=True)
class Metric:
    """Definition of a leaderboard metric. Rows are ranked by the last column in ``measures``."""

    prefix: str
    schema: str
    ranking: Callable[[RankingScope], str]
    rank: str
    measures: tuple[str, ...]
    calendar: Mapping[str, tuple[str, ...]]

    def statement(self, quotes_sql: str, scope: RankingScope) -> str:
        """Build the leaderboard SQL. ``quotes_sql`` must select the quotes for the period."""
        columns = ", ".join(
            [self.rank, *self.calendar[scope.period_name], *STOCK, *self.measures]
        )
        return f"WITH quotes AS ({quotes_sql}) SELECT {columns} FROM ({self.ranking(scope)})"


VALUE = Metric(
    "val",
    "by_value",
    rank_by_value,
    "stock_value_rank",
    ("avg_index",),
    _CALENDAR_COLUMNS,
)
VOLUME = Metric(
    "vol",
    "by_volume",
    rank_by_volume,
    "stock_volume_rank",
    ("avg_volume",),
    _CALENDAR_COLUMNS,
)
CHANGE = Metric(
    "chg",
    "by_change",
    rank_by_change,
    "price_change_rank",
    ("starting_price", "ending_price", "point_change", "pcnt_change"),
    _CALENDAR_COLUMNS | {"this_year": ("year", "quarter")},
)
METRICS = (VALUE, VOLUME, CHANGE)


def leaderboard(
    staged: DataFrame, metric: Metric, period: Period, cap_rows: DataFrame | None = None
) -> DataFrame:
    """Build a lazily evaluated leaderboard from the staged quotes, sorted by rank.

    The volume and change metrics do not use market cap values. For those, passing the output of
    ``count_cap_rows`` as ``cap_rows`` lets ``staged`` hold quotes with stock details but no caps,
    which avoids joining every quote to the caps table.
    """
    frames = {"staged": staged.filter(period.contains("call_at"))}
    scope = RankingScope(period.name, get_shuffle_partitions(staged))
    if cap_rows is not None:
        frames["cap_rows"], scope = cap_rows, scope._replace(cap_rows="{cap_rows}")
    return staged.sparkSession.sql(
        metric.statement("SELECT * FROM {staged}", scope), **frames
    )


def view_name(warehouse: Warehouse, metric: Metric, period_name: str) -> str:
    """Return a leaderboard's qualified view name, such as ``PREFIX_by_value.val_today``."""
    return f"{_schema(warehouse, metric.schema)}.{metric.prefix}_{period_name}"


def publish_leaderboards(
    warehouse: Warehouse, as_of: date | None = None, iso_year: bool = True
) -> list[str]:
    """Create or replace the 15 leaderboard views over the staged table and return their names.

    ``as_of`` defaults to today. The views are not materialized: they query
    ``PREFIX_staging.staged_quotes``, so later loads are visible immediately. Each view prunes its
    scan to the days in its period.
    """
    staged_table = warehouse.table(STAGED_QUOTES)
    source = f"{_schema(warehouse, 'staging')}.{STAGED_QUOTES.name}"
    staged_table.expose(source)
    num_partitions = get_shuffle_partitions(staged_table.read([]))
    view_names = []
    for metric, period in product(METRICS, all_periods(as_of, iso_year)):
        quotes_sql = (
            f"SELECT * FROM {source} WHERE {day_pruning_predicate(period.days())}"
        )
        statement = metric.statement(
            quotes_sql, RankingScope(period.name, num_partitions)
        )
        view_names.append(view_name(warehouse, metric, period.name))
        replace_view(
            warehouse.spark, view_names[-1], statement, f"{staged_table.path}/catalog"
        )
    return view_names


def read_published_leaderboards(warehouse: Warehouse) -> DataFrame:
    """Union snapshots of all published views, with common ``mart_rank`` and ``measure`` columns."""

    @inheritable_thread_target(warehouse.spark)
    def read_view(metric: Metric, period_name: str) -> DataFrame:
        return materialize(
            warehouse.spark.table(view_name(warehouse, metric, period_name)).select(
                lit(f"{metric.prefix}_{period_name}").alias("mart"),
                col(metric.rank).alias("mart_rank"),
                *STOCK,
                col(metric.measures[-1]).alias("measure"),
            )
        )

    with ThreadPoolExecutor(len(PERIOD_NAMES)) as pool:
        futures = [
            pool.submit(read_view, *args) for args in product(METRICS, PERIOD_NAMES)
        ]
        return reduce(DataFrame.union, (future.result() for future in futures))


def _schema(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.schema_prefix or schema_prefix_for(warehouse.spark, warehouse.root)}_{name}"
