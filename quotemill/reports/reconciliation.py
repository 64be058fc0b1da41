"""Reconciliation of raw quotes against downstream tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from quotemill.functions.clock import round_to_half_hour
from quotemill.ingest.quotes import RAW_QUOTES
from quotemill.reports.quality import QUARANTINE
from quotemill.sources.tables import Warehouse
from quotemill.staging.model import STAGED_QUOTES
from quotemill.streaming.bars import HALF_HOUR_BARS


def reconcile_slots(warehouse: Warehouse) -> DataFrame:
    """Reconcile the raw, staging, bar and quarantine tables per ticker and half-hour slot.

    Reports raw and staged row counts, maximum index value, open and close prices, and error count.
    A single aggregation over the union of the four tables avoids three joins.
    """
    slot = round_to_half_hour(col("call_at")).alias("aprx_datetime")
    columns_by_table = {
        RAW_QUOTES: (slot, lit(True).alias("is_raw")),
        STAGED_QUOTES: ("aprx_datetime", lit(True).alias("is_staged"), "stock_index"),
        HALF_HOUR_BARS: ("aprx_datetime", "open_price", "close_price"),
        QUARANTINE: (slot, expr("size(reasons) * copies AS faults")),
    }
    projections = (
        warehouse.table(spec).read().select("ticker_symbol", *columns_by_table[spec])
        for spec in columns_by_table
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), projections)
        .groupBy("ticker_symbol", "aprx_datetime")
        .agg(
            count("is_raw").alias("raw_rows"),
            count("is_staged").alias("staged_rows"),
            F.max("stock_index").alias("max_index"),
            F.max("open_price").alias("open_price"),
            F.max("close_price").alias("close_price"),
            zeroifnull(F.sum("faults")).alias("faults"),
        )
    )
