"""Shared helpers and default dates for the predefined queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.ingest.caps import MARKET_CAPS
from quotemill.ingest.quotes import RAW_QUOTES
from quotemill.marts.periods import Period, in_any_period
from quotemill.operators.scratch import create_scratch_folder
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import TableSpec, Warehouse
from quotemill.staging.model import count_cap_rows, add_derived_columns, stage_quotes

AS_OF = date(2025, 12, 18)
LAST_POLL_DAY = date(2026, 1, 7)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return Inputs(spark, data_dir).read(name)


def read_quotes_and_caps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw quotes and the market cap snapshot."""
    return read(spark, data_dir, RAW_QUOTES.name), read(
        spark, data_dir, MARKET_CAPS.name
    )


def staged_view(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = ()
) -> DataFrame:
    """Compute the staged quotes on the fly, optionally filtered to ``periods``."""
    quotes, caps = read_quotes_and_caps(spark, data_dir)
    return stage_quotes(
        quotes.filter(in_any_period(periods, "call_at")) if periods else quotes, caps
    )


def unjoined_view(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the quotes with derived columns and the market cap row counts.

    Intended for jobs that do not need the market cap values.
    """
    quotes, caps = read_quotes_and_caps(spark, data_dir)
    return add_derived_columns(quotes), count_cap_rows(caps)


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Warehouse:
    """Create a scratch warehouse, initialising ``seed_tables`` from the inputs of the same name."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
    for spec in seed_tables:
        warehouse.table(spec).adopt(Inputs(spark, data_dir).path(spec.name))
    return warehouse
