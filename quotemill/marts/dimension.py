"""The stock dimension (SCD Type 2): each ticker's attribute versions and validity intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quotemill.ingest.constituents import MEMBER_DETAILS
from quotemill.operators.scratch import materialize

_TICKER_DAY = ["ticker_symbol", "day"]


def detail_history(quotes: DataFrame) -> DataFrame:
    """Return one row per ticker and version of its name, sector, industry and headquarters.

    Quotes are deduplicated by ticker and call time, keeping the last loaded. A version is valid
    over ``[valid_from, valid_to)``, and ``valid_to`` is null for the current one. Reverting to
    earlier values creates a new version. To avoid sorting a ticker's full history in one task,
    changes are detected within each day, and days are linked through one summary row each.
    """
    runs = materialize(_intraday_detail_versions(quotes))
    day_window = Window.partitionBy("ticker_symbol").orderBy("day")
    continues_previous_day = col("opening").eqNullSafe(lag("closing").over(day_window))
    version_offsets = (
        runs.groupBy(_TICKER_DAY)
        .agg(
            count("*").alias("runs"),
            min_by("details", "run_no").alias("opening"),
            max_by("details", "run_no").alias("closing"),
        )
        .withColumn("begun", col("runs") - continues_previous_day.cast("int"))
        .select(
            *_TICKER_DAY,
            (F.sum("begun").over(day_window) - col("runs")).alias("before")
        )
    )
    # Emit each run twice: once for its own version and once to set the previous one's valid_to.
    is_own_version = col("back") == 0
    return (
        runs.join(version_offsets, _TICKER_DAY)
        .withColumn("back", explode(lit([0, 1])))
        .groupBy("ticker_symbol", expr("before + run_no - back AS version_no"))
        .agg(
            F.max(when(is_own_version, col("details"))).alias("details"),
            F.min(when(is_own_version, col("first_call"))).alias("valid_from"),
            F.min(when(~is_own_version, col("first_call"))).alias("valid_to"),
            F.sum(when(is_own_version, col("calls"))).alias("call_count"),
        )
        .filter("version_no > 0")
        .select(
            "ticker_symbol",
            "version_no",
            "details.*",
            "valid_from",
            "valid_to",
            "call_count",
        )
    )


def _intraday_detail_versions(quotes: DataFrame) -> DataFrame:
    """Group quotes into runs of unchanged attributes per ticker and day, numbered from 1."""
    intraday_window = Window.partitionBy(_TICKER_DAY).orderBy("call_at")
    latest = F.max(struct("loaded_at", struct(*MEMBER_DETAILS).alias("details")))
    return (
        quotes.groupBy("ticker_symbol", "call_at")
        .agg(latest["details"].alias("details"))
        .withColumn("day", col("call_at").cast("date"))
        .withColumn(
            "changes", ~col("details").eqNullSafe(lag("details").over(intraday_window))
        )
        .withColumn("run_no", count_if("changes").over(intraday_window))
        .groupBy(*_TICKER_DAY, "run_no", "details")
        .agg(F.min("call_at").alias("first_call"), count("*").alias("calls"))
    )
