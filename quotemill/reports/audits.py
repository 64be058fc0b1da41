"""Audits of quotes that are dropped or duplicated in staging, or missing from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    date_add,
    expr,
    floor,
    getbit,
    isnotnull,
    lit,
    when,
)

from quotemill.functions import clock
from quotemill.marts.series import cap_weights
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize
from quotemill.staging.loads import high_water_marks_by_load
from quotemill.staging.model import filter_with_known_cap


def cap_coverage(quotes: DataFrame, caps: DataFrame) -> DataFrame:
    """Report each ticker's quote, market cap and expected staged row counts and coverage status."""
    quote_counts = quotes.groupBy("ticker_symbol").agg(
        F.count("*").alias("quote_count")
    )
    return (
        quote_counts.join(cap_weights(caps), "ticker_symbol", "full")
        .fillna(0, ["quote_count", "cap_rows"])
        .selectExpr(
            "ticker_symbol",
            "quote_count",
            "cap_rows",
            "quote_count * cap_rows AS staged_rows",
            "weight AS cap_share",
            """CASE WHEN cap_rows = 0 THEN 'no_cap'
                    WHEN quote_count = 0 THEN 'no_quotes'
                    WHEN cap_rows > 1 THEN 'repeated_cap'
                    WHEN market_cap IS NULL THEN 'null_cap'
                    ELSE 'ok' END AS status""",
        )
    )


def late_quotes(quotes: DataFrame, caps: DataFrame) -> DataFrame:
    """Count, per load date, quotes the high-water mark would drop if every load were staged."""
    quote_counts = materialize(
        filter_with_known_cap(quotes, caps).groupBy("loaded_at", "call_at").count()
    )
    high_water_marks = materialize(high_water_marks_by_load(quote_counts))
    call_at = col("call_at")
    high_water_mark = col("mark")
    count = col("count")
    lag_seconds = when(
        call_at <= high_water_mark, clock.seconds_between(call_at, high_water_mark)
    )
    return (
        lookup_join(quote_counts, high_water_marks, "loaded_at", spread="call_at")
        .groupBy(col("loaded_at").cast("date").alias("load_date"))
        .agg(
            F.sum(count).alias("quote_count"),
            F.sum(when(call_at < high_water_mark, count).otherwise(0)).alias(
                "lost_older"
            ),
            F.sum(when(call_at == high_water_mark, count).otherwise(0)).alias(
                "lost_equal"
            ),
            floor(F.max(lag_seconds)).cast("bigint").alias("max_behind_seconds"),
        )
    )


def poll_gaps(quotes: DataFrame) -> DataFrame:
    """Find the scheduled polls with no price, for each ticker and weekday that has quotes.

    Observed polls are tracked in a bitmask, which keeps the aggregation state fixed in size.
    """
    schedule = range(
        clock.FIRST_POLL_MINUTE, clock.LAST_POLL_MINUTE + 1, clock.SLOT_MINUTES
    )
    slot_labels = lit([f"{minute // 60:02}:{minute % 60:02}" for minute in schedule])
    position = col("slot") - clock.FIRST_POLL_MINUTE // clock.SLOT_MINUTES
    slot_date = date_add("call_at", (col("slot") / clock.SLOTS_PER_DAY).cast("int"))
    is_scheduled = col("position").between(0, len(schedule) - 1)
    slot_mask = when(
        is_scheduled & isnotnull("price"), expr("shiftleft(1, position)")
    ).otherwise(0)
    return (
        quotes.withColumn("slot", clock.slot_of_day(col("call_at")))
        .filter(clock.is_weekday(slot_date))
        .withColumn("position", position)
        .groupBy("ticker_symbol", slot_date.alias("slot_date"))
        .agg(
            F.count("*").alias("quote_count"),
            count_if(~is_scheduled).alias("off_schedule"),
            bit_or(slot_mask).alias("seen"),
        )
        .withColumn("slots_seen", bit_count("seen"))
        .withColumn(
            "missing_slots",
            F.filter(slot_labels, lambda _, index: getbit("seen", index) == 0),
        )
        .drop("seen")
    )
