"""Graphs derived from business records: email headers and head-to-head tenders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    substring_index,
    when,
)

from quotemill.functions.fields import extract_email_address

RECIPIENT_COLUMNS = ("to_list", "cc_list", "resent_to", "resent_cc")
_FIRM_COLUMNS = ("first_firm", "second_firm")


def build_email_edges(emails: DataFrame) -> DataFrame:
    """Build a multigraph with one edge from the sender to each recipient, keeping duplicates."""
    recipients = flatten(array_compact(array(*RECIPIENT_COLUMNS)))
    return (
        emails.withColumn("src", extract_email_address(col("sender")))
        .filter("src IS NOT NULL")
        .withColumn("entry", explode(recipients))
        .select(
            "message_id",
            "src",
            extract_email_address(col("entry")).alias("dst"),
            "subject",
        )
        .filter("dst IS NOT NULL")
    )


def count_tenders_by_firm_pair(tenders: DataFrame) -> DataFrame:
    """Count tenders, tenders in either order and distinct categories per ordered firm pair."""
    unordered_pair_window = Window.partitionBy(
        least(*_FIRM_COLUMNS), greatest(*_FIRM_COLUMNS)
    )
    return (
        _drop_null_firms(tenders)
        .groupBy(*_FIRM_COLUMNS)
        .agg(
            count("*").alias("meetings"), count_distinct("category").alias("categories")
        )
        .select(
            *_FIRM_COLUMNS,
            "meetings",
            F.sum("meetings").over(unordered_pair_window).alias("meetings_either_way"),
            "categories",
        )
    )


def filter_tenders_by_category(tenders: DataFrame, category: str) -> DataFrame:
    """Return the tenders in ``category``, each with the distinct category count of all tenders."""
    edges = _drop_null_firms(tenders)
    category_count = edges.agg(count_distinct("category")).scalar()
    return edges.filter(col("category") == category).select(
        "tender_id",
        *_FIRM_COLUMNS,
        "held_on",
        "outcome",
        category_count.alias("all_categories"),
    )


def tender_scores(tenders: DataFrame) -> DataFrame:
    """Compute each firm's bid count and score: one point per win and half a point per draw."""
    first_firm_result = substring_index("outcome", "-", 1)
    first_firm_points = (
        when(first_firm_result == "1", 1.0)
        .when(first_firm_result == "1/2", 0.5)
        .otherwise(0.0)
    )
    return (
        _drop_null_firms(tenders)
        .filter("outcome IS NOT NULL")
        .withColumn("won", first_firm_points)
        .selectExpr(
            "stack(2, first_firm, won, second_firm, 1 - won) AS (firm_id, points)"
        )
        .groupBy("firm_id")
        .agg(count("*").alias("bids"), F.sum("points").alias("score"))
    )


def _drop_null_firms(tenders: DataFrame) -> DataFrame:
    return tenders.filter("first_firm IS NOT NULL AND second_firm IS NOT NULL")
