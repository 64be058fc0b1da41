"""Table freshness checks."""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, inline, lit, struct

from quotemill.functions.clock import seconds_between, wall_time
from quotemill.sources.tables import Table

log = logging.getLogger(__name__)

_SECONDS_PER_UNIT = {"h": 3600, "m": 60, "s": 1}


def is_fresh(last_updated: Column, checked_at: Column, max_age: str) -> Column:
    """Check whether an update is less than ``max_age`` old, e.g. ``1d``, ``8h``, ``30m``, ``45s``.

    Days are calendar days, so under ``1d`` yesterday's update is stale. A table that was never
    updated is stale. An invalid ``max_age`` logs a warning and returns null.
    """
    age_match = re.fullmatch(r"([0-9]+)([dhms])", max_age.lower())
    if not age_match:
        log.warning(
            "age limit %r is not a whole number followed by d, h, m or s", max_age
        )
        return lit(None).cast("boolean")
    amount, unit = int(age_match[1]), age_match[2]
    if unit == "d":
        is_recent = datediff(checked_at, last_updated) < amount
    else:
        is_recent = (
            seconds_between(last_updated, checked_at) < amount * _SECONDS_PER_UNIT[unit]
        )
    return last_updated.isNotNull() & (is_recent | (last_updated > checked_at))


def get_latest_timestamp(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return one row with the maximum of ``timestamp_col`` as ``last_updated``."""
    return df.agg(F.max(timestamp_col).alias("last_updated"))


def get_files_modified_time(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with ``last_updated``, the latest file modification time at or under ``path``.

    The timestamp is in the session time zone. Only file metadata is read.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.agg(
        F.max("modificationTime").cast("timestamp_ntz").alias("last_updated")
    )


def get_table_modified_time(table: Table) -> DataFrame:
    """Return one row with ``last_updated``, the table's last successful load time (null if none)."""
    if version_file := table.version_file():
        return get_files_modified_time(table.spark, version_file)
    return table.spark.sql("SELECT CAST(NULL AS timestamp_ntz) AS last_updated")


def is_modified_within(table: Table, now: datetime, max_age: str) -> bool:
    """Check whether the table was modified less than ``max_age`` ago, ignoring row timestamps."""
    freshness_check = is_fresh(col("last_updated"), wall_time(now), max_age)
    return bool(get_table_modified_time(table).select(freshness_check).first()[0])


def build_freshness_report(
    update_times: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    max_ages: Sequence[str],
) -> DataFrame:
    """Report freshness for every combination of table, check time and maximum age.

    ``update_times`` maps table names to the result of ``get_latest_timestamp``,
    ``get_files_modified_time`` or ``get_table_modified_time``.
    """
    table_updates = [
        df.withColumn("table_name", lit(name)) for name, df in update_times.items()
    ]
    freshness_checks = [
        struct(
            lit(max_age).alias("max_age"),
            is_fresh(col("last_updated"), col("checked_at"), max_age).alias("is_fresh"),
        )
        for max_age in max_ages
    ]
    return (
        reduce(DataFrame.unionByName, table_updates)
        .withColumn("checked_at", explode(array(*map(wall_time, check_times))))
        .select("*", inline(array(*freshness_checks)))
        .select("table_name", "checked_at", "max_age", "last_updated", "is_fresh")
    )
