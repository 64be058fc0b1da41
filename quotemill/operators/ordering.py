"""Window calculations over a global ordering, without moving all rows to a single partition.

Rows are range-partitioned. Each partition is processed independently, then adjusted using an
aggregate of the preceding partitions, held in a table with one row per shuffle partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from quotemill.operators.scratch import materialize


def add_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must uniquely identify each row."""
    partitioned = _range_partition(df, order_by)
    cumulative_count = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_slice", (cumulative_count - col("_last")).alias("_shift"))
    )
    return partitioned.join(broadcast(offsets), "_slice").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def add_preceding_max(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows, or null for the first row.

    ``order_by`` must uniquely identify each row.
    """
    partitioned = _range_partition(df, order_by)
    preceding_partitions = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = preceding_partitions.partitionBy("_slice").orderBy("_serial")
    preceding_maxima = (
        partitioned.groupBy("_slice")
        .agg(F.max(value).alias("_greatest"))
        .select(
            "_slice", F.max("_greatest").over(preceding_partitions).alias("_carried")
        )
    )
    return partitioned.join(broadcast(preceding_maxima), "_slice").select(
        *df.columns,
        greatest(F.max(value).over(preceding_rows), "_carried").alias(output_col)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize ``df``.

    Materializing keeps the sampled partition boundaries stable across later reads and retries.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
