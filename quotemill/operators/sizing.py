"""Query plan size estimates and helpers for broadcast and partitioning decisions."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
# Rows take about 20 times as much space during a sort as they do in Parquet.
_SORT_SPLIT_BYTES = 16 << 20
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate. Joins multiply the sizes of their inputs."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size is at most ``multiplier`` times the broadcast threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(rows) <= multiplier * _parse_bytes(threshold)


@contextmanager
def sortable_splits(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap the file split size so each task can sort its input without spilling."""
    conf = rows.sparkSession.conf
    key = "spark.sql.files.maxPartitionBytes"
    original_value = conf.get(key)
    if exceeds_limit := _parse_bytes(original_value) > _SORT_SPLIT_BYTES:
        conf.set(key, _SORT_SPLIT_BYTES)
    try:
        yield
    finally:
        if exceeds_limit:
            conf.set(key, original_value)


def repartition_small_input(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition an input whose files are too small to produce a split for every core.

    Use before expensive per-row work. Larger inputs are returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartitionByRange(num_partitions, partition_col)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)
