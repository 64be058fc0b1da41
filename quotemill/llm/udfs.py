"""Helpers for running Python UDFs on text columns with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm.columns import null_to_empty

Value = TypeVar("Value")
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_ROWS_PER_SLICE = 256


def slice_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Split Arrow batches into slices small enough to convert to Python objects."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def apply_text_udf(
    func: Callable[..., Any],
    return_type: pa.DataType,
    text_col: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Call ``func`` per row with the text as UTF-8 bytes (empty if null) and ``extra_cols``."""

    @arrow_udf(from_arrow_type(return_type))
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            arguments = (column.to_pylist() for column in batch.flatten())
            yield pa.array(list(map(func, *arguments)), return_type)

    return text_udf(struct(null_to_empty(text_col).cast("binary"), *extra_cols))


def broadcast(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a bounded-size model once per executor and return a getter for tasks to call.

    Cloudpickle serializes the model's class too; a plain broadcast would need it to be installed.
    """
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> Value:
        if not cache:
            cache.append(cloudpickle.loads(broadcast_var.value))
        return cache[0]

    return get_value
