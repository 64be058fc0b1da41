"""Exactly-once delivery of micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.scratch import scratch_scope
from quotemill.sources.tables import Batch, Table, Warehouse

# A streaming DataFrame, or a stored table whose loads are streamed as they are committed.
Source = DataFrame | Table


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``every`` (such as ``"30 minutes"``), the query processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    @classmethod
    def of(
        cls, warehouse: Warehouse, job_name: str, every: str | None = None
    ) -> "Schedule":
        """Create a schedule that stores the job's checkpoint in the warehouse."""
        return cls(f"{warehouse.root}/stream_progress/{job_name}", every)

    def start(
        self,
        source: Source,
        handler: Callable[[DataFrame, Batch], object],
        columns: Sequence[str] = ("*",),
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ``Batch`` identifier.

        On restart, Spark replays the unfinished micro-batch with the same batch ID, and tables skip
        batches they have already committed, so no rows are lost or duplicated. Spark does not prune
        columns across ``foreachBatch``, so list the ``columns`` that ``handler`` needs.
        """
        is_table = isinstance(source, Table)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            input_df = (
                source.read_loads(batch_df).select(*columns) if is_table else batch_df
            )
            with scratch_scope():
                handler(input_df, Batch(f"stream-{query_id}", batch_id))

        stream_df = source.stream_loads() if is_table else source.select(*columns)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
