"""Pregel-style message passing shared by the iterative graph algorithms.

A state table has one row per node (``id``) with an ``active`` flag. In each step, active rows are
sent as messages along directed edges, and each node's messages are aggregated into its next state.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from quotemill.operators.joins import salt_buckets_per_key
from quotemill.operators.scratch import snapshot
from quotemill.operators.sizing import (
    estimate_size_bytes,
    can_broadcast,
    get_shuffle_partitions,
)

# A state snapshot costs as much as several steps, so lineage is truncated only at these intervals.
# The shorter one applies when running to convergence, where any step may be the last one needed.
STEPS_PER_SNAPSHOT = 10
STEPS_PER_CHECK = 6
# Approximate stored size of one million edges.
_ARC_BYTES_PER_TASK = 4 << 20


class Router:
    """Context manager that prepares directed edges once for repeated message-passing joins.

    Small edge tables are broadcast. Larger ones are partitioned and sorted by sender, then cached,
    so each step shuffles only the state. A hub's edges are salted into shards, and its state row is
    replicated to each. ``edges`` should come from materialized data, so that lost cache blocks can
    be recomputed.
    """

    def __init__(self, edges: DataFrame):
        self._carried = [name for name in edges.columns if name not in ("src", "dst")]
        if can_broadcast(edges):
            self._arcs = edges
            self._strategy = "broadcast"
            self._keys = ["src"]
            self._addresses = expr(
                "explode(if(active, array(NULL, id), array(NULL))) AS src"
            )
            self._stays = "src IS NULL"
        else:
            edges = edges.withColumnRenamed("src", "id")
            shard_count = salt_buckets_per_key(edges, ["id"])
            self._strategy = "merge"
            self._keys = ["id", "_shard"]
            # A null-dst sentinel edge in each sender's first shard preserves its own state row.
            sentinel_edges = edges.select("id", lit(0).alias("_shard")).distinct()
            self._arcs = (
                edges.filter("dst IS NOT NULL")
                .withColumn("_shard", pmod(F.hash("dst"), shard_count))
                .unionByName(sentinel_edges, allowMissingColumns=True)
                .repartition(_choose_num_partitions(edges), *self._keys)
                .sortWithinPartitions(*self._keys)
                .persist()
            )
            # Spark's planner uses a cache's partitioning and ordering only once it is populated.
            self._arcs.count()
            target_shards = when(col("active"), sequence(lit(0), shard_count - 1))
            self._addresses = explode(target_shards.otherwise(lit([-1]))).alias(
                "_shard"
            )
            self._stays = "_shard <= 0"

    def __enter__(self) -> "Router":
        return self

    def __exit__(self, *_) -> None:
        if self._strategy == "merge":
            self._arcs.unpersist()

    def deliver(self, state: DataFrame) -> DataFrame:
        """Return every state row (with a null ``sender``) plus the messages sent by active rows.

        A message has the receiver as ``id`` and includes the edge's attribute columns. Retained
        state rows pass through the same join with no receiver. The state therefore appears only
        once in the query plan, which would otherwise double in size with each step.
        """
        value_cols = [name for name in state.columns if name not in ("id", "active")]
        return (
            state.select("*", self._addresses)
            .join(self._arcs.hint(self._strategy), self._keys, "left")
            .filter(f"{self._stays} OR dst IS NOT NULL")
            .selectExpr(
                "coalesce(dst, id) AS id",
                "if(dst IS NULL, NULL, id) AS sender",
                *value_cols,
                *self._carried,
            )
        )


def own_value(value_expr: str) -> Column:
    """Return an aggregate of ``value_expr`` on the node's own state row, or null if it has none."""
    return expr(f"max(if(sender IS NULL, {value_expr}, NULL))")


def received_value(value_expr: str) -> Column:
    """Return ``value_expr`` for incoming messages and null for the node's own state row."""
    return expr(f"if(sender IS NULL, NULL, {value_expr})")


def aggregate_per_node(
    aggregates: Sequence[Column], *keys: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that applies ``aggregates``, grouping by ``id`` and any extra ``keys``."""
    return lambda messages: messages.groupBy("id", *keys).agg(*aggregates)


def propagate(
    router: Router,
    state: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    steps: int | None = None,
    settled: str | None = None,
) -> DataFrame:
    """Deliver and ``combine`` messages ``steps`` times, or until no row is active if unset.

    Snapshot rows matching the ``settled`` predicate skip later steps and are unioned in at the end.
    """
    if steps is None:
        snapshot_intervals = repeat(STEPS_PER_CHECK)
    else:
        snapshot_intervals = (
            min(STEPS_PER_SNAPSHOT, steps - completed)
            for completed in range(0, steps, STEPS_PER_SNAPSHOT)
        )
    settled_states, current_snapshot = [], None
    for interval in snapshot_intervals:
        for _ in range(interval):
            state = combine(router.deliver(state))
        previous_snapshot = current_snapshot
        current_snapshot = snapshot(state, active=count_if("active"))
        state = current_snapshot.rows
        if settled:
            settled_states.append(state.filter(settled))
            state = state.filter(f"NOT ({settled})")
        elif previous_snapshot:
            previous_snapshot.discard()
        if steps is None and not current_snapshot.measures["active"]:
            break
    return reduce(DataFrame.unionByName, settled_states, state)


def _choose_num_partitions(edges: DataFrame) -> int:
    """Choose a partition count from the cores and data size, capped at the shuffle partitions.

    Each task pre-aggregates a receiver's messages into one row, so fewer tasks shuffle fewer rows.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(edges),
        max(parallelism, estimate_size_bytes(edges) // _ARC_BYTES_PER_TASK),
    )
