"""Join-based multi-source shortest path counting, following Brandes (2001).

The router's arcs must be symmetric.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from quotemill.graph.messages import (
    STEPS_PER_CHECK,
    Router,
    own_value,
    aggregate_per_node,
    propagate,
    received_value,
)


def count_shortest_paths(router: Router, sources: DataFrame) -> DataFrame:
    """Return the ``hops`` and number of shortest ``paths`` per ``source`` and reachable node.

    A node receives no more messages once the frontier is two levels past it, so it is then moved
    out of the iteration state.
    """
    initial_state = sources.selectExpr(
        "id AS source", "id", "0 AS hops", "1D AS paths", "0 AS age", "true AS active"
    )
    agg_exprs = [
        coalesce(own_value("hops"), F.min("hops") + 1).alias("hops"),
        coalesce(own_value("paths"), F.sum("paths")).alias("paths"),
        coalesce(own_value("age") + 1, lit(0)).alias("age"),
        own_value("hops").isNull().alias("active"),
    ]
    visited = propagate(
        router,
        initial_state,
        aggregate_per_node(agg_exprs, "source"),
        settled="age > 1",
    )
    return visited.drop("age", "active")


def compute_dependencies(router: Router, sources: DataFrame) -> DataFrame:
    """Compute the Brandes ``dependency`` for each row of ``count_shortest_paths``.

    The dependency sums, over all targets, the fraction of shortest paths passing through the node.
    It is accumulated from the deepest level back to the sources, with only a few levels in the
    state at a time.
    """
    path_counts = count_shortest_paths(router, sources).withColumn("beyond", lit(0.0))
    max_depth = path_counts.agg(F.max("hops")).first()[0] or 0
    completed_levels = [path_counts.filter(f"hops = {max_depth}")]
    for level in range(max_depth, 0, -STEPS_PER_CHECK):
        steps = min(level, STEPS_PER_CHECK)
        frontier = completed_levels[-1].filter(f"hops = {level}")
        pending_nodes = path_counts.filter(
            f"hops BETWEEN {level - steps} AND {level - 1}"
        )
        completed_levels.append(
            _backpropagate_dependencies(
                router, frontier.unionByName(pending_nodes), level, steps
            )
        )
    nodes = reduce(DataFrame.unionByName, completed_levels)
    return nodes.selectExpr("source", "id", "hops", "paths * beyond AS dependency")


def _backpropagate_dependencies(
    router: Router, nodes: DataFrame, level: int, steps: int
) -> DataFrame:
    """Compute ``beyond`` for the preceding ``steps`` levels from its known values at ``level``."""
    # All senders in a step share a level, so only the next level to process holds their predecessors.
    is_next_level = own_value("wait") == 1
    contribution_sum = when(is_next_level, F.sum(received_value("1 / paths + beyond")))
    agg_exprs = [
        own_value("hops").alias("hops"),
        own_value("paths").alias("paths"),
        coalesce(contribution_sum, own_value("beyond")).alias("beyond"),
        (own_value("wait") - 1).alias("wait"),
        is_next_level.alias("active"),
    ]

    def aggregate_messages(df: DataFrame) -> DataFrame:
        return df.groupBy("id", "source").agg(*agg_exprs).filter("hops IS NOT NULL")

    initial_state = nodes.selectExpr(
        "*", f"{level} - hops AS wait", f"hops = {level} AS active"
    )
    return (
        propagate(router, initial_state, aggregate_messages, steps)
        .filter(f"hops < {level}")
        .drop("wait", "active")
    )
