"""Breadth-first graph traversal: hop counts, shortest paths and topological layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, greatest, lit, when

from quotemill.graph.degrees import get_top_nodes_by_degree
from quotemill.graph.edges import add_reverse_edges
from quotemill.graph.messages import (
    Router,
    own_value,
    aggregate_per_node,
    propagate,
    received_value,
)
from quotemill.operators.scratch import materialize


def breadth_first_tree(
    arcs: DataFrame, sources: Sequence[int], symmetric: bool = False
) -> DataFrame:
    """Return each node reachable from ``sources`` with its ``hops`` and ``parent``.

    The parent is the predecessor with the smallest ID on the previous level, or null for a source.
    If the arcs are ``symmetric``, none leads back more than one level, so older levels are moved
    out of the iteration state.
    """
    initial_state = (
        arcs.sparkSession.range(1)
        .select(explode(lit(list(sources)).cast("array<bigint>")).alias("id"))
        .selectExpr(
            "id", "0 AS hops", "bigint(NULL) AS parent", "0 AS age", "true AS active"
        )
    )
    is_new = own_value("hops").isNull()
    agg_exprs = [
        coalesce(own_value("hops"), F.min("hops") + 1).alias("hops"),
        when(is_new, F.min("sender")).otherwise(own_value("parent")).alias("parent"),
        coalesce(own_value("age") + 1, lit(0)).alias("age"),
        is_new.alias("active"),
    ]
    with Router(arcs) as router:
        tree = propagate(
            router,
            initial_state,
            aggregate_per_node(agg_exprs),
            settled="age > 1" if symmetric else None,
        )
    return tree.drop("age", "active")


def hops_from_hub(edges: DataFrame) -> DataFrame:
    """Return the ``hops`` from the highest-degree node to every reachable node."""
    arcs = add_reverse_edges(materialize(edges))
    return breadth_first_tree(arcs, get_top_nodes_by_degree(arcs), symmetric=True).drop(
        "parent"
    )


def trace_paths(tree: DataFrame, targets: DataFrame) -> DataFrame:
    """Reconstruct the ``path`` to each ``target_id`` present in a ``breadth_first_tree``."""
    target_nodes = (
        targets.select("target_id")
        .distinct()
        .selectExpr("target_id", "target_id AS id")
    )
    initial_state = target_nodes.join(tree, "id").selectExpr(
        "id", "target_id", "hops", "array(id) AS path", "hops > 0 AS active"
    )

    def prepend_parent(df: DataFrame) -> DataFrame:
        return df.filter("sender IS NOT NULL OR size(path) > hops").selectExpr(
            "id",
            "target_id",
            "hops",
            "if(sender IS NULL, path, array_prepend(path, id)) AS path",
            "size(path) < hops AS active",
        )

    parent_arcs = tree.filter("parent IS NOT NULL").selectExpr(
        "id AS src", "parent AS dst"
    )
    with Router(parent_arcs) as router:
        return propagate(router, initial_state, prepend_parent).select(
            "target_id", "hops", "path"
        )


def paths_from_hub(arcs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the shortest path from the node with the highest out-degree to each row's ``target_id``.

    ``hops`` and ``path`` are null for unreachable targets. Returns no rows if there are no arcs.
    """
    arcs = materialize(arcs)
    hub = get_top_nodes_by_degree(arcs)
    paths = trace_paths(breadth_first_tree(arcs, hub), targets)
    source_id = explode(lit(hub).cast("array<bigint>"))
    return targets.withColumn("source_id", source_id).join(paths, "target_id", "left")


def topological_layers(arcs: DataFrame) -> DataFrame:
    """Return each node's in-degree (``parents``) and ``layer``, one more than its deepest parent's.

    A node is assigned a layer once all its parents have one, so the layer is null for nodes on or
    downstream of a cycle. ``arcs`` may contain self-loops.
    """
    arcs = materialize(arcs)
    initial_state = (
        arcs.selectExpr("stack(2, src, 0, dst, 1) AS (id, entering)")
        .groupBy("id")
        .agg(F.sum("entering").alias("parents"))
        .selectExpr(
            "id", "parents", "parents AS awaited", "0 AS layer", "parents = 0 AS active"
        )
    )
    remaining_parents = own_value("awaited") - count("sender")
    agg_exprs = [
        own_value("parents").alias("parents"),
        remaining_parents.alias("awaited"),
        greatest(own_value("layer"), F.max(received_value("layer + 1"))).alias("layer"),
        ((own_value("awaited") > 0) & (remaining_parents == 0)).alias("active"),
    ]
    with Router(arcs) as router:
        final_state = propagate(
            router,
            initial_state,
            aggregate_per_node(agg_exprs),
            settled="awaited = 0 AND NOT active",
        )
    return final_state.selectExpr(
        "id", "parents", "if(awaited = 0, layer, NULL) AS layer"
    )
