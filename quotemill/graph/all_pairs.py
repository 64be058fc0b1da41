"""Exact all-pairs shortest-path metrics: path lengths, eccentricity, closeness and betweenness.

Paths never cross connected components, so work is partitioned by component and then by source.
Small components are replicated across tasks according to their workload, and each task searches
from a subset of the sources. Larger components are traversed with joins, in batches of sources.
Both approaches are quadratic in component size; use ``estimates`` for giant components.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    struct,
)

from quotemill.graph import kernels
from quotemill.graph.components import label_components
from quotemill.graph.edges import ENDPOINT_COLUMNS, add_reverse_edges
from quotemill.graph.messages import Router
from quotemill.graph.path_counts import count_shortest_paths, compute_dependencies
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, snapshot
from quotemill.operators.sizing import get_shuffle_partitions

MAX_EDGES_PER_TASK = 200_000
_EDGE_VISITS_PER_PART = 2_000_000
_PAIRS_PER_PARTITION = 2_000_000


def path_length_histogram(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Count ordered node ``pairs`` by ``hops``, including self-pairs, and add the mean distance."""
    histogram = (
        _count_nodes_by_distance(edges, max_task_edges)
        .groupBy("hops")
        .agg(F.sum("nodes").alias("pairs"))
    )
    mean_hops = histogram.selectExpr("sum(double(hops) * pairs) / sum(pairs)").scalar()
    return histogram.withColumn("mean_hops", mean_hops)


def compute_eccentricities(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute node eccentricity and closeness, and flag each component's centre and periphery.

    Closeness is scaled by the fraction of the whole graph reachable from the node.
    """
    node_stats = snapshot(
        _count_nodes_by_distance(edges, max_task_edges)
        .groupBy("id", "component")
        .agg(
            F.max("hops").alias("eccentricity"),
            (F.sum("nodes") - 1).alias("reachable"),
            F.sum(col("hops") * col("nodes")).alias("total_hops"),
        ),
        count=count("*"),
    )
    component_stats = node_stats.rows.groupBy("component").agg(
        F.min("eccentricity").alias("radius"), F.max("eccentricity").alias("diameter")
    )
    return lookup_join(
        node_stats.rows, component_stats, "component", spread="id"
    ).selectExpr(
        "id",
        "component",
        "eccentricity",
        "radius",
        "diameter",
        "eccentricity = radius AS in_centre",
        "eccentricity = diameter AS in_periphery",
        f"(reachable / total_hops) * (reachable / {node_stats.measures['count'] - 1}) AS closeness",
    )


def betweenness_centrality(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute each node's shortest-path betweenness centrality.

    ``path_share`` is the raw score. ``betweenness`` normalizes it by the number of pairs of other
    nodes in the whole graph.
    """

    def search_with_joins(router: Router, sources: DataFrame) -> DataFrame:
        total_dependency = F.sum(expr("if(hops > 0, dependency, 0)")).alias(
            "dependency"
        )
        return compute_dependencies(router, sources).groupBy("id").agg(total_dependency)

    partial_sums = _search_from_all_nodes(
        edges,
        max_task_edges,
        kernels.sum_dependencies,
        search_with_joins,
        "id bigint, dependency double",
    )
    # Divide by two because each pair is counted from both endpoints.
    raw_scores = snapshot(
        partial_sums.groupBy("id").agg((F.sum("dependency") / 2).alias("path_share")),
        count=count("*"),
    )
    num_pairs = math.comb(max(raw_scores.measures["count"] - 1, 2), 2)
    return raw_scores.rows.withColumn(
        "betweenness", col("path_share") / float(num_pairs)
    )


def _count_nodes_by_distance(edges: DataFrame, max_task_edges: int) -> DataFrame:
    """Count the ``nodes`` at each distance (``hops``) per source node, with its ``component``."""

    def search_with_joins(router: Router, sources: DataFrame) -> DataFrame:
        return (
            count_shortest_paths(router, sources)
            .groupBy(col("source").alias("id"), "hops")
            .agg(count("*").alias("nodes"))
            .join(sources, "id")
        )

    schema = "component bigint, id bigint, hops int, nodes bigint"
    return _search_from_all_nodes(
        edges, max_task_edges, kernels.count_distances, search_with_joins, schema
    )


def _search_from_all_nodes(
    edges: DataFrame,
    max_task_edges: int,
    search_in_task: Callable,
    search_with_joins: Callable[[Router, DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Run a shortest-path search from every node.

    Small components use ``search_in_task`` and large ones use ``search_with_joins``. Both must
    return rows matching ``schema``.
    """
    edges = materialize(edges)
    labels = label_components(edges)
    labeled_edges = lookup_join(
        edges, labels.withColumnRenamed("id", "src"), "src", spread="dst"
    )
    labeled_edges = materialize(labeled_edges)
    edge_counts = labeled_edges.groupBy("component").count()
    large_components = snapshot(
        edge_counts.where(col("count") > max_task_edges), components=count("*")
    )
    small_component_edges = lookup_join(
        labeled_edges, large_components.rows, "component", spread="dst", how="anti"
    )
    results = [
        _build_work_items(small_component_edges).mapInPandas(search_in_task, schema)
    ]
    if large_components.measures["components"]:
        sources = materialize(
            lookup_join(
                labels, large_components.rows, "component", spread="id", how="semi"
            )
        )
        num_pairs = (
            sources.groupBy("component")
            .count()
            .agg(F.sum(F.pow("count", 2)))
            .first()[0]
        )
        num_batches = math.ceil(
            num_pairs / (get_shuffle_partitions(edges) * _PAIRS_PER_PARTITION)
        )
        with Router(add_reverse_edges(edges)) as router:
            for batch_index in range(num_batches):
                batch = sources.where(
                    f"pmod(xxhash64(id), {num_batches}) = {batch_index}"
                )
                results.append(materialize(search_with_joins(router, batch)))
    return reduce(DataFrame.unionByName, results)


def _build_work_items(edges: DataFrame) -> DataFrame:
    """Collect each component's edges into two arrays, replicated per source shard (``part``)."""
    num_partitions = get_shuffle_partitions(edges)
    num_shards = least(
        ceil(F.pow(size("edges"), 2) / _EDGE_VISITS_PER_PART), lit(4 * num_partitions)
    )
    return (
        edges.groupBy("component")
        .agg(collect_list(struct(*ENDPOINT_COLUMNS)).alias("edges"))
        .select("component", "edges.src", "edges.dst", num_shards.alias("parts"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .repartition(num_partitions, "component", "part")
    )
