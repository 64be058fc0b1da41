"""One-hop neighbourhood queries for nodes and node sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    sort_array,
    when,
    xxhash64,
)

from quotemill.graph.degrees import get_top_nodes_by_degree, compute_degrees
from quotemill.graph.edges import (
    add_reverse_edges,
    induced_subgraph,
    get_nodes,
    with_endpoint_attributes,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import add_row_number
from quotemill.operators.scratch import materialize


def ego_network(edges: DataFrame) -> DataFrame:
    """Return the edges among the highest-degree node (``hub``) and its neighbours."""
    edges = materialize(edges)
    hub = lit(next(iter(get_top_nodes_by_degree(add_reverse_edges(edges))), None)).cast(
        "bigint"
    )
    hub_edges = edges.filter((col("src") == hub) | (col("dst") == hub))
    neighbours = hub_edges.select(coalesce(nullif("src", hub), "dst").alias("id"))
    return hub_edges.union(induced_subgraph(edges, materialize(neighbours))).select(
        hub.alias("hub"), "*"
    )


def complement_neighbours(edges: DataFrame, hub_count: int) -> DataFrame:
    """Return the non-adjacent nodes for each of the ``hub_count`` highest-degree nodes.

    Collects the small set of adjacent hubs per node to avoid building the complement graph.
    """
    arcs = add_reverse_edges(materialize(edges))
    hubs = lit(get_top_nodes_by_degree(arcs, hub_count)).cast("array<bigint>")
    adjacent_hubs = collect_set(when(array_contains(hubs, col("dst")), col("dst")))
    return (
        arcs.groupBy(col("src").alias("id"))
        .agg(array_except(hubs, adjacent_hubs).alias("untouched"))
        .select(explode("untouched").alias("hub"), "id")
        .filter("hub <> id")
    )


def compute_node_boundaries(
    edges: DataFrame, nodes: DataFrame, label_col: str
) -> DataFrame:
    """Compute the node boundary of each group of nodes sharing a ``label_col`` value.

    Returns the nodes outside the group that have neighbours in it, with the neighbour count.
    """
    labelled_nodes = nodes.filter(isnotnull(label_col))
    src_labels = labelled_nodes.select(col("id").alias("src"), label_col)
    return (
        lookup_join(add_reverse_edges(edges), src_labels, "src", spread="dst")
        .groupBy(label_col, col("dst").alias("id"))
        .agg(count("*").alias("inside_neighbours"))
        .join(labelled_nodes, [label_col, "id"], "anti")
    )


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient.

    Edges are oriented from lower to higher degree, which bounds the out-degree by sqrt(2m), even
    for hubs. Each triangle is then found exactly once by intersecting two adjacency lists.
    """
    edges = materialize(edges)
    degrees = compute_degrees(edges)
    adjacency = materialize(
        with_endpoint_attributes(edges, degrees, "degree")
        .groupBy(expr("if(src_degree <= dst_degree, src, dst) AS id"))
        .agg(expr("collect_list(if(src_degree <= dst_degree, dst, src)) AS above"))
    )
    candidate_edges = adjacency.filter("size(above) > 1").withColumn(
        "middle", explode("above")
    )
    triangle_nodes = (
        lookup_join(
            candidate_edges,
            adjacency.selectExpr("id AS middle", "above AS beyond"),
            "middle",
            spread="id",
        )
        .withColumn("top", explode(array_intersect("above", "beyond")))
        .selectExpr(
            "explode(array(id, middle, top)) AS id", "0L AS degree", "1L AS triangles"
        )
    )
    return (
        triangle_nodes.union(degrees.withColumn("triangles", lit(0)))
        .groupBy("id")
        .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
        .withColumn(
            "clustering",
            expr("if(degree < 2, 0, triangles / (degree / 2 * (degree - 1)))"),
        )
    )


def sample_nodes(edges: DataFrame, removed: tuple[int, int], seed: int) -> DataFrame:
    """Remove exactly the fraction ``removed`` (numerator, denominator) of the nodes at random.

    Returns every node with a ``kept`` flag, plus ``kept_neighbours`` for retained nodes. Nodes are
    ranked by a seeded hash, so the sample does not depend on row order, partitioning or retries.
    """
    edges = materialize(edges)
    ranked_nodes = add_row_number(
        get_nodes(edges), "draw", [xxhash64(lit(seed), "id"), "id"]
    )
    removed_count = ranked_nodes.selectExpr(
        f"count(*) * {removed[0]:d} DIV {removed[1]:d}"
    ).scalar()
    nodes = materialize(
        ranked_nodes.select("id", (col("draw") > removed_count).alias("kept"))
    )
    neighbours = add_reverse_edges(
        induced_subgraph(edges, nodes.filter("kept"))
    ).selectExpr("src AS id", "true AS kept", "dst")
    return (
        nodes.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("id", "kept")
        .agg(
            when(col("kept"), sort_array(collect_list("dst"))).alias("kept_neighbours")
        )
    )
