"""Node degrees and degree-based metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from quotemill.graph.edges import (
    add_reverse_edges,
    drop_null_endpoints,
    with_endpoint_attributes,
)
from quotemill.operators.ordering import add_row_number
from quotemill.operators.scratch import materialize


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the number of neighbours of each node."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    return endpoints.groupBy("id").agg(count("*").alias("degree"))


def get_top_nodes_by_degree(directed_edges: DataFrame, limit: int = 1) -> list[int]:
    """Return the top ``limit`` node ids by out-degree, breaking ties by smallest id."""
    ranked_nodes = directed_edges.groupBy("src").count().orderBy(desc("count"), "src")
    return [node.src for node in ranked_nodes.take(limit)]


def compute_directed_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the in-degree, out-degree, weighted degree and ``role`` of each node.

    Parallel edges count separately, a self-loop counts in both directions, and a null weight is 1.
    """
    endpoints = drop_null_endpoints(edges).selectExpr(
        "stack(2, src, 0L, 1L, dst, 1L, 0L) AS (id, entering, leaving)",
        "coalesce(weight, 1) AS weight",
    )
    role = expr("""CASE WHEN in_degree + out_degree = 0 THEN 'isolated'
                WHEN in_degree = 0 THEN 'source'
                WHEN out_degree = 0 THEN 'sink'
                ELSE 'inner' END""")
    return (
        endpoints.union(nodes.selectExpr("id", "0L", "0L", "0D"))
        .groupBy("id")
        .agg(
            F.sum("entering").alias("in_degree"),
            F.sum("leaving").alias("out_degree"),
            F.sum("weight").alias("weighted_degree"),
        )
        .withColumn("role", role)
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Return the node count per degree, with the graph's size and density on every row."""
    histogram = compute_degrees(edges).groupBy("degree").agg(count("*").alias("nodes"))
    totals = histogram.selectExpr(
        "struct(sum(nodes) AS nodes, sum(degree * nodes) DIV 2 AS edges)"
    )
    return histogram.withColumn("total", totals.scalar()).selectExpr(
        "degree",
        "nodes",
        "total.nodes AS total_nodes",
        "total.edges AS total_edges",
        "2 * total.edges / (double(total.nodes) * (total.nodes - 1)) AS density",
    )


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Rank nodes by degree and add their degree centrality and degree in the complement graph."""
    ranked_nodes = add_row_number(
        compute_degrees(edges), "degree_rank", [desc("degree"), "id"]
    )
    other_node_count = ranked_nodes.agg(count("*") - 1).scalar()
    return ranked_nodes.withColumn("others", other_node_count).selectExpr(
        "id",
        "degree",
        "degree / others AS centrality",
        "others - degree AS complement_degree",
        "degree_rank",
    )


def laplacian(edges: DataFrame) -> DataFrame:
    """Return the non-zero entries of the Laplacian and normalised Laplacian matrices."""
    edges = materialize(edges)
    degrees = compute_degrees(edges)
    diagonal = degrees.selectExpr(
        "id AS row_id", "id AS col_id", "degree AS laplacian", "1D AS normalised"
    )
    off_diagonal = with_endpoint_attributes(edges, degrees, "degree").selectExpr(
        "src",
        "dst",
        "-1L AS laplacian",
        "-1 / sqrt(double(src_degree) * dst_degree) AS normalised",
    )
    return diagonal.union(add_reverse_edges(off_diagonal))
