"""Eigenvector centrality and label propagation, run for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from quotemill.graph.edges import add_reverse_edges, get_nodes
from quotemill.graph.messages import Router, aggregate_per_node, propagate
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize

# The maximum degree bounds score growth per iteration, so this many will not overflow a double.
_UNSCALED_ITERATIONS = 20


def eigenvector_centrality(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute eigenvector centrality by power iteration, adding neighbours' scores to each node's.

    The result has unit L2 norm. Scores are rescaled only as often as needed to avoid overflow.
    """
    edges = materialize(edges)
    scores = get_nodes(edges).selectExpr("id", "1D AS score", "true AS active")
    aggregates = [F.sum("score").alias("score"), lit(True).alias("active")]
    with Router(add_reverse_edges(edges)) as router:
        for completed in range(0, iterations, _UNSCALED_ITERATIONS):
            steps = min(_UNSCALED_ITERATIONS, iterations - completed)
            scores = propagate(router, scores, aggregate_per_node(aggregates), steps)
            max_score = scores.agg(F.max("score")).first()[0]
            scores = scores.withColumn("score", col("score") / lit(max_score))
    l2_norm = scores.selectExpr("sqrt(sum(score * score))").scalar()
    return scores.select("id", (col("score") / l2_norm).alias("centrality"))


def detect_communities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities using synchronous label propagation.

    Each node adopts the most frequent label among itself and its neighbours. Ties are broken by
    smallest label, which makes the result deterministic.
    """
    edges = materialize(edges)
    initial_state = get_nodes(edges).selectExpr(
        "id", "id AS community_id", "true AS active"
    )
    most_frequent_label = expr(
        "min(struct(-count, community_id)).community_id AS community_id"
    )

    def update_labels(messages: DataFrame) -> DataFrame:
        label_counts = messages.groupBy("id", "community_id").count()
        return label_counts.groupBy("id").agg(
            most_frequent_label, lit(True).alias("active")
        )

    with Router(add_reverse_edges(edges)) as router:
        labels = propagate(router, initial_state, update_labels, iterations)
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return lookup_join(labels, sizes, "community_id", spread="id").select(
        "id", "community_id", "community_size"
    )
