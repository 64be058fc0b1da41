"""Connected components and the subgraphs chosen by them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct

from quotemill.graph import kernels
from quotemill.graph.degrees import compute_degrees
from quotemill.graph.edges import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    to_directed,
    induced_subgraph,
    with_endpoint_attributes,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import Snapshot, materialize, snapshot

log = logging.getLogger(__name__)


def label_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Assign a ``component`` to every endpoint of a non-loop edge and to all of ``nodes``.

    A component's label is its minimum node id. Each iteration contracts the components within each
    partition, then attaches nodes to their parent's minimum neighbour (the large-star step of
    Kiveris et al., 2014). The iteration count grows with the logarithm of the component size rather
    than its diameter, and no task ever needs all edges of a hub or a component.
    """
    forest = _contract_and_snapshot(edges.where("src <> dst"))
    while True:
        # In a converged star, each leaf has exactly one edge and the root has no outgoing edge.
        unconverged_nodes = (
            add_reverse_edges(forest.rows)
            .groupBy("dst")
            .agg(F.min("src").alias("least"), count("*").alias("arcs"))
            .where("least < dst AND arcs > 1")
        )
        if unconverged_nodes.isEmpty():
            break
        rewired_edges = lookup_join(
            forest.rows, unconverged_nodes, "dst", spread="src", how="left"
        )
        rewired_edges = rewired_edges.withColumn("dst", coalesce("least", "dst"))
        previous_forest = forest
        forest = _contract_and_snapshot(rewired_edges)
        previous_forest.discard()
    labels = forest.rows.selectExpr(
        "explode(array(src, dst)) AS id", "dst AS component"
    )
    if nodes is not None:
        labels = labels.union(nodes.select("id", "id"))
    return labels.groupBy("id").agg(F.min("component").alias("component"))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Return the output of ``label_components`` with ``component_size`` and ``in_largest`` added.

    Ties for the largest component are broken by smallest id. Logs the number of components.
    """
    labels = label_components(edges, nodes)
    sizes = snapshot(
        labels.groupBy("component").agg(count("*").alias("component_size")),
        count=count("*"),
        largest=min_by("component", struct(-col("component_size"), "component")),
    )
    log.info("%d connected components", sizes.measures["count"])
    in_largest = col("component") == lit(sizes.measures["largest"])
    return lookup_join(labels, sizes.rows, "component", spread="id").select(
        "id", "component", "component_size", in_largest.alias("in_largest")
    )


def extract_dense_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Drop nodes below ``min_degree`` in one pass and return the largest remaining component."""
    edges = materialize(edges)
    nodes = materialize(compute_degrees(edges).where(col("degree") >= min_degree))
    core_edges = induced_subgraph(edges, nodes)
    return (
        nodes.withColumnRenamed("degree", "full_degree")
        .join(connected_components(core_edges, nodes).where("in_largest"), "id", "semi")
        .join(compute_degrees(core_edges), "id", "left")
        .selectExpr("id", "full_degree", "coalesce(degree, 0) AS core_degree")
    )


class GraphPartition(NamedTuple):
    """A partitioned graph: its nodes, the edges within each subgraph, and the cut edges."""

    nodes: DataFrame
    piece_edges: DataFrame
    cut_edges: DataFrame


class RecompositionError(RuntimeError):
    """Raised when the subgraphs and cut edges do not reconstruct the original graph."""


def partition_by_label(
    edges: DataFrame, nodes: DataFrame, label_col: str, cut_labels: tuple[str, str]
) -> GraphPartition:
    """Cut the edges between the two ``cut_labels`` and split the rest into connected components."""
    src_label, dst_label = (
        col(f"{endpoint}_{label_col}") for endpoint in ENDPOINT_COLUMNS
    )
    is_cut = (
        src_label.isin(*cut_labels)
        & dst_label.isin(*cut_labels)
        & (src_label != dst_label)
    )
    flagged_edges = materialize(
        with_endpoint_attributes(
            to_directed(edges, self_loops=True), nodes, label_col
        ).select(*ENDPOINT_COLUMNS, is_cut.eqNullSafe(True).alias("is_cut"))
    )
    cut_edges = flagged_edges.where("is_cut").select(ENDPOINT_COLUMNS)
    uncut_edges = flagged_edges.where("NOT is_cut").select(ENDPOINT_COLUMNS)
    assigned_nodes = materialize(
        connected_components(uncut_edges, nodes)
        .join(nodes.select("id", label_col), "id")
        .join(compute_degrees(cut_edges), "id", "left")
        .selectExpr(
            "id",
            label_col,
            "component AS piece_id",
            "component_size AS piece_size",
            "coalesce(degree, 0) AS cut_edges",
        )
    )
    internal_edges = lookup_join(
        uncut_edges,
        assigned_nodes.selectExpr("id AS src", "piece_id"),
        "src",
        spread="dst",
    )
    return GraphPartition(
        assigned_nodes, internal_edges.select("piece_id", *ENDPOINT_COLUMNS), cut_edges
    )


def check_recomposition(partition: GraphPartition, edges: DataFrame) -> None:
    """Raise unless each distinct edge among the nodes occurs once, in a subgraph or in the cut."""
    expected_edges = induced_subgraph(edges.select(ENDPOINT_COLUMNS), partition.nodes)
    actual_edges = partition.piece_edges.select(ENDPOINT_COLUMNS).union(
        partition.cut_edges
    )
    mismatched_edges = (
        expected_edges.selectExpr(*ENDPOINT_COLUMNS, "1 AS given", "0 AS placed")
        .union(actual_edges.selectExpr(*ENDPOINT_COLUMNS, "0", "1"))
        .groupBy(ENDPOINT_COLUMNS)
        .agg(expr("max(given) <> sum(placed) AS wrong"))
        .where("wrong")
    )
    if edge := mismatched_edges.first():
        raise RecompositionError(
            f"the edge {edge.src} -> {edge.dst} is lost, added or doubled"
        )


def _contract_and_snapshot(edges: DataFrame) -> Snapshot:
    """Contract each partition's edges into stars and snapshot the result.

    Contracting before the shuffle leaves a hub one edge per task; contracting after it leaves one
    in total. The result depends on row order, so partitions are sorted first to ensure that a task
    retried after an executor loss writes identical shuffle output.
    """
    schema = "src bigint, dst bigint"
    return snapshot(
        edges.select(ENDPOINT_COLUMNS)
        .sortWithinPartitions(ENDPOINT_COLUMNS)
        .mapInPandas(kernels.collapse, schema)
        .repartition("src")
        .mapInPandas(kernels.collapse, schema)
    )
