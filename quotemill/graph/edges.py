"""Transformations for edge DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import add_row_number
from quotemill.operators.scratch import materialize

ENDPOINT_COLUMNS = ["src", "dst"]


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop edges with a null ``src`` or ``dst``."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def to_directed(edges: DataFrame, self_loops: bool = False) -> DataFrame:
    """Return the distinct directed edges with non-null endpoints, optionally keeping self-loops."""
    pairs = drop_null_endpoints(edges).select(ENDPOINT_COLUMNS)
    return (pairs if self_loops else pairs.filter("src <> dst")).distinct()


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with ``src`` < ``dst``, dropping self-loops."""
    ordered_endpoints = "least(src, dst) AS src", "greatest(src, dst) AS dst"
    return edges.filter("src <> dst").selectExpr(*ordered_endpoints).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, scanning the input once."""
    attribute_cols = [name for name in edges.columns if name not in ENDPOINT_COLUMNS]
    both_directions = (
        "named_struct('src', src, 'dst', dst), named_struct('src', dst, 'dst', src)"
    )
    return edges.selectExpr(f"inline(array({both_directions}))", *attribute_cols)


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct node ids in ``edges``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def with_endpoint_attributes(
    edges: DataFrame, nodes: DataFrame, *attribute_cols: str
) -> DataFrame:
    """Join node attributes as ``src_<name>`` and ``dst_<name>``, dropping unmatched edges."""
    joined = edges
    for endpoint, other_endpoint in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1]):
        attributes = nodes.selectExpr(
            f"id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in attribute_cols),
        )
        joined = lookup_join(
            joined, attributes, endpoint, spread=other_endpoint, hot_in=edges
        )
    return joined


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``, which must have unique ids."""
    return with_endpoint_attributes(edges, nodes).select(edges.columns)


def symmetrise(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, flagging self-loops and ``added`` reverses."""
    return (
        add_reverse_edges(
            drop_null_endpoints(edges).selectExpr(*ENDPOINT_COLUMNS, "src AS given_src")
        )
        .groupBy(ENDPOINT_COLUMNS)
        .agg(expr("src = dst AS self_loop"), expr("every(src <> given_src) AS added"))
    )


def compose_graphs(
    left: DataFrame, right: DataFrame, names: tuple[str, str]
) -> DataFrame:
    """Union and deduplicate two directed graphs; ``origin`` is one of ``names``, or ``both``."""
    left, right = (
        drop_null_endpoints(edges).select(
            *ENDPOINT_COLUMNS, lit(origin_bit).alias("parts")
        )
        for edges, origin_bit in ((left, 1), (right, 2))
    )
    origin = element_at(lit([*names, "both"]), bit_or("parts"))
    return left.union(right).groupBy(ENDPOINT_COLUMNS).agg(origin.alias("origin"))


def split_by_weight(edges: DataFrame, threshold: float) -> DataFrame:
    """Return the weighted edges with a ``band``: ``strong`` above ``threshold``, else ``weak``."""
    band = when(col("weight") > threshold, "strong").otherwise("weak")
    return (
        drop_null_endpoints(edges).filter("weight IS NOT NULL").withColumn("band", band)
    )


def relabel_nodes(edges: DataFrame) -> DataFrame:
    """Add ``src_number`` and ``dst_number``, zero-based node indices in ascending id order."""
    edges = materialize(edges)
    node_indices = add_row_number(get_nodes(edges), "number", ["id"]).withColumn(
        "number", col("number") - 1
    )
    return with_endpoint_attributes(edges, materialize(node_indices), "number")


def adjacency_lists(directed_edges: DataFrame) -> DataFrame:
    """Return one row per node with its ``out_degree`` and its ``successors`` in ascending order.

    Each list must fit in a single array value. For larger hubs, use ``adjacency_pages``.
    """
    return (
        _successor_rows(directed_edges)
        .groupBy("id")
        .agg(
            count("dst").alias("out_degree"),
            sort_array(collect_list("dst")).alias("successors"),
        )
    )


def adjacency_pages(directed_edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Hash-partition each adjacency list into numbered pages of about ``page_size`` successors."""
    directed_edges = materialize(directed_edges)
    page_counts = directed_edges.groupBy(col("src").alias("id")).agg(
        ceil(count("*") / page_size).alias("pages")
    )
    page = pmod(xxhash64("dst"), col("pages"))
    return (
        lookup_join(
            _successor_rows(directed_edges),
            materialize(page_counts.filter("pages > 1")),
            "id",
            "dst",
            "left",
        )
        .filter("dst IS NOT NULL OR pages IS NULL")
        .groupBy("id", coalesce(page, lit(0)).alias("page"))
        .agg(sort_array(collect_list("dst")).alias("successors"))
    )


def _successor_rows(directed_edges: DataFrame) -> DataFrame:
    """Return an ``(id, dst)`` row per edge, plus a null-``dst`` row so sink nodes are included."""
    return directed_edges.selectExpr("stack(2, src, dst, dst, NULL) AS (id, dst)")
