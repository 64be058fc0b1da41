"""Graph summarisation and compression."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, isnotnull, lit

from quotemill.functions.signatures import SIGNATURE_COLUMNS, set_signature
from quotemill.graph.edges import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    induced_subgraph,
    get_nodes,
    with_endpoint_attributes,
)
from quotemill.graph.messages import Router, own_value, propagate
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, snapshot

_REFINEMENTS_PER_CHECK = 2


def block_model(edges: DataFrame, nodes: DataFrame, label_col: str) -> DataFrame:
    """Build the quotient graph whose blocks are nodes sharing a non-null ``label_col`` value.

    Returns one row per linked pair of blocks (``src`` <= ``dst``) and per block with itself, with
    the block sizes ``src_nodes`` and ``dst_nodes`` and the number of ``edges`` between them.
    """
    edges = materialize(edges)
    labelled_nodes = nodes.filter(isnotnull(label_col)).select(
        "id", col(label_col).alias("block")
    )
    block_sizes = materialize(
        labelled_nodes.join(get_nodes(edges), "id", "semi")
        .groupBy(col("block").alias("id"))
        .agg(count("*").alias("nodes"))
    )
    block_edges = (
        with_endpoint_attributes(edges, labelled_nodes, "block")
        .selectExpr(
            "least(src_block, dst_block) AS src",
            "greatest(src_block, dst_block) AS dst",
            "1 AS edges",
        )
        .union(block_sizes.selectExpr("id", "id", "0"))
        .groupBy(ENDPOINT_COLUMNS)
        .agg(F.sum("edges").alias("edges"))
    )
    return with_endpoint_attributes(block_edges, block_sizes, "nodes").select(
        *ENDPOINT_COLUMNS, "src_nodes", "dst_nodes", "edges"
    )


class RoleSummary(NamedTuple):
    """Group assignments per node and typed edges between groups (``group_a`` <= ``group_b``)."""

    nodes: DataFrame
    edges: DataFrame


def summarise_roles(links: DataFrame, nodes: DataFrame, label_col: str) -> RoleSummary:
    """Find the coarsest grouping of nodes by ``label_col`` and their link types to each group.

    Groups start as the labels and are refined until stable. A node's group is represented by the
    signature of its previous group and its set of (link type, neighbour's group) pairs.
    """
    nodes = nodes.select("id", label_col)
    typed_edges = induced_subgraph(
        links.filter("src <> dst").select(*ENDPOINT_COLUMNS, "link_type"), nodes
    )
    arcs = materialize(add_reverse_edges(typed_edges).distinct())
    roles = _refine_groups(arcs, nodes.groupBy("id").agg(*set_signature(label_col)))
    groups = roles.groupBy(SIGNATURE_COLUMNS).agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    members = materialize(
        lookup_join(roles, groups, SIGNATURE_COLUMNS, spread="id").drop(
            *SIGNATURE_COLUMNS
        )
    )
    # Members of a group have the same link types to the same groups, so one representative suffices.
    representatives = members.filter("id = group_id").selectExpr("id AS src")
    group_arcs = materialize(
        lookup_join(
            lookup_join(arcs, representatives, "src", spread="dst", how="semi"),
            members.selectExpr("id AS dst", "group_id"),
            "dst",
            spread="src",
        )
        .selectExpr("src AS group_a", "group_id AS group_b", "link_type")
        .distinct()
    )
    link_counts = group_arcs.groupBy(col("group_a").alias("group_id")).count()
    enriched_nodes = lookup_join(
        nodes.join(members, "id"), link_counts, "group_id", spread="id", how="left"
    )
    return RoleSummary(
        enriched_nodes.selectExpr(
            "id",
            label_col,
            "group_id",
            "group_size",
            "coalesce(count, 0) AS group_links",
        ),
        group_arcs.filter("group_a <= group_b"),
    )


def dedensify(arcs: DataFrame, threshold: int) -> DataFrame:
    """Route shared arcs to hubs through compressor nodes where that reduces the edge count.

    A hub is a node whose in-degree exceeds ``threshold``. Nodes that point to exactly the same hubs
    share a compressor, identified by the smallest member ID. ``kind`` marks each edge as
    ``direct``, ``to_compressor`` or ``from_compressor``.
    """
    arcs = materialize(arcs)
    hubs = (
        arcs.groupBy("dst")
        .agg((count("*") > threshold).alias("popular"))
        .filter("popular")
    )
    flagged_arcs = lookup_join(arcs, hubs, "dst", spread="src", how="left")
    src_signatures = materialize(
        flagged_arcs.filter("popular")
        .groupBy("src")
        .agg(*set_signature("dst"), count("*").alias("targets"))
    )
    compressors = (
        src_signatures.groupBy(*SIGNATURE_COLUMNS, "targets")
        .agg(F.min("src").alias("compressor"), count("*").alias("members"))
        .filter("members * targets > members + targets")
    )
    members = materialize(
        lookup_join(
            src_signatures, compressors, SIGNATURE_COLUMNS, spread="src"
        ).select("src", "compressor")
    )
    # A compressor reuses the hub arcs of the member whose ID it shares.
    edge_kind = expr("""CASE WHEN popular IS NULL OR compressor IS NULL THEN 'direct'
                WHEN src = compressor THEN 'from_compressor' END""")
    return (
        lookup_join(flagged_arcs, members, "src", spread="dst", how="left", hot_in=arcs)
        .select(edge_kind.alias("kind"), *ENDPOINT_COLUMNS)
        .filter("kind IS NOT NULL")
        .union(members.selectExpr("'to_compressor'", "src", "compressor"))
    )


def _refine_groups(arcs: DataFrame, node_signatures: DataFrame) -> DataFrame:
    """Refine the groups defined by ``SIGNATURE_COLUMNS`` until all are stable.

    A singleton group cannot split, and causes no further splits once its neighbours have received
    its signature. Singletons are pruned from the graph, so later iterations process less data.
    """
    previous_cols = [f"previous_{name}" for name in SIGNATURE_COLUMNS]
    agg_exprs = [
        *set_signature("sender", "link_type", *SIGNATURE_COLUMNS),
        *(
            own_value(name).alias(previous_name)
            for name, previous_name in zip(SIGNATURE_COLUMNS, previous_cols)
        ),
        lit(True).alias("active"),
    ]
    has_split = greatest(*(F.min(name) != F.max(name) for name in SIGNATURE_COLUMNS))

    def update_signatures(df: DataFrame) -> DataFrame:
        # Zero out the sender ID: it only needs to distinguish messages from the node's own row.
        pairs = df.selectExpr(
            "id", "sender * 0 AS sender", "link_type", *SIGNATURE_COLUMNS
        )
        return pairs.distinct().groupBy("id").agg(*agg_exprs)

    state = node_signatures.withColumn("active", lit(True))
    singletons = []
    while True:
        with Router(arcs) as router:
            state = propagate(router, state, update_signatures, _REFINEMENTS_PER_CHECK)
        groups = state.groupBy(previous_cols).agg(
            count("*").alias("size"), has_split.alias("split")
        )
        multi_node_groups = snapshot(
            groups.filter("size > 1"), splits=count_if("split")
        )
        if not multi_node_groups.measures["splits"]:
            return reduce(DataFrame.unionByName, singletons, state).select(
                "id", *SIGNATURE_COLUMNS
            )
        singletons.append(
            lookup_join(
                state, multi_node_groups.rows, previous_cols, spread="id", how="anti"
            )
        )
        state = lookup_join(
            state, multi_node_groups.rows, previous_cols, spread="id", how="semi"
        )
        arcs = materialize(induced_subgraph(arcs, state))
