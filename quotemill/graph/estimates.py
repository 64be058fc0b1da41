"""Approximate shortest-path metrics for graphs too large to search from every node.

Each estimator searches from a sample of pivots, selected by a seeded hash so that reruns and task
retries are deterministic. For distances, each pivot is one bit and a node's state is a small bitset
of the pivots that have reached it, so hundreds of searches cost little more than one.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    log2,
    row_number,
    shiftright,
    var_pop,
    xxhash64,
    zeroifnull,
)

from quotemill.graph.components import label_components
from quotemill.graph.edges import add_reverse_edges, get_nodes
from quotemill.graph.messages import Router, own_value, aggregate_per_node, propagate
from quotemill.graph.path_counts import compute_dependencies
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, snapshot

_WORD_BITS = 64
_REACH_SKETCH_SIZE = 12
_MIN_PIVOTS = 512


def estimate_betweenness(edges: DataFrame, source_count: int, seed: int) -> DataFrame:
    """Estimate betweenness, endpoints included, from ``source_count`` sampled exact searches."""
    edges = materialize(edges)
    nodes = snapshot(get_nodes(edges), count=count("*"))
    sources = materialize(
        nodes.rows.orderBy(_sampling_hash(seed), "id").limit(source_count)
    )
    with Router(add_reverse_edges(edges)) as router:
        dependencies = compute_dependencies(router, sources)
    node_count = nodes.measures["count"]
    pair_count = max(min(source_count, node_count) * (node_count - 1), 1)
    return (
        dependencies.selectExpr(
            "id", "hops = 0 AS is_source", "dependency + sign(hops) AS share"
        )
        .union(nodes.rows.selectExpr("id", "false", "0D"))
        .groupBy("id")
        .agg(
            F.max("is_source").alias("is_source"),
            (F.sum("share") / pair_count).alias("betweenness"),
        )
    )


def estimate_closeness(
    edges: DataFrame, standard_error: float = 0.025, seed: int = 0
) -> DataFrame:
    """Return each node's exact ``reachable`` node count and its estimated ``closeness``.

    A node's mean distance to the pivots (Eppstein and Wang, 2004) is corrected for the difference
    in centrality between the pivots and their component as a whole. By the triangle inequality,
    each pivot's contribution is then bounded in magnitude by the node's own mean distance, so
    ``1 / standard_error ** 2`` pivots achieve that relative error on a graph of any size or shape.
    Pivots are sampled per component; results are exact for components with at most that many nodes.
    """
    pivot_count = round(standard_error**-2)
    edges = materialize(edges)
    pivots = _sample_per_group(label_components(edges), "component", pivot_count, seed)
    with Router(add_reverse_edges(edges)) as router:
        nodes = _mean_hops_to_pivots(router, pivots, pivot_count)
    component_stats = nodes.groupBy("component").agg(
        (count("*") - 1).alias("reachable"),
        expr("avg(mean_hops) - avg(mean_hops) FILTER (WHERE is_pivot) AS correction"),
    )
    reachable = col("reachable")
    other_node_count = nodes.agg(count("*") - 1).scalar()
    total_hops = expr("greatest((reachable + 1) * (mean_hops + correction), reachable)")
    return lookup_join(nodes, component_stats, "component", spread="id").select(
        "id",
        reachable,
        ((reachable / total_hops) * (reachable / other_node_count)).alias("closeness"),
    )


def estimate_neighbourhood_function(
    edges: DataFrame, max_hops: int, standard_error: float = 0.02, seed: int = 0
) -> DataFrame:
    """Estimate the number of ordered node pairs within each distance from 0 to ``max_hops``.

    Reach (the number of nodes a node can reach) is highly skewed, so a uniform sample would have
    high variance. A first pass therefore approximates each node's reach with a sketch. Nodes are
    stratified by reach, and pivots are added until the within-stratum variance meets the relative
    ``standard_error`` at every distance. A second pass searches exactly from each pivot, weighted
    by the number of nodes it represents in its stratum.
    """
    edges = materialize(edges)
    with Router(add_reverse_edges(edges)) as router:
        nodes = _stratify_by_reach(router, get_nodes(edges), max_hops, seed)
        allocation = _allocate_pivots(
            nodes, _reach_column_names(max_hops), standard_error
        )
        stratum = col("stratum")
        position = col("position")
        candidates = nodes.filter(
            _hash_to_uniform(_sampling_hash(seed))
            <= lit(allocation.share_drawn)[stratum]
        )
        pivots = (
            _sample_per_group(candidates, "stratum", max(allocation.quota), seed)
            .filter(position < lit(allocation.quota)[stratum])
            .withColumn("position", position + lit(allocation.first_bit)[stratum])
        )
        weights = allocation.word_weights
        word_cols = _word_column_names(len(weights))
        terms = (
            f"bit_count({word}) * {weight!r}D"
            for word, weight in zip(word_cols, weights)
        )
        initial_state = pivots.select("id", *_pivot_bitmask(word_cols))
        reach = _compute_reach_by_hops(
            router, initial_state, bit_or, " + ".join(terms), max_hops
        ).drop("id")
    # Decimal sums do not depend on row order, so equal columns give equal totals.
    totals = array(*(F.sum(col(name).cast("decimal(22,4)")) for name in reach.columns))
    return (
        reach.agg(totals.alias("totals"))
        .selectExpr("posexplode(totals) AS (hops, pairs)")
        .filter("pairs IS NOT NULL")
        .selectExpr("hops", "bigint(round(pairs)) AS pairs_within")
    )


def _mean_hops_to_pivots(
    router: Router, pivots: DataFrame, pivot_count: int
) -> DataFrame:
    """Return each node's ``component``, ``is_pivot`` flag and ``mean_hops`` to the pivots."""
    word_cols = _word_column_names(math.ceil(pivot_count / _WORD_BITS))
    initial_state = pivots.select(
        "id", "component", *_pivot_bitmask(word_cols)
    ).selectExpr(
        "*",
        "1 AS seen",
        "0L AS hops",
        "0L AS total_hops",
        "true AS is_pivot",
        "true AS active",
    )
    seen_count = sum(bit_count(bit_or(word)) for word in word_cols)
    new_pivot_count = seen_count - zeroifnull(own_value("seen"))
    hops = F.max("hops") + 1
    aggregates = [
        *(bit_or(word).alias(word) for word in word_cols),
        F.max("component").alias("component"),
        seen_count.alias("seen"),
        hops.alias("hops"),
        (zeroifnull(own_value("total_hops")) + new_pivot_count * hops).alias(
            "total_hops"
        ),
        own_value("is_pivot").eqNullSafe(True).alias("is_pivot"),
        (new_pivot_count > 0).alias("active"),
    ]
    final_state = propagate(router, initial_state, aggregate_per_node(aggregates))
    return final_state.selectExpr(
        "id", "component", "is_pivot", "total_hops / seen AS mean_hops"
    )


def _reach_column_names(max_hops: int) -> list[str]:
    return [f"within_{hops}" for hops in range(max_hops + 1)]


def _compute_reach_by_hops(
    router: Router,
    initial_state: DataFrame,
    union_agg: Callable[[str], Column],
    reach_expr: str,
    max_hops: int,
) -> DataFrame:
    """Propagate the sets in ``initial_state`` and evaluate ``reach_expr`` per node at each hop."""
    set_cols = initial_state.drop("id").columns
    reach_cols = _reach_column_names(max_hops)
    initial_state = initial_state.selectExpr("*", f"{reach_expr} AS reach").selectExpr(
        "id", *set_cols, *(f"reach AS {name}" for name in reach_cols), "true AS active"
    )
    # Each step shifts the reach values left by one column and writes the new reach to the last.
    aggregates = [
        *(union_agg(name).alias(name) for name in set_cols),
        *(
            own_value(next_col).alias(current_col)
            for current_col, next_col in pairwise(reach_cols)
        ),
    ]

    def merge_messages(messages: DataFrame) -> DataFrame:
        merged = (
            messages.groupBy("id")
            .agg(*aggregates)
            .selectExpr("*", f"{reach_expr} AS {reach_cols[-1]}")
        )
        return merged.selectExpr(
            "*", f"NOT {reach_cols[-1]} <=> {reach_cols[-2]} AS active"
        )

    return propagate(
        router, materialize(initial_state), merge_messages, max_hops
    ).select("id", *reach_cols)


def _stratify_by_reach(
    router: Router, nodes: DataFrame, max_hops: int, seed: int
) -> DataFrame:
    """Estimate each node's reach per hop relative to the mean; assign ``stratum`` by the maximum.

    The minimum of n exponential random values is about 1/n, so a few such minima estimate a set's
    cardinality (Cohen, 1997).
    """
    sketch_cols = [f"lot_{index}" for index in range(_REACH_SKETCH_SIZE)]
    samples = (
        -log(_hash_to_uniform(xxhash64(_sampling_hash(seed), lit(name))))
        for name in sketch_cols
    )
    initial_state = nodes.select(
        "id", *(sample.alias(name) for sample, name in zip(samples, sketch_cols))
    )
    approx_reach = _compute_reach_by_hops(
        router, initial_state, F.min, f"1 / ({' + '.join(sketch_cols)})", max_hops
    )
    reach_cols = _reach_column_names(max_hops)
    means = approx_reach.agg(
        *(avg(col(name).cast("decimal(22,6)")) for name in reach_cols)
    ).first()
    relative_reach = {
        name: col(name) / float(mean or 1) for name, mean in zip(reach_cols, means)
    }
    max_relative_reach = greatest(lit(1.0), *reach_cols)
    return approx_reach.withColumns(relative_reach).withColumn(
        "stratum", log2(max_relative_reach).cast("int")
    )


class _PivotAllocation(NamedTuple):
    """Each stratum's bit offset, pivot quota and a sampling fraction large enough to fill it.

    ``word_weights`` holds, for each bitset word, the number of nodes that each bit represents.
    """

    first_bit: list[int]
    quota: list[int]
    share_drawn: list[float]
    word_weights: list[float]


def _allocate_pivots(
    nodes: DataFrame, reach_cols: Sequence[str], standard_error: float
) -> _PivotAllocation:
    """Greedily allocate pivots to strata, one word at a time, to reduce the worst per-hop variance.

    There are at most 64 strata, one per power of two. A node's stratum bounds its contribution to
    any total, so the number of words needed does not grow with the size of the graph.
    """
    stratum_stats = (
        nodes.groupBy("stratum").agg(count("*"), *map(var_pop, reach_cols)).collect()
    )
    sizes = np.zeros(_WORD_BITS, np.int64)
    stratum_variances = np.zeros((_WORD_BITS, len(reach_cols)))
    for stratum, size, *variances in stratum_stats:
        sizes[stratum], stratum_variances[stratum] = size, variances

    def compute_variance_terms(quota: np.ndarray) -> np.ndarray:
        unsampled_per_pivot = (sizes - quota) / np.maximum(quota, 1)
        return (
            stratum_variances
            * (sizes * unsampled_per_pivot / max(float(sizes.sum()), 1) ** 2)[:, None]
        )

    quota = np.minimum(sizes, _WORD_BITS)
    while (terms := compute_variance_terms(quota)).sum(
        axis=0
    ).max() > standard_error**2:
        next_quota = np.minimum(sizes, quota + _WORD_BITS)
        best_stratum = (terms - compute_variance_terms(next_quota))[
            :, terms.sum(axis=0).argmax()
        ].argmax()
        quota[best_stratum] = next_quota[best_stratum]
    # Sketches of overlapping sets have correlated errors and can understate the variance, so
    # enforce a minimum sample size.
    min_quota = sizes * min(1.0, _MIN_PIVOTS / max(sizes.sum(), 1))
    word_counts = np.ceil(np.maximum(quota, min_quota) / _WORD_BITS).astype(int)
    quota = np.minimum(sizes, word_counts * _WORD_BITS)
    return _PivotAllocation(
        ((word_counts.cumsum() - word_counts) * _WORD_BITS).tolist(),
        quota.tolist(),
        ((2 * quota + _WORD_BITS) / np.maximum(sizes, 1)).tolist(),
        (sizes / np.maximum(quota, 1)).repeat(word_counts).tolist() or [0.0],
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (shiftright(hash_value, 12) + 0.5) / 2.0**52 + 0.5


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "id")


def _sample_per_group(
    nodes: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` nodes per group and add a zero-based ``position``.

    Spark applies the limit within each task before the shuffle, avoiding a shuffle of whole groups.
    """
    sample_rank = row_number().over(
        Window.partitionBy(group_col).orderBy(_sampling_hash(seed), "id")
    )
    sampled_nodes = nodes.withColumn("drawn", sample_rank).filter(
        col("drawn") <= sample_size
    )
    return sampled_nodes.withColumn("position", col("drawn") - 1)


def _word_column_names(word_count: int) -> list[str]:
    return [f"word_{index}" for index in range(word_count)]


def _pivot_bitmask(word_cols: Sequence[str]) -> list[Column]:
    """Return a pivot's bitset columns, with only the bit at its ``position`` set."""
    bit_expr = f"shiftleft(1L, position % {_WORD_BITS})"
    return [
        expr(f"if(position DIV {_WORD_BITS} = {index}, {bit_expr}, 0L) AS {word}")
        for index, word in enumerate(word_cols)
    ]
