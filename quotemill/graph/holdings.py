"""The bipartite firm-fund holdings graph and its projection onto firms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from quotemill.functions.signatures import SIGNATURE_COLUMNS, set_signature
from quotemill.operators.joins import TILE_SIDE, lookup_join, tiled_join, tiled_pairs
from quotemill.operators.scratch import materialize, snapshot
from quotemill.sources.tables import TableSpec

BIADJACENCY = TableSpec("firm_fund_matrix", "firm_id bigint, fund_id bigint, held int")


def build_biadjacency_matrix(holdings: DataFrame) -> DataFrame:
    """Build the sparse firm-by-fund matrix, with a 1 wherever a fund holds lots in a firm."""
    pairs = (
        holdings.filter("firm_id IS NOT NULL").select("firm_id", "fund_id").distinct()
    )
    return pairs.withColumn("held", lit(1))


def project_onto_firms(matrix: DataFrame) -> DataFrame:
    """Return each pair of firms with the number of funds that hold both.

    The output needs every pair, so a large fund's pairs are distributed across tiles, not skipped.
    """
    return (
        tiled_pairs(matrix, ["fund_id"], "firm_id")
        .groupBy(col("low").alias("firm_a"), col("high").alias("firm_b"))
        .agg(count("*").alias("shared_funds"))
    )


def compute_projected_degrees(
    matrix: DataFrame, fund_size_threshold: int = TILE_SIDE
) -> DataFrame:
    """Return each firm's fund count and its exact unweighted and weighted degree in the projection.

    The projection is never built. The weighted degree is derived from fund sizes alone. For
    ``peers``, only funds with at most ``fund_size_threshold`` firms are self-joined. Peers in larger
    funds are counted by equivalence class: the firms held by exactly the same set of large funds.
    """
    matrix = materialize(matrix)
    fund_sizes = matrix.groupBy("fund_id").agg(count("*").alias("fund_size"))
    is_large = col("fund_size") > fund_size_threshold
    holdings = snapshot(
        lookup_join(matrix, fund_sizes, "fund_id", spread="firm_id"),
        large=count_if(is_large),
    )
    small_fund_holdings = holdings.rows.filter(~is_large)
    pairs = (
        small_fund_holdings.join(
            small_fund_holdings.selectExpr("fund_id", "firm_id AS peer_id"), "fund_id"
        )
        .filter("firm_id <> peer_id")
        .select("firm_id", "peer_id")
        .distinct()
    )
    if holdings.measures["large"]:
        peer_counts = _add_large_funds(pairs, holdings.rows.filter(is_large))
    else:
        peer_counts = pairs.selectExpr("firm_id", "1L AS peers")
    return (
        holdings.rows.unionByName(peer_counts, allowMissingColumns=True)
        .groupBy("firm_id")
        .agg(
            count("fund_id").alias("funds"),
            coalesce(F.sum("peers"), lit(0)).alias("peers"),
            F.sum(col("fund_size") - 1).alias("weighted_peers"),
        )
    )


def _add_large_funds(pairs: DataFrame, large_fund_holdings: DataFrame) -> DataFrame:
    """Return partial counts that sum to each firm's distinct peers in ``pairs`` or large funds."""
    firm_classes = materialize(
        large_fund_holdings.groupBy("firm_id")
        .agg(*set_signature("fund_id"))
        .select("firm_id", struct(*SIGNATURE_COLUMNS).alias("class"))
    )
    class_funds = materialize(
        lookup_join(large_fund_holdings, firm_classes, "firm_id", spread="fund_id")
        .groupBy("fund_id", "class")
        .count()
    )
    class_overlaps = materialize(
        tiled_join(
            class_funds.drop("count"),
            class_funds.withColumnRenamed("class", "peer_class"),
            ["fund_id"],
        )
        .drop("fund_id")
        .distinct()
    )
    class_peer_counts = class_overlaps.groupBy("class").agg(
        (F.sum("count") - 1).alias("peers")
    )
    pairs = materialize(pairs)
    peer_classes = firm_classes.toDF("peer_id", "peer_class")
    classified_pairs = lookup_join(
        pairs, firm_classes, "firm_id", spread="peer_id", how="left"
    )
    classified_pairs = materialize(
        lookup_join(
            classified_pairs, peer_classes, "peer_id", "firm_id", "left", hot_in=pairs
        )
    )
    uncounted_pairs = lookup_join(
        classified_pairs,
        class_overlaps,
        ["class", "peer_class"],
        spread="firm_id",
        how="anti",
    )
    firm_peer_counts = lookup_join(
        firm_classes, class_peer_counts, "class", spread="firm_id"
    )
    return firm_peer_counts.select("firm_id", "peers").union(
        uncounted_pairs.selectExpr("firm_id", "1L")
    )
