"""Graphs derived from other records: text files, emails, tenders, holdings, symbols and offices."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.graph import holdings, proximity, records
from quotemill.operators.scratch import create_scratch_folder
from quotemill.plans.context import create_warehouse, read
from quotemill.sources.edge_lists import clean_edge_list

NEARBY_KM = 0.125


def graph_edge_list_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw edge-list lines, write them as colon-delimited files and read them back."""
    lines = read(spark, data_dir, "link_lines")
    return clean_edge_list(
        lines, "line_text", create_scratch_folder(spark, "edge-list").path
    )


def mail_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge from each email's sender to each of its recipients."""
    return records.build_email_edges(read(spark, data_dir, "desk_mail"))


def tender_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tenders in which each pair of firms competed."""
    return records.count_tenders_by_firm_pair(read(spark, data_dir, "tenders"))


def tender_category_edges(
    spark: SparkSession, data_dir: str, category: str = "B97"
) -> DataFrame:
    """Return the tenders in ``category``, along with the total number of categories."""
    return records.filter_tenders_by_category(
        read(spark, data_dir, "tenders"), category
    )


def tender_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's bid count and points."""
    return records.tender_scores(read(spark, data_dir, "tenders"))


def holdings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the firm-by-fund biadjacency matrix and return firm pairs weighted by shared funds."""
    matrix = holdings.build_biadjacency_matrix(read(spark, data_dir, "holdings"))
    stored_matrix = (
        create_warehouse(spark, data_dir).table(holdings.BIADJACENCY).load(matrix)
    )
    return holdings.project_onto_firms(stored_matrix)


def holdings_overlap_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's unweighted and weighted degree in the shared-fund projection."""
    return holdings.compute_projected_degrees(
        holdings.build_biadjacency_matrix(read(spark, data_dir, "holdings"))
    )


def symbol_one_letter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ticker symbols at Hamming distance 1, which are easily confused."""
    return proximity.find_hamming_neighbours(
        read(spark, data_dir, "market_caps"), "ticker_symbol"
    )


def office_radius_pairs(
    spark: SparkSession, data_dir: str, radius: float = NEARBY_KM
) -> DataFrame:
    """Find pairs of firms whose head offices are within ``radius`` of each other."""
    pairs = proximity.find_pairs_within_radius(_read_offices(spark, data_dir), radius)
    return pairs.toDF("firm_a", "firm_b", "distance")


def office_hops_from_centre(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = (0.5, 0.5),
    radius: float = NEARBY_KM,
) -> DataFrame:
    """Compute hop distances in the proximity graph from the office nearest to ``centre``."""
    hops = proximity.hops_from_nearest(_read_offices(spark, data_dir), centre, radius)
    return hops.withColumnRenamed("id", "firm_id")


def _read_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "firms").selectExpr("firm_id AS id", "x", "y")
