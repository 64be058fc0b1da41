"""Graph queries on the firm network: structure, connected components and paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.graph import (
    all_pairs,
    components,
    degrees,
    edges,
    estimates,
    influence,
    neighbourhoods,
    summaries,
    traversal,
)
from quotemill.plans.context import create_warehouse, read
from quotemill.sources.tables import TableSpec

SEED = 0
PIECE_EDGES = TableSpec("piece_edges", "piece_id bigint, src bigint, dst bigint")
CUT_EDGES = TableSpec("cut_edges", "src bigint, dst bigint")
ROLE_EDGES = TableSpec("role_edges", "group_a bigint, group_b bigint, link_type string")


def graph_adjacency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each firm's outgoing adjacency list."""
    return _rename_to_firm_id(edges.adjacency_lists(_arcs(spark, data_dir)))


def graph_adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists in bounded-size pages, for hubs whose list would not fit in one row."""
    return _rename_to_firm_id(edges.adjacency_pages(_arcs(spark, data_dir)))


def graph_symmetrise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrise the edges, flagging self-loops and added reverse edges."""
    return edges.symmetrise(_read_links(spark, data_dir))


def graph_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm pairs that are linked, competed in a tender, or both."""
    tenders = read(spark, data_dir, "tenders").selectExpr(
        "first_firm AS src", "second_firm AS dst"
    )
    return edges.compose_graphs(
        _read_links(spark, data_dir), tenders, ("links", "tenders")
    )


def graph_weight_split(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Classify weighted edges as strong or weak using ``threshold``."""
    return edges.split_by_weight(_read_links(spark, data_dir), threshold)


def graph_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges with their endpoints relabelled to zero-based node IDs."""
    return edges.relabel_nodes(_read_undirected_edges(spark, data_dir)).selectExpr(
        "src AS firm_a", "dst AS firm_b", "src_number AS new_a", "dst_number AS new_b"
    )


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-, out- and weighted degrees, and identify sources, sinks and isolated firms."""
    return _rename_to_firm_id(
        degrees.compute_directed_degrees(
            _read_links(spark, data_dir), _read_firms(spark, data_dir)
        )
    )


def graph_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's degree histogram, size and density."""
    return degrees.degree_histogram(_read_undirected_edges(spark, data_dir))


def graph_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank firms by degree centrality."""
    return _rename_to_firm_id(
        degrees.degree_centrality(_read_undirected_edges(spark, data_dir))
    )


def graph_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unnormalised and normalised Laplacian in sparse matrix form."""
    return degrees.laplacian(_read_undirected_edges(spark, data_dir))


def graph_node_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the subgraph induced by a reproducible random sample of one third of the firms."""
    return _rename_to_firm_id(
        neighbourhoods.sample_nodes(
            _read_undirected_edges(spark, data_dir), removed=(2, 3), seed=seed
        )
    )


def graph_ego_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in the ego network of the highest-degree firm."""
    return neighbourhoods.ego_network(_read_undirected_edges(spark, data_dir)).toDF(
        "hub", "firm_a", "firm_b"
    )


def graph_sector_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's node boundary: the outside firms adjacent to its members."""
    return _rename_to_firm_id(
        neighbourhoods.compute_node_boundaries(
            _read_undirected_edges(spark, data_dir),
            _read_firms(spark, data_dir),
            "sector",
        )
    )


def graph_complement_neighbours(
    spark: SparkSession, data_dir: str, hubs: int = 3
) -> DataFrame:
    """Return the non-neighbours of the highest-degree firms."""
    return _rename_to_firm_id(
        neighbourhoods.complement_neighbours(
            _read_undirected_edges(spark, data_dir), hubs
        )
    )


def graph_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's triangle count and clustering coefficient."""
    return _rename_to_firm_id(
        neighbourhoods.clustering_coefficients(_read_undirected_edges(spark, data_dir))
    )


def graph_block_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a block model of the graph with one node per sector."""
    blocks = summaries.block_model(
        _read_undirected_edges(spark, data_dir), _read_firms(spark, data_dir), "sector"
    )
    return blocks.toDF("sector_a", "sector_b", "nodes_a", "nodes_b", "edges")


def graph_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group firms by sector and link types, and write the group-level edges to the warehouse."""
    summary = summaries.summarise_roles(
        _read_links(spark, data_dir), _read_firms(spark, data_dir), "sector"
    )
    create_warehouse(spark, data_dir).table(ROLE_EDGES).load(summary.edges)
    return _rename_to_firm_id(summary.nodes)


def graph_dedensify(
    spark: SparkSession, data_dir: str, threshold: int = 2
) -> DataFrame:
    """Losslessly compress the edges around high-degree firms."""
    return summaries.dedensify(_arcs(spark, data_dir), threshold)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each firm's connected component, its size, and whether it is the largest."""
    links = _read_links(spark, data_dir)
    nodes = (
        _read_firms(spark, data_dir)
        .select("id")
        .union(links.filter("src = dst").select("src"))
    )
    node_components = components.connected_components(links, nodes)
    return _rename_to_firm_id(node_components).withColumnRenamed(
        "component", "component_id"
    )


def graph_dense_core(
    spark: SparkSession, data_dir: str, min_degree: int = 10
) -> DataFrame:
    """Extract the largest connected component among the high-degree firms."""
    return _rename_to_firm_id(
        components.extract_dense_core(
            _read_undirected_edges(spark, data_dir), min_degree
        )
    )


def graph_status_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the graph by removing edges between supported and unsupported firms.

    The internal edges and cut edges are written to the warehouse and validated against the input.
    """
    links = _read_links(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir)
    node_components, internal_edges, cut_edges = components.partition_by_label(
        links, _read_firms(spark, data_dir), "feed_status", ("supported", "unsupported")
    )
    stored_edges = warehouse.table(PIECE_EDGES).load(internal_edges), warehouse.table(
        CUT_EDGES
    ).load(cut_edges)
    components.check_recomposition(
        components.GraphPartition(node_components, *stored_edges), links
    )
    return _rename_to_firm_id(node_components)


def graph_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's hop distance from the highest-degree firm."""
    return _rename_to_firm_id(
        traversal.hops_from_hub(_read_undirected_edges(spark, data_dir))
    )


def graph_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest directed path from the hub firm to the lowest-ID firm in each sector."""
    firms = _read_firms(spark, data_dir).filter("sector IS NOT NULL")
    targets = firms.groupBy("sector").agg(F.min("id").alias("target_id"))
    paths = traversal.paths_from_hub(_arcs(spark, data_dir), targets)
    return paths.select("sector", "source_id", "target_id", "hops", "path")


def graph_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's eigenvector centrality."""
    return _rename_to_firm_id(
        influence.eigenvector_centrality(_read_undirected_edges(spark, data_dir))
    )


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of firms using deterministic label propagation."""
    return _rename_to_firm_id(
        influence.detect_communities(_read_undirected_edges(spark, data_dir))
    )


def graph_betweenness_sampled(
    spark: SparkSession, data_dir: str, sources: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate betweenness centrality on the full graph from a random sample of source nodes."""
    return _rename_to_firm_id(
        estimates.estimate_betweenness(
            _read_undirected_edges(spark, data_dir), sources, seed
        )
    )


def graph_closeness_approx(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate each firm's closeness centrality."""
    return _rename_to_firm_id(
        estimates.estimate_closeness(_read_undirected_edges(spark, data_dir), seed=seed)
    )


def graph_distance_profile_approx(
    spark: SparkSession, data_dir: str, max_hops: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate the number of firm pairs within each hop distance."""
    return estimates.estimate_neighbourhood_function(
        _read_undirected_edges(spark, data_dir), max_hops, seed=seed
    )


def owner_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topological ownership layers; firms in or downstream of a cycle have no layer."""
    directed_edges = edges.to_directed(
        _read_ownership_links(spark, data_dir), self_loops=True
    )
    return traversal.topological_layers(directed_edges).toDF(
        "firm_id", "owners", "layer"
    )


def owner_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact histogram and mean of shortest path lengths in the ownership graph."""
    return all_pairs.path_length_histogram(
        edges.to_undirected(_read_ownership_links(spark, data_dir))
    )


def owner_eccentricity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firm eccentricity and closeness, and each ownership group's centre and periphery."""
    nodes = all_pairs.compute_eccentricities(
        edges.to_undirected(_read_ownership_links(spark, data_dir))
    )
    return _rename_to_firm_id(nodes).withColumnRenamed("component", "group_id")


def owner_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact betweenness centrality for firms in the ownership graph."""
    return _rename_to_firm_id(
        all_pairs.betweenness_centrality(
            edges.to_undirected(_read_ownership_links(spark, data_dir))
        )
    )


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "firm_links")


def _arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.to_directed(_read_links(spark, data_dir))


def _read_undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.to_undirected(_read_links(spark, data_dir))


def _read_ownership_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_links(spark, data_dir).filter("link_type = 'owns'")


def _read_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "firms").withColumnRenamed("firm_id", "id")


def _rename_to_firm_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("id", "firm_id")
