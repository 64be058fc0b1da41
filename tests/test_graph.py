"""Test graph algorithms against brute-force reference implementations on edge-case graphs."""

import logging
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from quotemill.graph import (
    all_pairs,
    components,
    edges,
    holdings,
    influence,
    proximity,
    summaries,
    traversal,
)
from quotemill.graph.messages import Router
from quotemill.plans import network
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    append_input_file,
    rows_shuffled,
    settings,
    sql,
)

LINK_SCHEMA = "src bigint, dst bigint"
EDGE_CASE_LINKS = [
    (None, 1),
    (1, None),
    (7, 7),
    (1, 2),
    (2, 1),
    (1, 2),
    (-(2**63), 2**63 - 1),
]
GRID_LINKS = [(n, n + 1) for n in range(25) if n % 5 < 4] + [
    (n, n + 5) for n in range(20)
]
MIXED_LINKS = (
    EDGE_CASE_LINKS
    + GRID_LINKS
    + list(pairwise(range(24, 31)))
    + list(combinations(range(40, 44), 2))
)


def build_undirected_graph(spark, links):
    return edges.to_undirected(create_dataframe(spark, LINK_SCHEMA, links))


def write_links(input_dir, links) -> str:
    append_input_file(input_dir, "firm_links", links)
    return str(input_dir)


def read_sample_links(data_root, scale, condition="true"):
    return sql(
        data_root / scale,
        f"SELECT src, dst, link_type FROM firm_links WHERE {condition}",
    )


def test_connected_components_with_long_paths_and_hub(spark, as_if_large, caplog):
    ids = random.Random(7).sample(range(10**6), 3000)
    links = [
        *pairwise(ids[:2000]),
        *pairwise(ids[2000:]),
        *((10**7, -n) for n in range(1, 2000)),
    ]
    nodes_df = create_dataframe(spark, "id bigint", [(10**8,), (ids[0],)])
    with caplog.at_level(logging.INFO, "quotemill"):
        result_df = components.connected_components(
            build_undirected_graph(spark, links), nodes_df
        )
    groups = [ids[:2000], ids[2000:], [10**7, *range(-1999, 0)], [10**8]]
    assert_rows_equal(
        result_df,
        [
            (node, min(group), len(group), group is groups[2])
            for group in groups
            for node in group
        ],
    )
    assert "4 connected components" in caplog.text


def test_recomposition_check_fails_on_missing_edge(spark):
    links_df = create_dataframe(spark, LINK_SCHEMA, [(1, 2), (2, 3), (3, 3), (3, 9)])
    nodes_df = create_dataframe(
        spark, "id bigint, side string", [(1, "in"), (2, "out"), (3, None)]
    )
    partition = components.partition_by_label(links_df, nodes_df, "side", ("in", "out"))
    assert_rows_equal(partition.cut_edges, [(1, 2)])
    assert_rows_equal(partition.piece_edges, [(2, 2, 3), (2, 3, 3)])
    components.check_recomposition(partition, links_df)
    with pytest.raises(components.RecompositionError):
        components.check_recomposition(
            partition._replace(cut_edges=links_df.limit(0)), links_df
        )


def test_bfs_through_hub_with_sharded_arcs(spark, as_if_large):
    links = [(0, n) for n in range(1, 6000)] + list(pairwise(range(5999, 6008)))
    hops, _ = brute_force.breadth_first_search(brute_force.build_adjacency(links), 0)
    assert_rows_equal(
        traversal.hops_from_hub(build_undirected_graph(spark, links)), hops.items()
    )


def test_router_shuffles_arcs_once_and_unpersists_on_exit(spark, as_if_large, capsys):
    arcs_df = create_dataframe(spark, LINK_SCHEMA, GRID_LINKS)
    state_df = create_dataframe(
        spark, "id bigint, active boolean", [(0, True), (1, False), (24, True)]
    )
    with Router(arcs_df) as router:
        assert_rows_equal(
            router.deliver(state_df), [(0, None), (1, None), (24, None), (1, 0), (5, 0)]
        )
        router.deliver(state_df).explain()
        superstep_plan, _ = capsys.readouterr().out.split("InMemoryRelation")
        assert superstep_plan.count("Exchange") == superstep_plan.count("Sort [") == 1
    router.deliver(state_df).explain()
    assert "InMemoryRelation" not in capsys.readouterr().out


def test_messages_are_partially_aggregated_with_many_shuffle_partitions(
    spark, as_if_large, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    senders_df = spark.range(1, 20 * cores + 1)
    senders_df.selectExpr("id AS src", "0L AS dst").write.parquet(
        str(tmp_path / "arcs")
    )
    arcs_df = spark.read.parquet(str(tmp_path / "arcs"))
    with settings(spark, {"spark.sql.shuffle.partitions": 8 * cores}), Router(
        arcs_df
    ) as router:
        messages_df = router.deliver(
            senders_df.selectExpr("id", "true AS active")
        ).filter("id = 0")
        assert (
            0
            < rows_shuffled(messages_df.groupBy("id").count())
            - rows_shuffled(messages_df)
            <= cores
        )


def test_superstep_shuffles_each_state_row_once(spark, as_if_large):
    arcs_df = create_dataframe(spark, LINK_SCHEMA, [(0, 1), (0, 2), (0, None), (1, 2)])
    state_df = create_dataframe(
        spark, "id bigint, active boolean", [(0, True), (1, False), (2, True)]
    )
    with Router(arcs_df) as router:
        assert_rows_equal(
            router.deliver(state_df), [(0, None), (1, None), (2, None), (1, 0), (2, 0)]
        )
        assert rows_shuffled(router.deliver(state_df)) == 3


def test_paths_prefer_the_smallest_predecessor(spark):
    links = [
        (0, 1),
        (0, 2),
        (0, 50),
        (1, 9),
        (2, 8),
        (8, 10),
        (9, 10),
        (17, 0),
        (60, 0),
    ]
    arcs_df = edges.to_directed(
        create_dataframe(spark, LINK_SCHEMA, links + list(pairwise(range(10, 18))))
    )
    targets_df = create_dataframe(
        spark, "target_id bigint", [(0,), (17,), (60,), (99,)]
    )
    assert_rows_equal(
        traversal.paths_from_hub(arcs_df, targets_df).select(
            "target_id", "hops", "path"
        ),
        [
            (0, 0, [0]),
            (17, 10, [0, 2, 8, *range(10, 18)]),
            (60, None, None),
            (99, None, None),
        ],
    )


def test_topological_layers_follow_longest_path_and_stop_at_cycles(spark):
    links = [
        *pairwise(range(9)),
        (0, 8),
        (0, 20),
        (20, 21),
        (21, 20),
        (21, 22),
        (30, 30),
    ]
    layers_df = traversal.topological_layers(
        edges.to_directed(create_dataframe(spark, LINK_SCHEMA, links), self_loops=True)
    )
    expected = [(n, n) for n in range(9)] + [(n, None) for n in (20, 21, 22, 30)]
    assert_rows_equal(layers_df.select("id", "layer"), expected)


def test_eigenvector_centrality_converges_on_star_graph(spark):
    star_df = build_undirected_graph(spark, [(0, n) for n in range(1, 5)])
    expected = [(0, math.sqrt(1 / 2))] + [(n, math.sqrt(1 / 8)) for n in range(1, 5)]
    assert_rows_equal(
        influence.eigenvector_centrality(star_df, iterations=23), expected
    )


@pytest.mark.parametrize("max_task_edges", [1000, 10], ids=["in tasks", "by joins"])
def test_all_pairs_metrics_match_reference(spark, max_task_edges):
    graph = brute_force.build_adjacency(MIXED_LINKS)
    edges_df = build_undirected_graph(spark, MIXED_LINKS)
    num_pairs = math.comb(len(graph) - 1, 2)
    assert_rows_equal(
        all_pairs.betweenness_centrality(edges_df, max_task_edges),
        [
            (n, share / 2, share / 2 / num_pairs)
            for n, share in brute_force.reference_betweenness(graph, graph).items()
        ],
    )
    hops = {node: brute_force.breadth_first_search(graph, node)[0] for node in graph}
    assert_rows_equal(
        all_pairs.compute_eccentricities(edges_df, max_task_edges).select(
            "id", "component", "eccentricity", "closeness"
        ),
        [
            (
                node,
                min(distances),
                max(distances.values()),
                (len(distances) - 1) ** 2 / sum(distances.values()) / (len(graph) - 1),
            )
            for node, distances in hops.items()
        ],
    )


def test_all_pairs_metrics_with_component_split_across_tasks(spark):
    num_leaves = 3000
    star_df = build_undirected_graph(spark, [(0, n + 1) for n in range(num_leaves)])
    histogram_df = all_pairs.path_length_histogram(star_df).select("hops", "pairs")
    assert_rows_equal(
        histogram_df,
        [(0, num_leaves + 1), (1, 2 * num_leaves), (2, num_leaves * (num_leaves - 1))],
    )
    nonzero_betweenness_df = all_pairs.betweenness_centrality(star_df).filter(
        "path_share > 0"
    )
    assert_rows_equal(nonzero_betweenness_df, [(0, math.comb(num_leaves, 2), 1.0)])


def test_betweenness_on_dense_component_with_more_partitions_than_sources(spark):
    clique_df = build_undirected_graph(spark, list(combinations(range(210), 2)))
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert_rows_equal(
            all_pairs.betweenness_centrality(clique_df),
            [(n, 0.0, 0.0) for n in range(210)],
        )


def test_owner_betweenness_on_sample_data(spark, data_root):
    graph = brute_force.build_adjacency(
        read_sample_links(data_root, "sf0.01", "link_type = 'owns'")
    )
    result_df = network.owner_betweenness(spark, str(data_root / "sf0.01"))
    expected = [
        (node, share / 2)
        for node, share in brute_force.reference_betweenness(graph, graph).items()
    ]
    assert_rows_equal(result_df.drop("betweenness"), expected)


@pytest.mark.parametrize(
    "links", [MIXED_LINKS, EDGE_CASE_LINKS], ids=["mixed", "fewer nodes than sources"]
)
def test_sampled_betweenness_is_exact_for_sampled_sources(spark, tmp_path, links):
    graph = brute_force.build_adjacency(links)
    rows = network.graph_betweenness_sampled(
        spark, write_links(tmp_path, links)
    ).collect()
    sources = [row.firm_id for row in rows if row.is_source]
    assert len(sources) == min(10, len(graph))
    shares = brute_force.reference_betweenness(graph, sources)
    for source in sources:
        for target in brute_force.breadth_first_search(graph, source)[0].keys() - {
            source
        }:
            shares[source] += 1
            shares[target] += 1
    num_pairs = len(sources) * (len(graph) - 1)
    assert_rows_equal(
        rows,
        [(node, node in sources, share / num_pairs) for node, share in shares.items()],
    )


@pytest.fixture(scope="module", params=["samples", "tree with hubs"])
def searched_network(request, data_root):
    """Return the links and a histogram of BFS distances from each node."""
    if request.param == "samples":
        links = [link[:2] for link in read_sample_links(data_root, "sf0.01")]
    else:
        rng = random.Random(8)
        links = EDGE_CASE_LINKS + [
            (n, int(n * rng.random() ** 3)) for n in range(1, 3000)
        ]
    graph = brute_force.build_adjacency(links)
    return links, {
        node: Counter(brute_force.breadth_first_search(graph, node)[0].values())
        for node in graph
    }


def test_approx_closeness_is_within_tolerance(spark, tmp_path, searched_network):
    links, distance_counts = searched_network
    rows = network.graph_closeness_approx(spark, write_links(tmp_path, links)).collect()
    assert len(rows) == len(distance_counts)
    ratios = []
    for node, reachable, estimate in rows:
        assert reachable == distance_counts[node].total() - 1
        total_distance = sum(
            hops * count for hops, count in distance_counts[node].items()
        )
        ratios.append(
            estimate / (reachable**2 / total_distance / (len(distance_counts) - 1))
        )
    assert all(0.5 <= ratio <= 2 for ratio in ratios)
    assert sum(abs(ratio - 1) <= 0.1 for ratio in ratios) >= 0.95 * len(ratios)


def test_approx_closeness_with_two_distant_clusters(spark, tmp_path):
    # In this graph, each node's estimate depends on the fraction of pivots sampled from its cluster.
    links = list(pairwise(range(7))) + [
        (leaf, 6 * (leaf % 2)) for leaf in range(10, 8010)
    ]
    graph = brute_force.build_adjacency(links)
    total_distances = {
        node: sum(brute_force.breadth_first_search(graph, node)[0].values())
        for node in range(12)
    }
    rows = network.graph_closeness_approx(spark, write_links(tmp_path, links)).collect()
    assert len(rows) == len(graph)
    for node, reachable, estimate in rows:
        total_distance = total_distances[node if node < 10 else 10 + node % 2]
        assert estimate == pytest.approx(reachable / total_distance, rel=0.06)


def test_approx_distance_profile_is_within_tolerance(spark, tmp_path, searched_network):
    links, distance_counts = searched_network
    pair_counts = sum(distance_counts.values(), Counter())
    rows = sorted(
        network.graph_distance_profile_approx(
            spark, write_links(tmp_path, links)
        ).collect()
    )
    assert [hops for hops, _ in rows] == list(range(11))
    assert all(first[1] <= second[1] for first, second in pairwise(rows))
    for hops, estimate in rows:
        assert estimate == pytest.approx(
            sum(pair_counts[n] for n in range(hops + 1)), rel=0.1
        )


@pytest.mark.parametrize("seed", [0, 42])
def test_approx_distance_profile_with_large_component_among_many_cliques(
    spark, tmp_path, seed
):
    num_cliques, rng = 8000, random.Random(seed)
    cycles = [rng.sample(range(-400, 0), 400) for _ in range(2)]
    cycle_links = [pair for cycle in cycles for pair in pairwise([*cycle, cycle[0]])]
    graph = brute_force.build_adjacency(cycle_links)
    pair_counts = Counter({0: 5 * num_cliques, 1: 20 * num_cliques})
    for node in graph:
        pair_counts.update(brute_force.breadth_first_search(graph, node)[0].values())
    links = cycle_links + [
        x for n in range(num_cliques) for x in combinations(range(5 * n, 5 * n + 5), 2)
    ]
    result_df = network.graph_distance_profile_approx(
        spark, write_links(tmp_path, links), seed=seed
    )
    for hops, estimate in result_df.collect():
        assert estimate == pytest.approx(
            sum(pair_counts[n] for n in range(hops + 1)), rel=0.05
        )


def test_node_sample_has_exact_size_and_is_deterministic_and_uniform(
    spark, tmp_path_factory, as_if_large
):
    links = (
        EDGE_CASE_LINKS
        + [(n, n * 7 % 1000) for n in range(1000)]
        + [(0, n) for n in range(1000)]
    )
    graph = brute_force.build_adjacency(links)

    def sample_nodes(link_rows, seed):
        input_dir = write_links(tmp_path_factory.mktemp("links"), link_rows)
        return network.graph_node_sample(spark, input_dir, seed).collect()

    sample = sample_nodes(links, 1)
    sampled_ids = {row.firm_id for row in sample if row.kept}
    assert len(sampled_ids) == len(graph) - 2 * len(graph) // 3
    assert abs(len(sampled_ids & set(range(500))) - 500 / 3) <= 3 * math.sqrt(500)
    assert_rows_equal(
        sample,
        [
            (
                n,
                n in sampled_ids,
                sorted(graph[n] & sampled_ids) if n in sampled_ids else None,
            )
            for n in graph
        ],
    )
    assert_rows_equal(sample_nodes(links[::-1], 1), sample)
    assert {row.firm_id for row in sample_nodes(links, 2) if row.kept} != sampled_ids


def test_adjacency_pages_are_bounded_and_merge_into_full_lists(spark):
    arcs_df = edges.to_directed(
        create_dataframe(
            spark, LINK_SCHEMA, MIXED_LINKS + [(0, n) for n in range(3000)]
        )
    )
    merged = defaultdict(list)
    for node, _, successors in edges.adjacency_pages(arcs_df, page_size=100).collect():
        assert len(successors) < 150
        merged[node] += successors
    assert_rows_equal(
        edges.adjacency_lists(arcs_df),
        [(n, len(dsts), sorted(dsts)) for n, dsts in merged.items()],
    )


def test_paged_adjacency_query_matches_unpaged_query(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    result_dfs = network.graph_adjacency_pages(
        spark, input_dir
    ), network.graph_adjacency_list(spark, input_dir)
    assert_rows_equal(
        *(
            df.selectExpr(df.columns[0], f"explode({df.columns[-1]})")
            for df in result_dfs
        )
    )


@pytest.mark.parametrize("source", ["samples", "chains"])
def test_role_summary(spark, data_root, source):
    if source == "samples":
        labels = dict(sql(data_root / "sf0.01", "SELECT firm_id, sector FROM firms"))
        links = read_sample_links(data_root, "sf0.01")
    else:
        labels = dict.fromkeys(range(32)) | {20: "hub", 31: ""}
        links = [
            (a, b, None) for a, b in [*pairwise(range(11)), *pairwise(range(11, 20))]
        ]
        links += [(20, n, "owns") for n in range(21, 27)] + [
            (21, 20, ""),
            (22, 27, None),
        ]
        links += [
            (28, 28, "owns"),
            (28, 99, "owns"),
            (None, 28, "owns"),
            (20, 23, "owns"),
        ]
    roles, signatures = brute_force.reference_roles(labels, links)
    role_sizes = Counter(roles.values())
    summary = summaries.summarise_roles(
        create_dataframe(spark, f"{LINK_SCHEMA}, link_type string", links),
        create_dataframe(spark, "id bigint, sector string", labels.items()),
        "sector",
    )
    assert_rows_equal(
        summary.nodes,
        [
            (n, labels[n], roles[n], role_sizes[roles[n]], len(signatures[n]))
            for n in labels
        ],
    )
    if source == "samples":
        assert_rows_equal(
            network.graph_role_summary(spark, str(data_root / "sf0.01")), summary.nodes
        )
    assert_rows_equal(
        summary.edges,
        {
            (*sorted([roles[n], other_role]), link_type)
            for n in labels
            for link_type, other_role in signatures[n]
        },
    )


def test_expanding_compressor_nodes_restores_original_arcs(spark):
    links = MIXED_LINKS + [
        (node, hub) for node in range(100, 110) for hub in (1, 2, 105 + node % 2)
    ]
    arcs_df = edges.to_directed(create_dataframe(spark, LINK_SCHEMA, links))
    arcs_by_kind = defaultdict(list)
    for kind, src, dst in summaries.dedensify(arcs_df, threshold=2).collect():
        arcs_by_kind[kind].append((src, dst))
    expanded = [
        (member, target)
        for member, compressor in arcs_by_kind["to_compressor"]
        for source, target in arcs_by_kind["from_compressor"]
        if source == compressor
    ]
    assert_rows_equal(arcs_df, arcs_by_kind["direct"] + expanded)
    assert sum(map(len, arcs_by_kind.values())) < arcs_df.count()


@pytest.mark.parametrize("small_fund", [0, 8])
def test_projected_degrees_with_large_funds(spark, as_if_large, small_fund):
    rng = random.Random(9)
    lots = [
        (rng.choice([1, 2, 3, rng.randint(4, 40)]), rng.randint(1, 300), 1)
        for _ in range(500)
    ]
    positions = {lot[:2] for lot in lots}
    matrix = holdings.build_biadjacency_matrix(
        create_dataframe(spark, "holdings", [*lots, (1, None, 1)])
    )
    expected = []
    for firm in {firm for _, firm in positions}:
        funds = {fund for fund, held_firm in positions if held_firm == firm}
        peers = [
            held_firm
            for fund, held_firm in positions
            if fund in funds and held_firm != firm
        ]
        expected.append((firm, len(funds), len(set(peers)), len(peers)))
    assert_rows_equal(holdings.compute_projected_degrees(matrix, small_fund), expected)


@pytest.fixture(scope="module")
def offices():
    """Return office locations and the pairs within unit distance.

    Includes a dense cluster, duplicate coordinates, outliers and a ring spanning several regions.
    """
    rng = random.Random(10)
    coords = [(rng.uniform(-0.6, 0.6), rng.uniform(-0.6, 0.6)) for _ in range(400)]
    coords += [(0.0, 1.0)] * 20 + [(1e150, -1e150)] * 2 + [(0.0, -9.0)]
    coords += [(20 - 20 * math.cos(n / 25), 20 * math.sin(n / 25)) for n in range(140)]
    points = [(n, *coord) for n, coord in enumerate(coords)]
    pairs = ((a[0], b[0], math.dist(a[1:], b[1:])) for a, b in combinations(points, 2))
    return [*points, (-1, None, 0.0)], [pair for pair in pairs if pair[2] <= 1]


def test_radius_pairs_in_dense_cluster(spark, offices):
    points, pairs = offices
    assert_rows_equal(
        proximity.find_pairs_within_radius(
            create_dataframe(spark, "id bigint, x double, y double", points), 1.0
        ),
        pairs,
    )


@pytest.mark.parametrize("task_size", [1000, 150])
def test_hops_across_regions_and_through_dense_cluster(spark, offices, task_size):
    points, pairs = offices
    source = next(n for n, x, y in points if (x, y) == (0, 0))
    hops, _ = brute_force.breadth_first_search(
        brute_force.build_adjacency(pairs), source
    )
    points_df = create_dataframe(spark, "id bigint, x double, y double", points)
    result_df = proximity.hops_from_nearest(points_df, (0.0, 0.0), 1.0, task_size)
    assert_rows_equal(
        result_df.select("id", "hops"), [(n, hops.get(n)) for n, _, _ in points[:-1]]
    )


def test_office_colocated_with_source_is_one_hop_away(spark):
    points = [(2, 0.0, 0.0), (1, 0.0, 0.0), (3, 1.0, 0.0), (4, 1.0, 0.0)]
    points_df = create_dataframe(spark, "id bigint, x double, y double", points)
    result_df = proximity.hops_from_nearest(points_df, (0.5, 0.0), 1.0)
    assert_rows_equal(result_df, [(1, 0.5, 0), (2, 0.5, 1), (3, 0.5, 1), (4, 0.5, 1)])
