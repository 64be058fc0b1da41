"""Brute-force reference implementations of graph metrics, for small adjacency-set graphs."""

from collections import Counter, defaultdict
from itertools import permutations


def build_adjacency(edges) -> dict[int, set[int]]:
    graph = defaultdict(set)
    for src, dst, *_ in edges:
        if None not in (src, dst) and src != dst:
            graph[src].add(dst)
            graph[dst].add(src)
    return dict(graph)


def breadth_first_search(graph, source) -> tuple[dict[int, int], Counter]:
    """Return the distance and shortest-path count from ``source`` to each reachable node."""
    distances = {source: 0}
    path_counts = Counter([source])
    queue = [source]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distances, path_counts


def reference_betweenness(graph, sources) -> dict[int, float]:
    """Return each node's unnormalized betweenness over the shortest paths from ``sources``."""
    bfs_results = {node: breadth_first_search(graph, node) for node in graph}
    betweenness = dict.fromkeys(graph, 0.0)
    for source in sources:
        distances, path_counts = bfs_results[source]
        for via, target in permutations(distances.keys() - {source}, 2):
            via_distances, via_path_counts = bfs_results[via]
            if distances[via] + via_distances[target] == distances[target]:
                betweenness[via] += (
                    path_counts[via] * via_path_counts[target] / path_counts[target]
                )
    return betweenness


def reference_roles(labels, edges) -> tuple[dict[int, int], dict[int, frozenset]]:
    """Return the coarsest stable partition and each node's set of (edge type, neighbour role)."""
    adjacency = defaultdict(list)
    for src, dst, edge_type in edges:
        if src != dst and src in labels and dst in labels:
            adjacency[src].append((edge_type, dst))
            adjacency[dst].append((edge_type, src))
    roles = dict(labels)
    while True:
        signatures = {
            node: frozenset(
                (edge_type, roles[dst]) for edge_type, dst in adjacency[node]
            )
            for node in labels
        }
        role_ids = {}
        refined_roles = {
            node: role_ids.setdefault((roles[node], signatures[node]), node)
            for node in sorted(labels)
        }
        if refined_roles == roles:
            return roles, signatures
        roles = refined_roles
