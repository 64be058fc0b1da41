"""NumPy kernels that run inside Spark tasks on bounded-size chunks of a graph."""

import sys
from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges or pairs that a kernel holds in memory at a time.
_WORKING_SET_SIZE = 1 << 21


def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with edges from each node to its local component's minimum id."""
    for chunks in _batch_by_working_set(batches):
        yield _contract_to_stars(pd.concat(chunks))


def _contract_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Link each root to its minimum adjacent root and compress paths until no edge spans trees."""
    ids, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids != ids[root]
    return pd.DataFrame({"src": ids[is_leaf], "dst": ids[root[is_leaf]]})


def count_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the ``nodes`` at each distance (``hops``) from every source in a work item."""

    def count_nodes_per_level(item) -> Iterator[np.ndarray]:
        for ids, sources, _, levels in _multi_source_bfs(item):
            for hops, (frontier, _, _) in enumerate(levels):
                source_indices, node_counts = np.unique(
                    frontier // len(ids), return_counts=True
                )
                columns = np.broadcast_arrays(
                    item.component, ids[sources[source_indices]], hops, node_counts
                )
                yield np.column_stack(columns)

    level_counts = (
        counts
        for batch in batches
        for item in batch.itertuples()
        for counts in count_nodes_per_level(item)
    )
    for chunks in _batch_by_working_set(level_counts):
        yield pd.DataFrame(
            np.vstack(chunks), columns=["component", "id", "hops", "nodes"]
        )


def sum_dependencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum, per node, the fractions of shortest paths through it from each work item's sources."""
    for batch in batches:
        ids, totals = zip(*map(_accumulate_dependencies, batch.itertuples()))
        yield pd.DataFrame(
            {"id": np.concatenate(ids), "dependency": np.concatenate(totals)}
        )


def _accumulate_dependencies(item) -> tuple[np.ndarray, np.ndarray]:
    ids = np.union1d(item.src, item.dst)
    total = np.zeros(len(ids))
    for _, _, path_counts, levels in _multi_source_bfs(item):
        dependency = np.zeros_like(path_counts)
        for _, parents, children in reversed(levels[1:]):
            contributions = (
                path_counts[parents]
                / path_counts[children]
                * (1 + dependency[children])
            )
            np.add.at(dependency, parents, contributions)
        total += dependency.reshape(-1, len(ids)).sum(axis=0)
    return ids, total


def _multi_source_bfs(item) -> Iterator[tuple]:
    """Run a breadth-first search from every ``item.parts``-th node, in batches of sources.

    Each (source, node) pair is encoded as a flat index. Yields the node ids, the sources, the
    shortest-path count per pair, and each level's frontier with its edges to the next level.
    """
    ids, edge_src = np.unique(np.concatenate([item.src, item.dst]), return_inverse=True)
    neighbours = np.roll(edge_src, len(item.src))[np.argsort(edge_src)]
    degree = np.bincount(edge_src)
    end_offsets = np.cumsum(degree)
    assigned_sources = np.arange(item.part, len(ids), item.parts)
    batch_size = max(1, _WORKING_SET_SIZE // len(neighbours))
    for start in range(0, len(assigned_sources), batch_size):
        sources = assigned_sources[start : start + batch_size]
        frontier = np.arange(len(sources)) * len(ids) + sources
        path_counts = np.zeros(len(sources) * len(ids))
        path_counts[frontier] = 1
        levels = []
        while frontier.size:
            nodes = frontier % len(ids)
            fan_out = degree[nodes]
            edge_indices = np.arange(fan_out.sum()) + np.repeat(
                end_offsets[nodes] - np.cumsum(fan_out), fan_out
            )
            children = np.repeat(frontier - nodes, fan_out) + neighbours[edge_indices]
            is_unvisited = path_counts[children] == 0
            parents = np.repeat(frontier, fan_out)[is_unvisited]
            children = children[is_unvisited]
            np.add.at(path_counts, children, path_counts[parents])
            levels.append((frontier, parents, children))
            frontier = pd.unique(children)
        yield ids, sources, path_counts, levels


def propagate_hops(
    seeds: pd.DataFrame, targets: pd.DataFrame, radius: float
) -> pd.DataFrame:
    """Return the ``targets`` reachable from ``seeds`` in fewer ``hops`` of at most ``radius`` each.

    Points are expanded in ascending hop order. Distances are computed only to targets whose hop
    count can still decrease and that lie in or next to a grid cell of the frontier.
    """
    previous_hops = targets["hops"].to_numpy(dtype=float, na_value=np.inf)
    points = pd.concat([targets, seeds])
    hops = np.concatenate([previous_hops, seeds["hops"]])
    target_hops = hops[: len(targets)]
    pending = np.arange(len(points)) >= len(targets)
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    grid_height = np.ptp(points["cell_y"].to_numpy()) + 2
    cell_ids = points["cell_x"].to_numpy() * grid_height + points["cell_y"].to_numpy()
    neighbour_offsets = np.add.outer([-grid_height, 0, grid_height], [-1, 0, 1]).ravel()
    while pending.any():
        level = hops[pending].min()
        frontier = np.flatnonzero(pending & (hops == level))
        pending[frontier] = False
        candidates = np.flatnonzero(target_hops > level + 1)
        candidates = candidates[
            np.isin(
                cell_ids[candidates],
                np.add.outer(np.unique(cell_ids[frontier]), neighbour_offsets),
            )
        ]
        for chunk in np.array_split(
            frontier, len(frontier) * len(candidates) // _WORKING_SET_SIZE + 1
        ):
            dx = np.subtract.outer(x[candidates], x[chunk])
            dy = np.subtract.outer(y[candidates], y[chunk])
            in_range = (np.sqrt(dx * dx + dy * dy) <= radius).any(axis=1)
            hops[candidates[in_range]], pending[candidates[in_range]] = level + 1, True
            candidates = candidates[~in_range]
    return targets[["x", "y"]].assign(hops=target_hops)[target_hops < previous_hops]


def _batch_by_working_set(chunks: Iterable[Sized]) -> Iterator[list]:
    """Buffer consecutive chunks, flushing whenever the row count reaches ``_WORKING_SET_SIZE``."""
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += len(chunk)
        if row_count >= _WORKING_SET_SIZE:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer
