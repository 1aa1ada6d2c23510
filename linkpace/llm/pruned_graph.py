"""Single-layer proximity graph over a shard of unit vectors, with robust pruning, greedy search and range search.

Adjacency lists are stored as matrix rows padded with -1. Searches are vectorized across the queries in a call.
"""

import numpy as np

from linkpace.llm.arrays import lengths_to_offsets, concat_ranges

# Maximum number of vector components to gather in one step.
_MAX_CHUNK_ELEMENTS = 2**22


def build_graph(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph from random initial edges by searching for each node's neighbors and pruning the candidates."""
    graph = np.random.default_rng(0).integers(
        len(vectors), size=(len(vectors), max_degree)
    )
    for pass_alpha in (1.0, alpha):
        candidates = greedy_search(vectors, graph, vectors, beam_width)
        graph = _robust_prune(
            vectors, np.hstack((candidates, graph)), max_degree, pass_alpha
        )
        ranks, src = np.nonzero(graph.T >= 0)
        incoming = build_adjacency_lists(len(vectors), graph[src, ranks], src)[
            :, : 2 * max_degree
        ]
        graph = _robust_prune(
            vectors, np.hstack((graph, incoming)), max_degree, pass_alpha
        )
    return graph


def build_adjacency_lists(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Build padded adjacency lists from the edges `src` -> `dst`, preserving each node's edge order."""
    order = np.argsort(src, kind="stable")
    degrees = np.bincount(src, minlength=num_nodes)
    graph = np.full((num_nodes, max(1, degrees.max())), -1)
    graph[src[order], concat_ranges(np.zeros(num_nodes, np.int64), degrees)] = dst[
        order
    ]
    return graph


def _robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, max_degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those `alpha` times closer to it than to the node."""
    graph = np.full((len(vectors), max_degree), -1)
    for nodes in _chunk_indices(len(vectors), candidates.shape[1] * vectors.shape[1]):
        pool = candidates[nodes]
        rows = np.arange(len(nodes))
        points = vectors[pool]
        distances = np.where(
            (pool < 0) | (pool == nodes[:, None]),
            np.inf,
            1 - np.matvec(points, vectors[nodes]),
        )
        for slot in range(max_degree):
            nearest = distances.argmin(axis=1)
            selected = pool[rows, nearest]
            graph[nodes, slot] = np.where(
                np.isfinite(distances[rows, nearest]), selected, -1
            )
            scaled_distances = alpha**2 * (1 - np.matvec(points, vectors[selected]))
            distances[(scaled_distances < distances) | (pool == selected[:, None])] = (
                np.inf
            )
    return graph


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query by best-first search from the medoid."""
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    results = np.full((len(queries), beam_width), -1)
    results[:, 0] = medoid
    for chunk in _chunk_indices(len(queries), graph.shape[1] * vectors.shape[1]):
        nodes = results[chunk]
        chunk_queries = queries[chunk]
        scores = np.where(
            nodes >= 0, (chunk_queries @ vectors[medoid])[:, None], -np.inf
        )
        in_frontier = nodes >= 0
        # The extra last column is a sentinel indexed by the -1 padding.
        visited = np.zeros((len(chunk), len(vectors) + 1), bool)
        visited[:, [medoid, -1]] = True
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            best = np.where(in_frontier[active], scores[active], -np.inf).argmax(axis=1)
            in_frontier[active, best] = False
            neighbors = graph[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbors]
            visited[active[:, None], neighbors] = True
            neighbor_scores = np.where(
                is_new, np.matvec(vectors[neighbors], chunk_queries[active]), -np.inf
            )
            all_scores = np.hstack((scores[active], neighbor_scores))
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(-all_scores, beam_width - 1, axis=1)[:, :beam_width],
            )
            scores[active] = all_scores[top_k]
            nodes[active] = np.hstack((nodes[active], np.where(is_new, neighbors, -1)))[
                top_k
            ]
            in_frontier[active] = np.hstack((in_frontier[active], is_new))[top_k]
        results[chunk] = nodes
    return results


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of the nodes found for each query with a cosine similarity of at least `min_cosine`.

    Runs a breadth-first search from each query's `entry_points`, treating edges as undirected and expanding only
    nodes that are in range. The number of results is unbounded.
    """
    src, slots = np.nonzero(graph >= 0)
    dst = graph[src, slots]
    src, dst = np.divmod(
        np.union1d(src * len(vectors) + dst, dst * len(vectors) + src), len(vectors)
    )
    offsets = lengths_to_offsets(np.bincount(src, minlength=len(vectors)))
    in_range = np.zeros((len(queries), len(vectors)), bool)
    for chunk in _chunk_indices(len(queries), 2 * len(dst) + 1):
        visited = np.zeros((len(chunk), len(vectors)), bool)
        query_idx, entry_idx = np.nonzero(entry_points[chunk] >= 0)
        node_idx = entry_points[chunk][query_idx, entry_idx]
        while len(query_idx):
            prev_visited = visited.copy()
            visited[query_idx, node_idx] = True
            query_idx, node_idx = np.nonzero(visited & ~prev_visited)
            is_match = (
                cosine_similarities(queries, chunk[query_idx], vectors, node_idx)
                >= min_cosine
            )
            query_idx = query_idx[is_match]
            node_idx = node_idx[is_match]
            in_range[chunk[query_idx], node_idx] = True
            degrees = offsets[node_idx + 1] - offsets[node_idx]
            query_idx = np.repeat(query_idx, degrees)
            node_idx = dst[concat_ranges(offsets[node_idx], degrees)]
    return in_range


def cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of unit vectors, preserving the input dtype."""
    products = np.empty(len(left_rows), left.dtype)
    for pairs in _chunk_indices(len(left_rows), 8 * left.shape[1]):
        products[pairs] = np.einsum(
            "ij,ij->i", left[left_rows[pairs]], right[right_rows[pairs]]
        )
    return products


def _chunk_indices(num_rows: int, elements_per_row: int) -> list[np.ndarray]:
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // elements_per_row)
    return [
        np.arange(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    ]
