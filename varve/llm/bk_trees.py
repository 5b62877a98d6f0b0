"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A tree is stored as two arrays: its fingerprints, root first, and the incoming edge of each node, encoded
as `parent * NUM_DISTANCES + Hamming distance to the parent`. A node has at most one child at each distance.
"""

from collections.abc import Iterator

import numpy as np

from varve.llm.batches import offsets_to_segment_ids, concat_ranges

NUM_DISTANCES = 65
NO_EDGE = -1

# Maximum (probe, node) pairs expanded per step. Larger frontiers are searched depth-first to bound memory.
FRONTIER = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of fingerprints and return the edges, with segment-relative parent indices."""
    root = offsets[offsets_to_segment_ids(offsets)]
    edges = np.full(len(fingerprints), NO_EDGE)
    pending = np.flatnonzero(root != np.arange(len(fingerprints)))
    parent = root[pending]
    while len(pending):
        candidate_edges = parent * NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parent]
        )
        unique_edges, first_indices, edge_indices = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_edges - root[children] * NUM_DISTANCES
        still_pending = pending != children[edge_indices]
        pending = pending[still_pending]
        parent = children[edge_indices][still_pending]
    return edges


def search(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of probes and fingerprints within `radius` of each other; `tree_ids` gives each probe's tree.

    At a node with Hamming distance d from the probe, the triangle inequality prunes all edges outside
    [d - radius, d + radius].
    """
    children = np.flatnonzero(edges != NO_EDGE)
    keys = (
        edges[children]
        + offsets[offsets_to_segment_ids(offsets)[children]] * NUM_DISTANCES
    )
    order = np.argsort(keys)
    keys, children = keys[order], children[order]

    stack = [(np.arange(len(probes)), offsets[tree_ids])]
    while stack:
        probe, node = stack.pop()
        if len(probe) > FRONTIER:
            stack.append((probe[FRONTIER:], node[FRONTIER:]))
            probe, node = probe[:FRONTIER], node[:FRONTIER]
        distance = hamming_distance(probes[probe], fingerprints[node])
        yield probe[distance <= radius], node[distance <= radius]
        starts = np.searchsorted(
            keys, node * NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        counts = (
            np.searchsorted(
                keys,
                node * NUM_DISTANCES + np.minimum(distance + radius, NUM_DISTANCES - 1),
                "right",
            )
            - starts
        )
        if counts.any():
            stack.append(
                (np.repeat(probe, counts), children[concat_ranges(starts, counts)])
            )
