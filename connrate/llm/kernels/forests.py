"""Vectorized union-find over edge arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LINKS_SCHEMA = "node bigint, parent bigint"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of linked indices. ``roots`` maps each index to the smallest in its set."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its connected component."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return build_root_links(
        nodes, union_sets(np.arange(len(nodes)), *np.split(indices, 2))
    )


def build_root_links(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return a link from each non-root node to the root of its set."""
    non_root = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[non_root], nodes[roots[non_root]]], ["node", "parent"]
    )
