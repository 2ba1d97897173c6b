"""Reducing links before they are shuffled."""

from __future__ import annotations

import numpy as np


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links within one task to one link from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]
