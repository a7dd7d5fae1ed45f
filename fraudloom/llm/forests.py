"""Union-find over the edges found by one task, so the task can emit a spanning forest instead of every edge."""

import numpy as np
import pyarrow as pa


class UnionFind:
    """Disjoint sets over the distinct row ``labels``. ``nodes`` maps each row to its index in the sorted labels.

    ``roots`` always maps each node to the smallest node in its set.
    """

    def __init__(self, labels: np.ndarray) -> None:
        self.labels, self.nodes = np.unique(labels, return_inverse=True)
        self.roots = np.arange(len(self.labels))

    def unite(self, left_nodes: np.ndarray, right_nodes: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        roots = self.roots
        while (is_disjoint := roots[left_nodes] != roots[right_nodes]).any():
            left_nodes = roots[left_nodes[is_disjoint]]
            right_nodes = roots[right_nodes[is_disjoint]]
            np.minimum.at(
                roots,
                np.maximum(left_nodes, right_nodes),
                np.minimum(left_nodes, right_nodes),
            )
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots[:] = grandparents

    def links(self, *column_names: str) -> pa.Table:
        """Return a two-column table mapping each non-root label to the smallest label in its set."""
        is_non_root = self.roots != np.arange(len(self.roots))
        return pa.table(
            [self.labels[is_non_root], self.labels[self.roots[is_non_root]]],
            names=list(column_names),
        )
