"""A frequent-pattern tree, or FP-tree (Han, Pei and Yin, 2000): a prefix tree over rows of ordered items."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PatternTree(NamedTuple):
    """An FP-tree storing each node's `entry` (index into the items), `parent` (-1 for roots) and `weight` (row count)."""

    entry: np.ndarray
    parent: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, offsets: np.ndarray, multiplicities: np.ndarray
    ) -> PatternTree:
        """Build the tree from all rows, one level at a time. Row `i` is `items[offsets[i]:offsets[i + 1]]`."""
        entry, parent, weight = np.zeros((3, len(items)), np.int64)
        active_rows = np.arange(len(multiplicities))
        current_nodes = np.full(len(multiplicities), -1)
        lengths = np.diff(offsets)
        n_items = items.max(initial=0) + 1
        n_nodes = 0
        for depth in range(lengths.max(initial=0)):
            active_rows = active_rows[lengths[active_rows] > depth]
            item_indices = offsets[active_rows] + depth
            edge_keys = current_nodes[active_rows] * n_items + items[item_indices]
            _, first_indices, child_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            new_nodes = slice(n_nodes, n_nodes + len(first_indices))
            entry[new_nodes], parent[new_nodes] = (
                item_indices[first_indices],
                current_nodes[active_rows[first_indices]],
            )
            current_nodes[active_rows], n_nodes = (
                n_nodes + child_indices,
                new_nodes.stop,
            )
            np.add.at(weight, current_nodes[active_rows], multiplicities[active_rows])
        return cls(entry[:n_nodes], parent[:n_nodes], weight[:n_nodes])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the node entries, ancestor entries and row counts of all (node, ancestor) pairs.

        Pairs are batched by distance (parents, then grandparents, and so on), so a batch has at most one pair per node.
        """
        nodes = np.arange(len(self.parent))
        ancestors = self.parent
        while (has_ancestor := ancestors >= 0).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield self.entry[nodes], self.entry[ancestors], self.weight[nodes]
            ancestors = self.parent[ancestors]
