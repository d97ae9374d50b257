"""Hierarchical softmax trees over the slots that share a cell of a network's output layer.

Selecting one of a cell's n slots takes about log2(n) binary decisions, so the cost per token is
nearly independent of vocabulary size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketmill.llm.batches import (
    sizes_to_offsets,
    sizes_to_group_ids,
    sizes_to_positions,
)


class DecisionPaths(NamedTuple):
    """Concatenated paths: ``nodes`` visited, branches taken (``turns``) and per-slot ``depths``."""

    nodes: np.ndarray
    turns: np.ndarray
    depths: np.ndarray


class SlotTrees:
    """One heap-indexed binary tree per cell, with ``sizes[cell]`` consecutive slots as leaves."""

    def __init__(self, sizes: np.ndarray):
        self.nodes = int(sizes.sum()) - len(sizes)
        self.cells = sizes_to_group_ids(sizes).astype(np.min_scalar_type(len(sizes)))
        self._leaves = (np.repeat(sizes, sizes) + sizes_to_positions(sizes)).astype(
            np.int32
        )
        self._before_root = sizes_to_offsets(sizes - 1) - 1

    @classmethod
    def balanced(cls, weights: np.ndarray, num_cells: int) -> SlotTrees:
        """Build cells of roughly equal total weight, so frequent slots need few or no decisions."""
        cumsum = np.append(0, np.cumsum(weights))
        ends = [0]
        for remaining in range(num_cells, 1, -1):
            start = ends[-1]
            end = np.searchsorted(
                cumsum, cumsum[start] + (cumsum[-1] - cumsum[start]) / remaining
            )
            ends.append(int(np.clip(end, start + 1, len(weights) - remaining + 1)))
        return cls(np.diff([*ends, len(weights)]))

    def paths(self, slots: np.ndarray) -> DecisionPaths:
        """Return the leaf-to-root path of each slot within its cell's tree."""
        leaves = self._leaves.take(slots)
        depths = np.frexp(leaves)[1] - 1
        heap_indices = np.repeat(leaves, depths) >> sizes_to_positions(depths)
        tree_offsets = np.repeat(self._before_root.take(self.cells.take(slots)), depths)
        return DecisionPaths(
            tree_offsets + (heap_indices >> 1), heap_indices & 1, depths
        )
