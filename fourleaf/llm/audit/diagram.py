"""A count-weighted decision diagram over filter failure bitmasks, with in-place variable reordering.

Each level tests whether a row fails one filter, and each node stores the total counts of the rows below it. Identical
subdiagrams are shared, including the empty one, so the size depends on the masks that actually occur. Swapping two
adjacent levels rebuilds only the lower one.
(Rudell, "Dynamic variable ordering for ordered binary decision diagrams", 1993.)
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterator, Mapping
from operator import add
from typing import NamedTuple

# The total row count, followed by the count of rows matching each additional condition.
MaskCounts = tuple[int, ...]

_EMPTY_NODE = 0


class DiagramNode(NamedTuple):
    """Child node indices in the next level, for the rows that pass and the rows that fail this level's filter."""

    passing: int = _EMPTY_NODE
    failing: int = _EMPTY_NODE


class FilterStep(NamedTuple):
    """Row counts for one `filter` at its position in an order.

    `kept` rows remain after the step and `removed` rows are dropped by it. `redundant` rows fail the filter but were
    removed earlier, and `unique_fails` rows fail only this filter.
    """

    filter: int
    kept: int
    removed: MaskCounts
    redundant: int
    unique_fails: int


def _get_or_add_node(node_indices: dict, node: Hashable) -> int:
    """Return the node's index in the level being built, adding the node if no equal one exists."""
    return node_indices.setdefault(node, len(node_indices))


class FilterDecisionDiagram:
    """Diagram of `counts` keyed by mask, with bit i set if filter i fails. `order` lists the filters root first."""

    def __init__(self, counts: Mapping[int, MaskCounts], n_filters: int):
        self.order = list(range(n_filters))
        terminals = {(0,) * max(map(len, counts.values())): _EMPTY_NODE}
        node_by_mask = {
            mask: _get_or_add_node(terminals, weight) for mask, weight in counts.items()
        }
        self._nodes: dict[int, list[DiagramNode]] = {}
        self._weights: dict[int, list[MaskCounts]] = {n_filters: list(terminals)}
        for level in reversed(self.order):
            nodes, bit = {DiagramNode(): _EMPTY_NODE}, 1 << level
            node_by_mask = {
                prefix: _get_or_add_node(
                    nodes,
                    DiagramNode(
                        node_by_mask.get(prefix, _EMPTY_NODE),
                        node_by_mask.get(prefix | bit, _EMPTY_NODE),
                    ),
                )
                for prefix in {mask & ~bit for mask in node_by_mask}
            }
            self._set_level(level, list(nodes))
        self._root = node_by_mask[0]

    def _set_level(self, level: int, nodes: list[DiagramNode]) -> None:
        child_weights, self._nodes[level] = self._weights[level + 1], nodes
        self._weights[level] = [
            tuple(map(add, child_weights[passing], child_weights[failing]))
            for passing, failing in nodes
        ]

    def size(self) -> int:
        """Return the number of non-empty decision nodes."""
        return sum(len(nodes) - 1 for nodes in self._nodes.values())

    def swap(self, level: int) -> None:
        """Swap the filters at `level` and `level + 1`. The upper nodes keep their indices and weights."""
        old_lower = self._nodes[level + 1]
        new_lower = {DiagramNode(): _EMPTY_NODE}
        self._nodes[level] = [
            DiagramNode(
                *(
                    _get_or_add_node(new_lower, DiagramNode(*children))
                    for children in zip(old_lower[passing], old_lower[failing])
                )
            )
            for passing, failing in self._nodes[level]
        ]
        self._set_level(level + 1, list(new_lower))
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def _passing_the_rest(self, start_level: int, node: int) -> int:
        for level in range(start_level, len(self.order)):
            node = self._nodes[level][node].passing
        return self._weights[len(self.order)][node][0]

    def steps(self) -> Iterator[FilterStep]:
        """Yield the steps of the current order along the all-passing path. Each failing branch is a step's removals."""
        node, removed_path_counts = self._root, Counter()
        for level, filter_index in enumerate(self.order):
            nodes = self._nodes[level]
            weights = self._weights[level + 1]
            node, failing_node = nodes[node]
            redundant = 0
            next_path_counts = Counter([failing_node])
            for removed_node, n_paths in removed_path_counts.items():
                redundant += n_paths * weights[nodes[removed_node].failing][0]
                for child in nodes[removed_node]:
                    next_path_counts[child] += n_paths
            removed_path_counts = next_path_counts
            yield FilterStep(
                filter_index,
                weights[node][0],
                weights[failing_node],
                redundant,
                self._passing_the_rest(level + 1, failing_node),
            )

    def steps_of_all_orders(self) -> Iterator[list[FilterStep]]:
        """Yield the steps of every filter order. Consecutive orders differ by one adjacent swap."""
        yield list(self.steps())
        for level in iter_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield list(self.steps())


def iter_adjacent_swaps(n: int) -> Iterator[int]:
    """Yield the positions of the n! - 1 adjacent swaps that enumerate all permutations (Steinhaus-Johnson-Trotter).

    The last item sweeps from end to end, with one swap among the remaining items between consecutive sweeps.
    """
    if n < 2:
        return
    sweep = range(n - 1)[::-1]
    yield from sweep
    for n_sweeps, position in enumerate(iter_adjacent_swaps(n - 1), 1):
        yield position + n_sweeps % 2
        yield from (sweep := sweep[::-1])
