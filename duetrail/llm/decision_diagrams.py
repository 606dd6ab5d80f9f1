"""Count-weighted decision diagrams of filter failure combinations, built within a single task.

A diagram has one level per filter. A node represents the documents that reach it, and has one
child for those that pass its filter and one for those that fail. Terminals hold counts, and
identical nodes are shared. Two adjacent levels can be swapped without modifying any other (Rudell,
"Dynamic Variable Ordering for Ordered Binary Decision Diagrams", 1993).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from operator import add
from typing import NamedTuple

Counts = tuple[int, ...]

# Id of the node that no document reaches, at every level.
EMPTY_NODE = 0


class FilterStep(NamedTuple):
    """Counts of the documents that a `filter` keeps and removes, out of those that reach it."""

    filter: int
    kept: Counts
    removed: Counts


def iter_adjacent_swaps(n_levels: int) -> Iterator[int]:
    """Yield the n! - 1 levels to swap with their successor to enumerate every permutation.

    This is the Steinhaus-Johnson-Trotter sequence: the last item sweeps back and forth, and the
    others advance one step in their own sequence whenever it changes direction.
    """
    if n_levels < 2:
        return
    sweep = range(n_levels - 2, -1, -1)
    is_in_front = True
    yield from sweep
    for level in iter_adjacent_swaps(n_levels - 1):
        yield level + is_in_front
        sweep, is_in_front = sweep[::-1], not is_in_front
        yield from sweep


class DecisionDiagram:
    """Decision diagram over counts keyed by failure mask, where bit i is set if filter i fails."""

    def __init__(self, n_filters: int, counts: Mapping[int, Counts]):
        self.order = list(range(n_filters))
        terminals = {(0,) * len(next(iter(counts.values()))): EMPTY_NODE}
        nodes = {
            mask: terminals.setdefault(weight, len(terminals))
            for mask, weight in counts.items()
        }
        self._children: list[list[tuple[int, int]]] = [[] for _ in self.order]
        self._weights: list[list[Counts]] = [*([] for _ in self.order), list(terminals)]
        for level in reversed(self.order):
            bit, unique_table, child_nodes = (
                1 << level,
                {(EMPTY_NODE, EMPTY_NODE): EMPTY_NODE},
                nodes,
            )
            masks = {mask % bit for mask in child_nodes}
            pairs = {
                m: (
                    child_nodes.get(m, EMPTY_NODE),
                    child_nodes.get(m | bit, EMPTY_NODE),
                )
                for m in masks
            }
            nodes = {
                mask: unique_table.setdefault(pair, len(unique_table))
                for mask, pair in pairs.items()
            }
            self._set_level(level, list(unique_table))
        self._root = nodes[0]

    def _set_level(self, level: int, children: list[tuple[int, int]]) -> None:
        child_weights, self._children[level] = self._weights[level + 1], children
        self._weights[level] = [
            tuple(map(add, child_weights[passed], child_weights[failed]))
            for passed, failed in children
        ]

    @property
    def n_nodes(self) -> int:
        """Number of non-terminal nodes reached by at least one document."""
        return sum(len(nodes) - 1 for nodes in self._children)

    def swap(self, level: int) -> None:
        """Swap `level` with the next level. The nodes at `level` keep their ids and weights."""
        next_level = self._children[level + 1]
        unique_table = {(EMPTY_NODE, EMPTY_NODE): EMPTY_NODE}
        self._children[level] = [
            tuple(
                unique_table.setdefault(pair, len(unique_table))
                for pair in zip(next_level[passed], next_level[failed])
            )
            for passed, failed in self._children[level]
        ]
        self._set_level(level + 1, list(unique_table))
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def all_pass_path(self) -> list[FilterStep]:
        """Return one step per filter, applying the filters in the current order."""
        node, steps = self._root, []
        for filter_id, children, weights in zip(
            self.order, self._children, self._weights[1:]
        ):
            node, fail_node = children[node]
            steps.append(FilterStep(filter_id, weights[node], weights[fail_node]))
        return steps

    def paths_of_all_orders(self) -> Iterator[list[FilterStep]]:
        """Yield the `all_pass_path` of every permutation, each one swap from the previous one."""
        yield self.all_pass_path()
        for level in iter_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield self.all_pass_path()
