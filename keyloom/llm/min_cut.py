"""Minimum s-t cut for minimum-cost binary labelling of small graphs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest set of nodes on the source side of a minimum cut.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge
    from the node to the sink. An edge ``(a, b, capacity)`` gives the cost of separating two nodes.

    Flow is pushed from each node in turn along shortest augmenting paths. If a search cannot reach
    the sink, the nodes it visited are on the source side and later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            if path := _find_augmenting_path(start, excess, residual, source_side):
                path_edges = list(pairwise(path))
                flow = min(
                    excess[start],
                    -excess[path[-1]],
                    *(residual[a][b] for a, b in path_edges),
                )
                excess[start] -= flow
                excess[path[-1]] += flow
                for a, b in path_edges:
                    residual[a][b] -= flow
                    residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], source_side: set[int]
) -> list[int]:
    """Find a shortest augmenting path by BFS; on failure, add visited nodes to ``source_side``."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            path = [node]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            return path[::-1]
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and neighbour not in source_side
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    source_side.update(queue)
    return []
