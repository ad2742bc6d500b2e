"""Minimum-cost binary labelling using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Assign each node a boolean label, minimizing the total cost.

    A node costs the absolute value of its score if it is positive and labelled false, or negative and
    labelled true. An edge ``(a, b, cost)`` adds its cost if its endpoints get different labels.
    Scores become capacities from the source or to the sink, so after computing the maximum flow
    (Dinic's algorithm), the true nodes are those reachable from the source in the residual graph.
    Ties are broken in favour of the labelling with the fewest true nodes.
    """
    source, sink = len(scores), len(scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    terminal_edges = [
        (node, source if score > 0 else sink, abs(score))
        for node, score in enumerate(scores)
    ]
    for a, b, capacity in [*terminal_edges, *edges]:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while sink in (level_graph := _build_level_graph(residual, source, sink)):
        _push_blocking_flow(residual, level_graph, source, sink)
    return [node in level_graph for node in range(source)]


def _build_level_graph(
    residual: list[dict[int, int]], source: int, sink: int
) -> dict[int, list[int]]:
    """Map each node reachable from the source to its neighbours in the next BFS level."""
    level = {source: 0}
    queue = [source]
    level_graph = {}
    for node in queue:
        level_graph[node] = []
        for neighbour, capacity in residual[node].items() if node != sink else ():
            if capacity and neighbour not in level:
                level[neighbour] = level[node] + 1
                queue.append(neighbour)
            if capacity and level[neighbour] > level[node]:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
    source: int,
    sink: int,
) -> None:
    """Push flow along shortest augmenting paths until each has a saturated edge."""
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:]))
            flow = min(residual[a][b] for a, b in edges)
            for a, b in edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
