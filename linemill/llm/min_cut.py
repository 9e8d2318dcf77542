"""Binary labelling via minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the boolean node labels that minimize the total cost.

    Labelling node ``i`` false costs ``gains[i]`` more than labelling it true, and an edge
    ``(i, j, weight)`` costs its weight if its endpoints have different labels. Gains become the
    capacities of edges from the source or to the sink. After computing the maximum flow with
    Dinic's algorithm, nodes reachable from the source in the residual graph are labelled true.
    Among minimum-cost labellings, this is the one with the fewest true nodes.
    """
    source, sink = len(gains), len(gains) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]

    def add_edge(u: int, v: int, capacity: int, reverse_capacity: int) -> None:
        residual[u][v] = residual[u].get(v, 0) + capacity
        residual[v][u] = residual[v].get(u, 0) + reverse_capacity

    for node, gain in enumerate(gains):
        add_edge(*((source, node) if gain > 0 else (node, sink)), abs(gain), 0)
    for u, v, weight in edges:
        add_edge(u, v, weight, weight)
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [
            neighbor for neighbor in residual[node] if levels.get(neighbor) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[u][v] for u, v in path_edges)
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
