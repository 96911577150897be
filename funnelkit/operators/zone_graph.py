"""In-memory algorithms for the bounded subgraph that one task holds: a zone and its boundary."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

Node = tuple[int, str]
AdjacencyList = dict[Node, list[tuple[Node, int]]]

# A *fact* is an edge if it has a source, else an origin if it has an ``origins`` count, else an exit.
FACT_SCHEMA = (
    "from_zone long, from_node string, zone long, node string, hops int, origins long"
)
FACT_COLUMNS = ["from_zone", "from_node", "zone", "node", "hops", "origins"]


class ZoneGraph:
    """An in-memory graph built from one task's facts."""

    def __init__(self, facts: Iterable[tuple]) -> None:
        self.sources: AdjacencyList = defaultdict(list)
        self.targets: AdjacencyList = defaultdict(list)
        self.origins: dict[Node, int] = {}
        self.exits: list[Node] = []
        for from_zone, from_node, zone, name, hops, origin_count in facts:
            node = (zone, name)
            if from_node is not None:
                self.sources[node].append(((from_zone, from_node), hops))
                self.targets[from_zone, from_node].append((node, hops))
            elif origin_count:
                self.origins[node] = origin_count
            else:
                self.exits.append(node)

    def facts(self) -> Iterator[tuple]:
        """Yield the original edges and origins as fact tuples."""
        for node, in_edges in self.sources.items():
            yield from ((*source, *node, hops, None) for source, hops in in_edges)
        yield from (
            (None, None, *node, None, count) for node, count in self.origins.items()
        )


class Condensation:
    """The strongly connected components of a reachable subgraph, numbered in topological order."""

    def __init__(self, graph: ZoneGraph, reachable: Iterable[Node]) -> None:
        self.places = _strongly_connected_components(graph, reachable)
        self._followers = [
            set() for _ in range(max(self.places.values(), default=-1) + 1)
        ]
        for node, component in self.places.items():
            targets = graph.targets.get(node, ())
            self._followers[component].update(
                self.places[target] for target, _ in targets
            )

    def spread(self, bitsets: Mapping[Node, int]) -> Iterator[tuple[int, int]]:
        """Yield each reachable component with the union of the bitsets propagated to it."""
        component_bits = defaultdict(int)
        for node, bits in bitsets.items():
            component_bits[self.places[node]] |= bits
        for component in range(min(component_bits), len(self._followers)):
            if bits := component_bits.get(component):
                yield component, bits
                for successor in self._followers[component]:
                    component_bits[successor] |= bits
                del component_bits[component]


def shortest_distances(
    adjacency: AdjacencyList, initial_distances: Mapping[Node, int]
) -> dict[Node, int]:
    """Return the minimum hops to every reachable node, given ``initial_distances`` (Dijkstra)."""
    queue = sorted((hops, node) for node, hops in initial_distances.items())
    distances = {}
    while queue:
        hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = hops
            for neighbour, weight in adjacency.get(node, ()):
                if neighbour not in distances:
                    heapq.heappush(queue, (hops + weight, neighbour))
    return distances


def _strongly_connected_components(
    graph: ZoneGraph, reachable: Iterable[Node]
) -> dict[Node, int]:
    """Map each node to its strongly connected component, numbered topologically (Kosaraju)."""
    seen = set()
    postorder = []
    stack = [(None, ((node, 0) for node in reachable))]
    while stack:
        if target := next((node for node, _ in stack[-1][1] if node not in seen), None):
            seen.add(target)
            stack.append((target, iter(graph.targets.get(target, ()))))
        else:
            postorder.append(stack.pop()[0])
    components = {}
    for component, root in enumerate(
        node for node in reversed(postorder) if node in seen
    ):
        queue = [root]
        for node in queue:
            if node in seen:
                seen.remove(node)
                components[node] = component
                queue += [source for source, _ in graph.sources.get(node, ())]
    return components
