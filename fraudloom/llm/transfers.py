"""Plan data transfers from old shards to new shards by solving a minimum-cost flow problem over the shard sizes."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple


class Transfer(NamedTuple):
    """An assignment of ``size`` bytes from shard ``old`` to shard ``new``. If the two are the same, no data moves."""

    old: int
    new: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda shard: None,
    price: Callable[[Hashable, Hashable], int] = lambda from_zone, to_zone: 1,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit the old shards into new shards 0, 1, ... with the given capacities.

    Bytes that stay in place are free, and each moved byte costs the positive ``price`` between the two shards' zones.
    By default all moves cost the same, which minimises the bytes moved. Moves are routed through one hub per zone to
    keep the network size linear in the number of shards. Each old shard's in-place transfer is listed first.
    """
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit into shards of {sum(capacities)} bytes in all"
        )
    network = _FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        network.add(("old", shard), ("leaving", zone_of(shard)), size)
    for shard, capacity in enumerate(capacities):
        network.add(("old", shard), ("new", shard), capacity)
        network.add(("arriving", zone_of(shard)), ("new", shard), capacity)
        network.add(("new", shard), "sink", capacity)
    for from_zone in dict.fromkeys(map(zone_of, sorted(sizes))):
        for to_zone in dict.fromkeys(map(zone_of, range(len(capacities)))):
            network.add(
                ("leaving", from_zone),
                ("arriving", to_zone),
                total_bytes,
                price(from_zone, to_zone),
            )
    network.saturate("source", "sink")
    transfers = [
        Transfer(path[0][1], path[-2][1], size)
        for path, size in network.paths("source", "sink")
    ]
    return sorted(
        transfers,
        key=lambda transfer: (transfer.old, transfer.new != transfer.old, transfer.new),
    )


class _FlowNetwork:
    """A flow network. Each forward arc (even index) is followed by its reverse, whose residual capacity is the flow."""

    def __init__(self) -> None:
        self._heads: list[Hashable] = []
        self._spare: list[int] = []
        self._costs: list[int] = []
        self._leaving: dict[Hashable, list[int]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        self._leaving[tail].append(len(self._heads))
        self._leaving[head].append(len(self._heads) + 1)
        self._heads += [head, tail]
        self._spare += [capacity, 0]
        self._costs += [cost, -cost]

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow by saturating all shortest augmenting paths until none remain."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._leaving[node]
                    if distances.get(self._heads[arc]) == self._via(distance, arc)
                ]
                for node, distance in distances.items()
            }
            for arcs, flow in self._drain(admissible_arcs, self._spare, source, sink):
                for arc in arcs:
                    self._spare[arc ^ 1] += flow

    def paths(self, source: Hashable, sink: Hashable) -> Iterator[tuple[list, int]]:
        """Decompose the flow into paths, yielding each path's nodes (excluding the source) and its flow."""
        flows = [
            0 if arc % 2 else self._spare[arc ^ 1] for arc in range(len(self._heads))
        ]
        for arcs, flow in self._drain(self._leaving, flows, source, sink):
            yield [self._heads[arc] for arc in arcs], flow

    def _via(self, distance: tuple[int, int], arc: int) -> tuple[int, int]:
        return distance[0] + self._costs[arc], distance[1] + 1

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Run Bellman-Ford on cost, breaking ties by hop count so that the shortest-path graph is acyclic."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in self._leaving[node]:
                head = self._heads[arc]
                distance = self._via(distances[node], arc)
                if self._spare[arc] and (
                    head not in distances or distance < distances[head]
                ):
                    distances[head] = distance
                    queue.append(head)
        return distances

    def _drain(
        self,
        adjacency: Mapping[Hashable, list[int]],
        residuals: list[int],
        source: Hashable,
        sink: Hashable,
    ) -> Iterator[tuple[list[int], int]]:
        """Yield the paths of a blocking flow, updating ``residuals`` in place and pruning saturated or dead-end arcs."""
        remaining_arcs = defaultdict(
            deque, {node: deque(arcs) for node, arcs in adjacency.items()}
        )
        path: list[int] = []
        while path or remaining_arcs[source]:
            node = self._heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residuals[arc] for arc in path)
                for arc in path:
                    residuals[arc] -= bottleneck
                yield path, bottleneck
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[self._heads[path.pop() ^ 1]].popleft()
            elif residuals[remaining_arcs[node][0]]:
                path.append(remaining_arcs[node][0])
            else:
                remaining_arcs[node].popleft()
