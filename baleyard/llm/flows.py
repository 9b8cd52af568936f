"""Plan transfers that rebalance shards within their capacities by solving a minimum-cost flow problem.

The network has a few nodes per shard regardless of row count, so it is solved on the driver.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transfer(NamedTuple):
    source: int
    target: int
    n_bytes: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    reverse: "_Arc | None" = None


def min_cost_flow(
    arcs: Mapping[tuple[Hashable, Hashable], tuple[int, int]],
    source: Hashable,
    sink: Hashable,
) -> dict[tuple[Hashable, Hashable], int]:
    """Compute the minimum-cost maximum flow, given each arc's capacity and nonnegative cost.

    Each phase computes distances from the source, then pushes a blocking flow along the shortest paths.
    """
    residual_graph = defaultdict(list)
    forward_arcs = {}
    for (tail, head), (capacity, cost) in arcs.items():
        arc = forward_arcs[tail, head] = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        residual_graph[tail].append(arc)
        residual_graph[head].append(arc.reverse)
    while sink in (distances := _shortest_distances(residual_graph, source)):
        admissible_arcs = {
            node: [
                a
                for a in reversed(residual_graph[node])
                if distances.get(a.head) == (cost + a.cost, hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        _push_blocking_flow(admissible_arcs, source, sink)
    return {endpoints: arc.reverse.room for endpoints, arc in forward_arcs.items()}


def _shortest_distances(
    residual_graph: Mapping[Hashable, list[_Arc]], source: Hashable
) -> dict[Hashable, tuple[int, int]]:
    """Return the minimum (cost, hops) to each node. Breaking ties by hops keeps shortest paths acyclic."""
    distances = {source: (0, 0)}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        cost, hops = distances[node]
        for arc in residual_graph[node]:
            if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                arc.head, (math.inf, 0)
            ):
                distances[arc.head] = (cost + arc.cost, hops + 1)
                queue.append(arc.head)
    return distances


def _push_blocking_flow(
    admissible_arcs: Mapping[Hashable, list[_Arc]], source: Hashable, sink: Hashable
) -> None:
    """Push flow along the admissible arcs until no augmenting path remains."""
    path: list[_Arc] = []
    while admissible_arcs[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.reverse.room += bottleneck
            path.clear()
        elif not admissible_arcs[node]:
            admissible_arcs[path.pop().reverse.head].pop()
        elif admissible_arcs[node][-1].room:
            path.append(admissible_arcs[node][-1])
        else:
            admissible_arcs[node].pop()


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Assign all bytes of the existing shards to target shards. Self-transfers represent data left in place.

    Minimizes total bytes moved first, then bytes moved across ``zones``. Shards with no entry in
    ``capacities`` are drained.
    """
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes don't fit into a capacity of {sum(capacities)}"
        )
    zone_nodes = {
        shard: ("zone", (zones or {}).get(shard, ""))
        for shard in {*sizes, *range(len(capacities))}
    }
    arcs = {}
    for shard, size in sorted(sizes.items()):
        arcs["source", ("old", shard)] = (size, 0)
        arcs[("old", shard), ("new", shard)] = (size, 0)
        arcs[("old", shard), zone_nodes[shard]] = (size, 2)
    for shard, capacity in enumerate(capacities):
        arcs[zone_nodes[shard], ("new", shard)] = (capacity, 0)
        arcs[("new", shard), "sink"] = (capacity, 0)
    for zone_node in sorted(set(zone_nodes.values())):
        arcs[zone_node, "backbone"], arcs["backbone", zone_node] = (total_bytes, 1), (
            total_bytes,
            0,
        )
    flow = min_cost_flow(arcs, "source", "sink")

    transfers = [
        Transfer(shard, shard, flow[("old", shard), ("new", shard)])
        for shard in sorted(sizes)
    ]
    supply = {shard: flow[("old", shard), zone_nodes[shard]] for shard in sorted(sizes)}
    demand = {
        shard: flow[zone_nodes[shard], ("new", shard)]
        for shard in range(len(capacities))
    }
    shards_by_zone = defaultdict(list)
    for shard in sorted(zone_nodes):
        shards_by_zone[zone_nodes[shard]].append(shard)
    for shards in (*shards_by_zone.values(), sorted(zone_nodes)):
        transfers += _match_transfers(shards, supply, demand)
    return [transfer for transfer in transfers if transfer.n_bytes]


def _match_transfers(
    shards: Iterable[int], supply: dict[int, int], demand: dict[int, int]
) -> Iterator[Transfer]:
    """Match sources to targets among ``shards`` in order, decrementing ``supply`` and ``demand`` in place."""
    targets = deque(shard for shard in shards if demand.get(shard))
    for source in shards:
        while supply.get(source) and targets:
            n_bytes = min(supply[source], demand[targets[0]])
            yield Transfer(source, targets[0], n_bytes)
            supply[source] -= n_bytes
            demand[targets[0]] -= n_bytes
            if not demand[targets[0]]:
                targets.popleft()
