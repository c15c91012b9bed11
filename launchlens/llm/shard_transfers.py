"""Plan byte transfers between shards as a minimum-cost flow problem. The flow network has two nodes per shard."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

# Cost per byte moved. Bytes that stay in their shard cost nothing.
COST_WITHIN_ZONE, COST_ACROSS_ZONES = 1, 2


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from old shard ``source`` to new shard ``target``; nothing moves if they are equal."""

    source: int
    target: int
    size: int


def min_cost_max_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[int]:
    """Return the flow on each arc, saturating all shortest paths in each phase until no augmenting path remains."""
    # Each arc is followed by its reverse, whose residual capacity is the forward arc's flow.
    residual_arcs = [
        residual_arc
        for arc in arcs
        for residual_arc in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
    ]
    residual_capacity = [arc.capacity for arc in residual_arcs]
    outgoing = defaultdict(list)
    for arc_id, arc in enumerate(residual_arcs):
        outgoing[arc.tail].append(arc_id)

    def find_admissible_arcs() -> dict[Hashable, list[int]]:
        """Return the arcs on lowest-cost paths from the source, keyed by tail. Hop count breaks ties to prevent cycles."""
        distance = {source: (0, 0)}
        queue = deque([source])

        def distance_via(arc_id: int) -> tuple[int, int]:
            cost, hops = distance[residual_arcs[arc_id].tail]
            return cost + residual_arcs[arc_id].cost, hops + 1

        while queue:
            for arc_id in outgoing[queue.popleft()]:
                head = residual_arcs[arc_id].head
                if residual_capacity[arc_id] and (
                    head not in distance or distance_via(arc_id) < distance[head]
                ):
                    distance[head] = distance_via(arc_id)
                    queue.append(head)
        return {
            node: [
                i
                for i in reversed(outgoing[node])
                if residual_capacity[i]
                and distance_via(i) == distance[residual_arcs[i].head]
            ]
            for node in distance
        }

    while sink in (admissible := find_admissible_arcs()):
        path = []
        while path or admissible[source]:
            node = residual_arcs[path[-1]].head if path else source
            if node == sink:
                bottleneck = min(residual_capacity[arc_id] for arc_id in path)
                for arc_id in path:
                    residual_capacity[arc_id] -= bottleneck
                    residual_capacity[arc_id ^ 1] += bottleneck
                path = []
            elif not admissible[node]:
                admissible[residual_arcs[path.pop()].tail].pop()
            elif residual_capacity[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
    return residual_capacity[1::2]


def equal_capacities(total_bytes: int, num_shards: int) -> list[int]:
    """Return shard capacities that differ by at most one byte and sum to ``total_bytes``."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    return [
        total_bytes // num_shards + (shard < total_bytes % num_shards)
        for shard in range(num_shards)
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit the old shards into the new capacities, minimizing bytes moved and cross-zone traffic."""
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities):
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but there are {total_bytes}."
        )
    zone_by_shard = defaultdict(str, zones or {})
    arcs = [Arc("start", ("old", shard), size) for shard, size in sorted(sizes.items())]
    arcs += [
        Arc(("old", shard), ("new", shard), total_bytes)
        for shard in sorted(sizes)
        if shard < len(capacities)
    ]
    arcs += [
        Arc(("old", shard), ("out", zone_by_shard[shard]), total_bytes)
        for shard in sorted(sizes)
    ]
    arcs += [
        Arc(("in", zone_by_shard[shard]), ("new", shard), total_bytes)
        for shard in range(len(capacities))
    ]
    arcs += [
        Arc(("new", shard), "end", capacity)
        for shard, capacity in enumerate(capacities)
    ]
    zone_names = sorted(set(zone_by_shard.values()))
    arcs += [
        Arc(
            ("out", src_zone),
            ("in", dst_zone),
            total_bytes,
            COST_WITHIN_ZONE if src_zone == dst_zone else COST_ACROSS_ZONES,
        )
        for src_zone in zone_names
        for dst_zone in zone_names
    ]

    flows = defaultdict(deque)
    for arc, flow in zip(arcs, min_cost_max_flow(arcs, "start", "end")):
        if flow:
            flows[arc.tail].append((arc.head, flow))
    transfers = []
    # Decompose the flow into paths; each path from an old shard to a new one is a transfer.
    while flows["start"]:
        path = ["start"]
        while path[-1] != "end":
            path.append(flows[path[-1]][0][0])
        size = min(flows[node][0][1] for node in path[:-1])
        for node in path[:-1]:
            head, flow = flows[node].popleft()
            if flow > size:
                flows[node].appendleft((head, flow - size))
        transfers.append(Transfer(path[1][1], path[-2][1], size))
    return transfers
