"""Plan data transfers between shards as a minimum-cost flow problem.

The network has one node per shard and per zone, and a few arcs per node, so it scales with the
number of shards rather than the data volume. A byte costs 0 to leave in place, 1 to move within a
zone and 3 to move across zones. The minimum-cost flow therefore minimizes the total bytes moved,
and then the cross-zone traffic.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

SOURCE = "source"
SINK = "sink"
BACKBONE = "backbone"


class Transfer(NamedTuple):
    """A transfer of `n_bytes` from shard `source` to shard `target`."""

    source: int
    target: int
    n_bytes: int


@dataclass(eq=False)
class Arc:
    """An arc with residual capacity `room`. Its flow is the residual capacity of `reverse`."""

    head: Hashable
    room: int
    cost: int
    reverse: "Arc" = field(init=False, repr=False)


class MinCostFlowNetwork:
    """A minimum-cost flow network solved by successive shortest paths."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> Arc:
        """Add an arc and return it."""
        arc = Arc(head, capacity, cost)
        reverse = Arc(tail, 0, -cost)
        arc.reverse, reverse.reverse = reverse, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse)
        return arc

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, length) from the source to each node in the residual graph."""
        distances = {SOURCE: (0, 0)}
        queue = deque([SOURCE])
        while queue:
            node = queue.popleft()
            cost, length = distances[node]
            for arc in self._arcs[node]:
                candidate = (cost + arc.cost, length + 1)
                if arc.room and (
                    arc.head not in distances or candidate < distances[arc.head]
                ):
                    distances[arc.head] = candidate
                    queue.append(arc.head)
        return distances

    def _push(
        self, node: Hashable, limit: int, admissible_arcs: dict[Hashable, list[Arc]]
    ) -> int:
        """Push up to `limit` units of flow from `node` to the sink, pruning exhausted arcs."""
        if node == SINK:
            return limit
        total_flow, arcs = 0, admissible_arcs[node]
        while arcs and total_flow < limit:
            arc = arcs[-1]
            flow = self._push(
                arc.head, min(arc.room, limit - total_flow), admissible_arcs
            )
            arc.room -= flow
            arc.reverse.room += flow
            total_flow += flow
            if total_flow < limit:
                arcs.pop()
        return total_flow

    def fill(self) -> None:
        """Compute the minimum-cost maximum flow from the source to the sink, in place."""
        while SINK in (distances := self._distances()):
            admissible_arcs = {
                node: [
                    arc
                    for arc in reversed(self._arcs[node])
                    if arc.room and distances[arc.head] == (cost + arc.cost, length + 1)
                ]
                for node, (cost, length) in distances.items()
            }
            self._push(
                SOURCE, sum(arc.room for arc in self._arcs[SOURCE]), admissible_arcs
            )


def even_capacities(n_bytes: int, n_shards: int) -> dict[int, int]:
    """Split `n_bytes` into capacities for `n_shards` zero-indexed shards, differing by at most 1."""
    base_capacity, remainder = divmod(n_bytes, n_shards)
    return {shard: base_capacity + (shard < remainder) for shard in range(n_shards)}


def _match_transfers(senders: Counter, receivers: Counter) -> list[Transfer]:
    """Greedily match senders to receivers, leaving only the unmatched bytes in the counters."""
    transfers = []
    while senders and receivers:
        (source, supply), (target, demand) = senders.popitem(), receivers.popitem()
        transfers.append(Transfer(source, target, min(supply, demand)))
        if supply > demand:
            senders[source] = supply - demand
        elif demand > supply:
            receivers[target] = demand - supply
    return transfers


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that bring every shard in `sizes` within its capacity.

    A shard missing from `capacities` is drained. `zones` optionally maps shards to racks or regions.
    """
    total = sum(sizes.values())
    if sum(capacities.values()) < total:
        raise ValueError(f"the shards can't hold {total} bytes")
    network = MinCostFlowNetwork()
    shards_by_zone = defaultdict(list)
    for shard in sorted({*sizes, *capacities}):
        zone = ("zone", (zones or {}).get(shard))
        network.connect(SOURCE, shard, sizes.get(shard, 0))
        network.connect(shard, SINK, capacities.get(shard, 0))
        arcs = network.connect(shard, zone, total, cost=1), network.connect(
            zone, shard, total
        )
        shards_by_zone[zone].append((shard, *arcs))
    for zone in shards_by_zone:
        network.connect(zone, BACKBONE, total, cost=1)
        network.connect(BACKBONE, zone, total, cost=1)
    network.fill()

    transfers = []
    cross_zone_senders = Counter()
    cross_zone_receivers = Counter()
    for shards in shards_by_zone.values():
        senders = +Counter(
            {shard: out_arc.reverse.room for shard, out_arc, _ in shards}
        )
        receivers = +Counter(
            {shard: in_arc.reverse.room for shard, _, in_arc in shards}
        )
        transfers += _match_transfers(senders, receivers)
        cross_zone_senders.update(senders)
        cross_zone_receivers.update(receivers)
    return sorted(
        transfers + _match_transfers(cross_zone_senders, cross_zone_receivers)
    )
