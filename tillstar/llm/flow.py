"""Plan a data mixture from aggregate counts: compute per-source quotas and allocate tokens to fill them."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]


def capped_targets(
    limits: Mapping[Source, int], weights: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at its limit and redistributing the excess by weight."""
    shares = {
        source: Fraction(weight)
        for source, weight in weights.items()
        if weight > 0 and source in limits
    }
    targets = dict.fromkeys(limits, 0.0)
    remaining_total = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: limits[source] / shares[source]):
        target = min(
            remaining_total * shares[source] / remaining_weight, limits[source]
        )
        targets[source] = float(target)
        remaining_total -= target
        remaining_weight -= shares[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, Counter]:
    """Allocate each pattern's tokens to its sources as a maximum flow with minimum repetition cost.

    Each pattern has one supply arc per epoch, with capacity equal to its size and a cost that increases with
    the epoch. All other arcs have zero cost, so a path's cost is that of its supply arc. The successive shortest
    path algorithm therefore reduces to adding one epoch at a time and augmenting until no path remains. The
    result is optimal for any convex cost.
    """
    flow: dict[Source, Counter] = defaultdict(Counter)
    demand, supply = Counter(quotas), Counter()
    for _ in range(max_epochs):
        supply.update(sizes)
        exhausted: set[Source] = set()
        for pattern in sizes:
            while supply[pattern] and (
                path := _augmenting_path(pattern, flow, demand, exhausted)
            ):
                target = path[-1][1]
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                delta = min(
                    supply[pattern],
                    demand[target],
                    *(flow[source][supplier] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += delta
                for supplier, source in reverse_arcs:
                    flow[source][supplier] -= delta
                supply[pattern] -= delta
                demand[target] -= delta
    return {
        pattern: +Counter({source: flow[source][pattern] for source in pattern})
        for pattern in sizes
    }


def _augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter],
    demand: Counter,
    exhausted: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path of (pattern, source) arcs to a source with unmet demand, using breadth-first search.

    Each pattern after the first reroutes flow away from the previous source. Sources that cannot reach any
    unmet demand are added to `exhausted` and skipped in later searches.
    """
    paths = {source: [(start, source)] for source in start if source not in exhausted}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if demand[source] > 0:
            return paths[source]
        for supplier in +flow[source]:
            for next_source in supplier:
                if next_source not in paths and next_source not in exhausted:
                    paths[next_source] = [*paths[source], (supplier, next_source)]
                    queue.append(next_source)
    exhausted.update(paths)
    return []
