"""Allocate a data mix's token budget across sources that may share documents."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None

# The sources that a document belongs to, in order.
SourcePattern = tuple[Source, ...]

# Segments per epoch in the piecewise-linear approximation of the convex repetition cost.
STEPS_PER_EPOCH = 16


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate the budget by weight, redistributing any excess over a cap to the other sources."""
    targets = dict.fromkeys(caps, 0.0)
    active_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = float(
            min(budget * weights[source] / remaining_weight, caps[source])
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def route_tokens(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Compute the tokens each pattern supplies to each of its sources as a min-cost max-flow.

    Using a pattern's tokens r times costs r squared per token, so repetition is spread as evenly
    as the quotas allow. This is the only cost, which simplifies successive shortest paths: supply
    is added in steps, cheapest first, and flow is augmented as far as possible at each step. Some
    quotas remain unmet if the sources overlap too much to satisfy them all.
    """
    demand = dict(quotas)
    inflow: dict[Source, dict[SourcePattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    outflow = dict.fromkeys(sizes, 0)
    saturated: set[Source] = set()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            while supply := size * step // STEPS_PER_EPOCH - outflow[pattern]:
                path = _find_augmenting_path(pattern, inflow, demand, saturated)
                if not path:
                    break
                reverse_edges = [
                    (supplier, source) for (_, source), (supplier, _) in pairwise(path)
                ]
                flow = min(
                    supply,
                    demand[path[-1][1]],
                    *(inflow[s][p] for p, s in reverse_edges),
                )
                for supplier, source in path:
                    inflow[source][supplier] += flow
                for supplier, source in reverse_edges:
                    inflow[source][supplier] -= flow
                outflow[pattern] += flow
                demand[path[-1][1]] -= flow
    return {
        pattern: {source: inflow[source][pattern] for source in pattern}
        for pattern in sizes
    }


def _find_augmenting_path(
    start: SourcePattern,
    inflow: Mapping[Source, Mapping[SourcePattern, int]],
    demand: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[SourcePattern, Source]]:
    """Find an augmenting path to a source with unmet demand using breadth-first search.

    Returns the forward (pattern, source) edges, each freeing supply for the next, or an empty list
    if there is no path. Sources that cannot reach unmet demand never will, so they are added to
    ``saturated``.
    """
    paths = {source: [(start, source)] for source in start if source not in saturated}
    queue = deque(paths)
    for source in paths:
        if demand[source]:
            return paths[source]
    while queue:
        source = queue.popleft()
        for supplier, flow in inflow[source].items():
            for neighbour in supplier if flow else ():
                if neighbour not in paths and neighbour not in saturated:
                    paths[neighbour] = [*paths[source], (supplier, neighbour)]
                    if demand[neighbour]:
                        return paths[neighbour]
                    queue.append(neighbour)
    saturated.update(paths)
    return []
