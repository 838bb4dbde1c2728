"""Allocate tokens from document groups to sources by solving a minimum-cost flow problem.

A pattern is the set of sources that a document belongs to. Tokens flow from a pattern to any of its
sources, up to the source's quota. A pattern's tokens can be used once per epoch, and each epoch
costs more than the previous one, so repetition is spread as evenly as the overlaps allow.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Split `total` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        amount = min(
            remaining * active_weights[source] / remaining_weight, caps[source]
        )
        targets[source] = float(amount)
        remaining = remaining - amount
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def route_tokens(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the min-cost max-flow as the number of tokens each pattern sends to each source.

    Uses successive shortest paths. Only the edge into a pattern has a cost (that of its epoch), so
    all shortest paths start in the earliest epoch that can still reach an unfilled quota. The
    result is therefore optimal for any increasing sequence of epoch costs.
    """
    network = _FlowNetwork(sizes, quotas)
    for _ in range(max_epochs):
        for pattern in sorted(sizes, key=len):
            available = sizes[pattern]
            while available and (sent := network.augment(pattern, available)):
                available -= sent
    return network.flow


class _FlowNetwork:
    def __init__(
        self, sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int]
    ):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._unfilled = dict(quotas)
        self._givers: dict[Source, list[SourcePattern]] = defaultdict(list)
        self._blocked: set[Source] = set()
        for pattern in sizes:
            for source in pattern:
                self._givers[source].append(pattern)

    def augment(self, start: SourcePattern, available: int) -> int:
        """Push tokens from `start` along one augmenting path and return the amount pushed."""
        end, path = self._path(start)
        if not path:
            return 0
        residuals = (
            self.flow[pattern][old_source]
            for pattern, old_source, _ in path
            if pattern != start
        )
        amount = min(available, self._unfilled[end], *residuals)
        for pattern, old_source, new_source in path:
            self.flow[pattern][new_source] += amount
            if pattern != start:
                self.flow[pattern][old_source] -= amount
        self._unfilled[end] -= amount
        return amount

    def _path(
        self, start: SourcePattern
    ) -> tuple[Source, list[tuple[SourcePattern, Source, Source]]]:
        """Find the nearest source with an unfilled quota by breadth-first search.

        Returns that source and the augmenting path as (pattern, old source, new source) steps.
        """
        paths = {
            source: [(start, source, source)]
            for source in start
            if source not in self._blocked
        }
        queue = deque(paths)
        while queue:
            old_source = queue.popleft()
            if self._unfilled[old_source]:
                return old_source, paths[old_source]
            for pattern in (
                supplier
                for supplier in self._givers[old_source]
                if self.flow[supplier][old_source]
            ):
                for new_source in pattern:
                    if new_source not in paths and new_source not in self._blocked:
                        paths[new_source] = [
                            *paths[old_source],
                            (pattern, old_source, new_source),
                        ]
                        queue.append(new_source)
        # These sources can never reach an unfilled quota again, so skip them in later searches.
        self._blocked.update(paths)
        return None, []
