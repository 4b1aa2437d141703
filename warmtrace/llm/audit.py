"""Minimum-cost path search over state transitions, with ties broken lexicographically by audit trail.

Trails are persistent symbol paths: appending allocates one node and shares the prefix. Paths are compared by finding
their longest common prefix with binary lifting and rolling hashes. Hash matches are then verified against the symbols,
so collisions affect performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

MODULUS = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E687

# (source state, target state, cost, symbols to append to the path)
Transition = tuple[int, int, int, Sequence[int]]


class SymbolPath:
    """A persistent sequence of small integers. ``ancestors[k]`` is the prefix without the last ``2**k`` symbols."""

    __slots__ = ("ancestors", "hash", "length", "modulus", "symbol")

    def __init__(self, modulus: int = MODULUS) -> None:
        """Create an empty path."""
        self.ancestors: list[SymbolPath] = []
        self.hash = 0
        self.length = 0
        self.modulus = modulus
        self.symbol = -1

    def then(self, symbol: int) -> SymbolPath:
        """Return a new path with ``symbol`` appended."""
        child = SymbolPath(self.modulus)
        child.hash, child.length = (
            self.hash * _BASE + symbol + 1
        ) % self.modulus, self.length + 1
        child.symbol, child.ancestors = symbol, [self]
        for level in range(child.length.bit_length() - 1):
            child.ancestors.append(child.ancestors[level].ancestors[level])
        return child

    def prefix(self, length: int) -> SymbolPath:
        """Return the path of the first ``length`` symbols."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def symbols(self) -> list[int]:
        node, reversed_symbols = self, []
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def common_length(self, other: SymbolPath) -> int:
        """Return the length of the longest common prefix of the two paths."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left.hash != right.hash:
            for level in reversed(range(len(left.ancestors))):
                if (
                    level < len(left.ancestors)
                    and left.ancestors[level].hash != right.ancestors[level].hash
                ):
                    left = left.ancestors[level]
                    right = right.ancestors[level]
            left = left.ancestors[0]
            right = right.ancestors[0]
        # Guard against hash collisions by comparing symbols back to a shared node, where the prefixes must be equal.
        length = left.length
        while left.length and left is not right:
            if left.symbol != right.symbol:
                length = left.length - 1
            left = left.ancestors[0]
            right = right.ancestors[0]
        return length

    def __lt__(self, other: SymbolPath) -> bool:
        length = self.common_length(other)
        if length == min(self.length, other.length):
            return self.length < other.length
        return self.prefix(length + 1).symbol < other.prefix(length + 1).symbol


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, tuple[int, SymbolPath]]:
    """Return the minimum ``(cost, path)`` for each state reachable by taking one transition per step.

    Ties keep only the lexicographically smallest path per state. This is correct as long as no path is a proper prefix
    of another after the same number of steps.
    """
    best = {start: (0, SymbolPath())}
    for transitions in steps:
        next_best: dict[int, tuple[int, SymbolPath]] = {}
        for source, target, cost, symbols in transitions:
            if source not in best:
                continue
            total_cost = best[source][0] + cost
            current = next_best.get(target)
            if current is None or total_cost <= current[0]:
                candidate = total_cost, reduce(
                    SymbolPath.then, symbols, best[source][1]
                )
                next_best[target] = (
                    candidate if current is None else min(current, candidate)
                )
        best = next_best
    return best


def compose_transitions(
    steps: Sequence[Iterable[Transition]], n_states: int
) -> list[Transition]:
    """Compose several steps into one whose transitions are the minimum-cost paths between each pair of states.

    Each transition has a single symbol that preserves the sort order of its full path among those from the same
    source state. The symbol modulo ``n_states`` is the target state.
    """
    transitions = []
    for source in range(n_states):
        ranked = sorted(
            find_min_cost_paths(steps, source).items(), key=lambda item: item[1][1]
        )
        transitions += [
            (source, end, cost, [rank * n_states + end])
            for rank, (end, (cost, _)) in enumerate(ranked)
        ]
    return transitions
