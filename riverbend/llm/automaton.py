"""Suffix automata: the smallest automata that accept every substring of some sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """States are numbers, 0 being the start.

    ``edges`` are the transitions of each state, ``longest`` the length of the
    longest substring that leads to it, and ``link`` the state of the longest
    suffix of that substring which occurs in more places (-1 for the start).
    """

    edges: list[dict[Hashable, int]] = field(default_factory=lambda: [{}])
    longest: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])

    def add(self, sequence: Iterable[Hashable]) -> None:
        """Make every substring of ``sequence`` known as well."""
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, edges: dict[Hashable, int], longest: int, link: int) -> int:
        self.edges.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.edges) - 1

    def _reach(self, state: int, symbol: Hashable) -> int:
        """The state for the longest string of ``state`` followed by ``symbol``,
        parted from longer strings if need be."""
        target, length = self.edges[state][symbol], self.longest[state] + 1
        if self.longest[target] == length:
            return target
        part = self._state(dict(self.edges[target]), length, self.link[target])
        self.link[target] = part
        while state >= 0 and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.edges[last]:
            return self._reach(last, symbol)
        new = self._state({}, self.longest[last] + 1, 0)
        state = last
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._reach(state, symbol)
        return new
