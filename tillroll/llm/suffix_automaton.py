"""Generalised suffix automaton that indexes all substrings of its inputs (Blumer et al., 1985)."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

ROOT = 0

_NO_SYMBOL = -1


class SuffixAutomaton:
    """A suffix automaton whose integer states each represent substrings with equal end positions.

    ``depth`` is the length of a state's longest substring. ``link`` is its suffix link: the state
    of the longest suffix that also ends at other positions. Each edge appends one symbol, a
    non-negative integer. There are at most two states and three edges per symbol added. Most states
    have a single edge, which is stored in flat arrays; only branching states get a dictionary.
    """

    def __init__(self) -> None:
        self.link, self.depth = array("i"), array("i")
        self._first_symbol = array("i")
        self._first_target = array("i")
        self._branches: dict[int, dict[int, int]] = {}
        self._new_state(-1, 0)

    def __len__(self) -> int:
        return len(self.link)

    def step(self, state: int, symbol: int) -> int:
        """Return the edge's target, or ``ROOT`` (never a valid target) if there is no such edge."""
        if self._first_symbol[state] == symbol:
            return self._first_target[state]
        return (
            self._branches[state].get(symbol, ROOT) if state in self._branches else ROOT
        )

    def edges(self, state: int) -> list[tuple[int, int]]:
        """Return the outgoing edges of ``state`` as (symbol, target) pairs."""
        if self._first_symbol[state] == _NO_SYMBOL:
            return []
        first_edge = self._first_symbol[state], self._first_target[state]
        return [first_edge, *self._branches.get(state, {}).items()]

    def add(self, sequence: Iterable[int]) -> list[int]:
        """Add a sequence to the automaton and return the state of each of its prefixes."""
        state = ROOT
        return [state := self._extend(state, symbol) for symbol in sequence]

    def matching_statistics(self, sequence: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each position."""
        state, length = ROOT, 0
        for symbol in sequence:
            while not (target := self.step(state, symbol)) and state != ROOT:
                state = self.link[state]
                length = self.depth[state]
            if target:
                state, length = target, length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and its suffix link ancestors, excluding ``ROOT``."""
        while state != ROOT:
            yield state
            state = self.link[state]

    def _extend(self, state: int, symbol: int) -> int:
        if self.step(state, symbol):
            return self._exact_target(state, symbol)
        new_state = self._new_state(ROOT, self.depth[state] + 1)
        while state >= 0 and not self.step(state, symbol):
            self._point(state, symbol, new_state)
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the edge's target, cloning it if it also represents longer substrings."""
        target = self.step(state, symbol)
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._new_state(self.link[target], self.depth[state] + 1)
        for edge in self.edges(target):
            self._point(clone, *edge)
        self.link[target] = clone
        while state >= 0 and self.step(state, symbol) == target:
            self._point(state, symbol, clone)
            state = self.link[state]
        return clone

    def _point(self, state: int, symbol: int, target: int) -> None:
        if self._first_symbol[state] in (symbol, _NO_SYMBOL):
            self._first_symbol[state], self._first_target[state] = symbol, target
        else:
            self._branches.setdefault(state, {})[symbol] = target

    def _new_state(self, link: int, depth: int) -> int:
        self._first_symbol.append(_NO_SYMBOL)
        self._first_target.append(ROOT)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.link) - 1
