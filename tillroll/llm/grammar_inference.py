"""Learn a probabilistic automaton from examples by state merging (Carrasco and Oncina, 1994).

The examples form a prefix tree with counts, whose states are processed most frequent first. A state
that a Hoeffding test cannot distinguish from an already retained ("red") state is merged into it;
otherwise it becomes red itself. A fixed prefix therefore remains a chain of states, while a random
body collapses into a loop.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

END_SYMBOL = ""

_UNSEEN_SYMBOL_BITS = 6.0  # extra cost of encoding a symbol that a state has never seen


class Automaton(NamedTuple):
    """A probabilistic automaton that starts in state 0.

    For each state, ``steps`` maps a symbol to its cost in bits and the next state. Any other symbol
    costs that state's ``unseen_bits`` and transitions to ``fallback``, the most visited state.
    """

    steps: list[dict[str, tuple[float, int]]]
    unseen_bits: list[float]
    fallback: int

    def bits(self, text: str, limit: float = math.inf) -> float:
        """Return -log2 of the text's probability, or a partial sum once it exceeds ``limit``."""
        total, state = 0.0, 0
        for symbol in (*text, END_SYMBOL):
            cost, state = self.steps[state].get(symbol) or (
                self.unseen_bits[state],
                self.fallback,
            )
            total += cost
            if total > limit:
                break
        return total

    def length_chances(self, max_length: int) -> list[float]:
        """Return the probability of each text length from 0 to ``max_length``."""
        length_probs, state_probs = [], {0: 1.0}
        for _ in range(max_length + 1):
            next_probs = Counter()
            for state, prob in state_probs.items():
                for symbol, (cost, target) in self.steps[state].items():
                    next_probs[END_SYMBOL if symbol == END_SYMBOL else target] += (
                        prob * 2**-cost
                    )
            length_probs.append(next_probs.pop(END_SYMBOL, 0.0))
            state_probs = next_probs
        return length_probs


class _State:
    def __init__(self) -> None:
        self.visits = 0
        self.counts: Counter[str] = Counter()
        self.after: dict[str, _State] = {}


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from ``examples``. A lower ``significance`` merges more states."""
    red_states = {_build_prefix_tree(sorted(examples)): 0}
    while frontier := [
        (s, c)
        for s in red_states
        for c, child in s.after.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].after[edge[1]].visits)
        state = parent.after[symbol]
        if compatible := [
            other for other in red_states if _are_compatible(other, state, significance)
        ]:
            parent.after[symbol] = max(
                compatible, key=lambda other: _compute_likelihood(other, state)
            )
            _merge_states(parent.after[symbol], state)
        else:
            red_states[state] = len(red_states)
    return Automaton(
        [
            {
                c: (math.log2((s.visits + 1) / n), red_states.get(s.after.get(c), 0))
                for c, n in counts
            }
            for s in red_states
            for counts in [s.counts.items()]
        ],
        [math.log2(state.visits + 1) + _UNSEEN_SYMBOL_BITS for state in red_states],
        red_states[max(red_states, key=lambda state: state.visits)],
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, END_SYMBOL):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != END_SYMBOL:
                state = state.after.get(symbol) or state.after.setdefault(
                    symbol, _State()
                )
    return root


def _are_compatible(red_state: _State, candidate: _State, significance: float) -> bool:
    """Check that no symbol frequency differs significantly, here or along any shared path."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, candidate)]
    while stack:
        a, b = stack.pop()
        tolerance = hoeffding_factor * (a.visits**-0.5 + b.visits**-0.5)
        if tolerance >= 1:
            continue
        for symbol in a.counts.keys() | b.counts.keys():
            if (
                abs(a.counts[symbol] / a.visits - b.counts[symbol] / b.visits)
                > tolerance
            ):
                return False
        stack += [(a.after[c], child) for c, child in b.after.items() if c in a.after]
    return True


def _compute_likelihood(red_state: _State, candidate: _State) -> float:
    """Return the log-likelihood of ``candidate``'s next symbols under ``red_state``.

    Used to choose among compatible states.
    """
    pseudocount = 2**-_UNSEEN_SYMBOL_BITS
    prob_counts = (
        ((red_state.counts[c] or pseudocount) / (red_state.visits + 1), n)
        for c, n in candidate.counts.items()
    )
    return sum(n * math.log(prob) for prob, n in prob_counts)


def _merge_states(red_state: _State, candidate: _State) -> None:
    stack = [(red_state, candidate)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.after.items():
            if symbol in target.after:
                stack.append((target.after[symbol], child))
            else:
                target.after[symbol] = child
