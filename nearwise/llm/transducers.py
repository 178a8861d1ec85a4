"""Deterministic weighted finite-state transducers and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, Hashable, int]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``step(state, symbol)`` returns the next state, output symbol and arc weight.

    A weight is a bitmask of factors. Factor values are supplied only when a path is scored, so
    they can be learned without rebuilding the transducer.
    """

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, feeding it this transducer's output and multiplying the weights."""

        def step(states: tuple[Hashable, Hashable], symbol: Hashable) -> Arc:
            left_state, output, left_weight = self.step(states[0], symbol)
            right_state, output, right_weight = other.step(states[1], output)
            return (left_state, right_state), output, left_weight | right_weight

        return Transducer((self.start, other.start), step)

    def tabulated(self, alphabet: Sequence[Hashable]) -> ArcTable:
        """Build the transition table of reachable states, indexed by state and symbol. State 0 is the start state."""
        states = [self.start]
        state_ids = {self.start: 0}
        targets = []
        weights = []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            targets.append([state_ids[target] for target, _, _ in arcs])
            weights.append([int(weight) for _, _, weight in arcs])
        return ArcTable(targets, np.array(weights))


@dataclass(frozen=True)
class ArcTable:
    targets: list[list[int]]
    weights: np.ndarray

    def path_weights(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each arc traversed while consuming ``symbols``."""
        targets = self.targets
        states = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        return self.weights[np.fromiter(states, np.int64, len(symbols)), symbols]
