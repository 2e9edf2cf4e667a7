"""Deterministic weighted finite-state transducers over a small alphabet, with multiplicative weights."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import NamedTuple

TransitionFn = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Arc(NamedTuple):
    state: int
    output: int
    weight: float


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` holds a transition's next state, output symbol and weight. The start state is 0."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def of(
        cls, transition: TransitionFn, start: Hashable, num_symbols: int
    ) -> "Transducer":
        """Tabulate ``transition(state, symbol) -> (state, output, weight)`` for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            state_arcs = []
            for next_state, output, weight in (
                transition(state, symbol) for symbol in range(num_symbols)
            ):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                state_arcs.append(Arc(state_ids[next_state], int(output), weight))
            arcs.append(tuple(state_arcs))
        return cls(tuple(arcs))

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return (
                (first.state, second.state),
                second.output,
                first.weight * second.weight,
            )

        return Transducer.of(transition, (0, 0), len(self.arcs[0]))
