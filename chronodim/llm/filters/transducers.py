"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition on an input symbol: the next state, output symbol and weight."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state id and input symbol. State 0 is the start state."""

    arcs: Sequence[dict[Hashable, Arc]]

    @classmethod
    def of(
        cls, alphabet: Sequence[Hashable], start: Hashable, rule: Callable[..., Arc]
    ) -> Self:
        """Build a transducer from ``rule(state, symbol)`` for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            outgoing_arcs = {}
            for symbol in alphabet:
                arc = rule(states[len(arcs)], symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                outgoing_arcs[symbol] = arc._replace(state=state_ids[arc.state])
            arcs.append(outgoing_arcs)
        return cls(arcs)

    def compose(self, other: Self) -> Self:
        """Return the composition that applies ``other`` to this transducer's output."""

        def compose_arcs(states: tuple[int, int], symbol: Hashable) -> Arc:
            inner = self.arcs[states[0]][symbol]
            outer = other.arcs[states[1]][inner.output]
            return Arc(
                (inner.state, outer.state), outer.output, inner.weight * outer.weight
            )

        return self.of(list(self.arcs[0]), (0, 0), compose_arcs)
