"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each implement one linguistic rule. They are composed into a single deterministic transducer
that scans the token classes of a text in one pass. It emits ``HIT`` for every insult or threat, weighted by its
context, and ``CLAUSE`` at the end of every clause, weighted by whether the clause targets someone.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Input token classes (words and punctuation), followed by the symbols that only transducers emit."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    STOP = 10
    LINE = 11
    HIT = 12
    THREAT = 13
    CLAUSE = 14


# (next state, output symbol, weight). Weights multiply along a cascade.
Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic transducer that emits one output symbol per input symbol."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


class Weights(NamedTuple):
    """Scoring weights. ``threat`` is relative to a plain insult's weight of 1; the rest are context multipliers."""

    threat: float = 2.0
    intensified: float = 1.5
    targeted: float = 2.0
    negated: float = 0.05
    reported: float = 0.1


_BOUNDARY_SYMBOLS = (Symbol.PAUSE, Symbol.STOP, Symbol.LINE)
_HIT_SYMBOLS = (Symbol.HIT, Symbol.THREAT)
# Number of words for which an intent marker, harm verb or negation stays in scope.
_CONTEXT_WINDOW = 4


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(transducer: Transducer) -> list[list[Arc]]:
    """Build the ``arcs[state][symbol]`` table for all reachable states. The start state has ID 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    for state in states:
        row = [
            transducer.step(state, symbol) for symbol in Symbol if symbol < Symbol.HIT
        ]
        for next_state, _, _ in row:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        arcs.append(
            [
                (state_ids[next_state], output, weight)
                for next_state, output, weight in row
            ]
        )
    return arcs


def build_abuse_grammar(weights: Weights) -> list[list[Arc]]:
    """Build the transition table of the composed grammar."""

    def step_insult(intensified: bool, symbol: Symbol) -> Arc:
        if symbol == Symbol.INSULT:
            return False, Symbol.HIT, weights.intensified if intensified else 1.0
        return symbol == Symbol.INTENSIFIER, symbol, 1.0

    def step_threat(state: tuple[Symbol, int], symbol: Symbol) -> Arc:
        """Match an intent marker, a harm verb and a target, each within the context window of the previous one."""
        expected, remaining = state
        if symbol == expected == Symbol.TARGET:
            return (Symbol.INTENT, 0), Symbol.THREAT, weights.threat
        if symbol == expected == Symbol.HARM:
            return (Symbol.TARGET, _CONTEXT_WINDOW), symbol, 1.0
        if symbol == Symbol.INTENT:
            return (Symbol.HARM, _CONTEXT_WINDOW), symbol, 1.0
        return (
            (
                (expected, remaining - 1)
                if remaining > 1 and symbol not in _BOUNDARY_SYMBOLS
                else (Symbol.INTENT, 0)
            ),
            symbol,
            1.0,
        )

    def step_negation(remaining: int, symbol: Symbol) -> Arc:
        next_state = (
            _CONTEXT_WINDOW
            if symbol == Symbol.NEGATION
            else 0 if symbol in _BOUNDARY_SYMBOLS else max(remaining - 1, 0)
        )
        return (
            next_state,
            symbol,
            weights.negated if remaining and symbol in _HIT_SYMBOLS else 1.0,
        )

    def step_reported_speech(state: str, symbol: Symbol) -> Arc:
        """Track reported speech from a reporting verb to the end of its sentence, or of the quotation if one opens."""
        transitions = {
            ("own", Symbol.REPORT): "reported",
            ("reported", Symbol.STOP): "own",
            ("reported", Symbol.QUOTE): "quoted",
            ("quoted", Symbol.QUOTE): "own",
        }
        next_state = (
            "own" if symbol == Symbol.LINE else transitions.get((state, symbol), state)
        )
        return (
            next_state,
            symbol,
            weights.reported if state != "own" and symbol in _HIT_SYMBOLS else 1.0,
        )

    def step_target(targeted: bool, symbol: Symbol) -> Arc:
        if symbol in _BOUNDARY_SYMBOLS:
            return False, Symbol.CLAUSE, weights.targeted if targeted else 1.0
        return (
            targeted or symbol in (Symbol.TARGET, Symbol.THREAT),
            Symbol.HIT if symbol in _HIT_SYMBOLS else symbol,
            1.0,
        )

    cascade = [
        Transducer(False, step_insult),
        Transducer((Symbol.INTENT, 0), step_threat),
        Transducer(0, step_negation),
        Transducer("own", step_reported_speech),
        Transducer(False, step_target),
    ]
    return build_transition_table(reduce(compose, cascade))
