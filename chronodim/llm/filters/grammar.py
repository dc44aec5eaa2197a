"""A pattern grammar for abusive language, composed of five weighted finite-state transducers.

A clause is represented as a sequence of word roles. Each transducer handles one pattern, and
rewrites or reweights the output of the previous one. For example, "you idiot" scores 4, "idiot"
alone 1, "they called you an idiot" 0.6 and "you are not an idiot" 0.4.
"""

from collections.abc import Iterable
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple

from chronodim.llm.filters.transducers import Arc, Transducer


class Role(IntEnum):
    """The role of a word or punctuation mark in a clause.

    A ``VICTIM`` is a target that can only be a grammatical object. ``ABUSE`` is the output symbol
    for a match.
    """

    OTHER = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    VICTIM = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    ABUSE = auto()


class Match(NamedTuple):
    """The position of an abusive word in its clause, and its context-dependent weight."""

    place: int
    weight: float


# Weight multiplier for each pattern.
PILED_INSULT = 1.25
BARE_HARM = 0.4
INTENDED_HARM = 0.8
TARGETED, NEGATED, REPORTED = 4.0, 0.1, 0.15

# Scope, in following words, of an intent, a target, abuse with no target yet, and a negation.
INTENT_SCOPE = 3
TARGET_SCOPE = 4
ABUSE_SCOPE = 2
NEGATION_SCOPE = 3


def _insult_arc(follows_insult: bool, role: Role) -> Arc:
    """Mark an insult as abuse, with a higher weight if it directly follows another insult."""
    if role is Role.INSULT:
        return Arc(True, Role.ABUSE, PILED_INSULT if follows_insult else 1.0)
    return Arc(False, role)


def _threat_arc(scopes: tuple[int, int], role: Role) -> Arc:
    """Score a harm verb as a threat, with a higher weight after an intent word: "will kill".

    After a victim, as in "dich töten", it applies to the preceding target like an insult.
    """
    intent_scope, victim_scope = scopes
    if role is Role.HARM:
        output = Role.ABUSE if victim_scope else role
        return Arc((0, 0), output, INTENDED_HARM if intent_scope else BARE_HARM)
    intent_scope = INTENT_SCOPE if role is Role.INTENT else max(intent_scope - 1, 0)
    if role is Role.VICTIM:
        return Arc((intent_scope, INTENT_SCOPE), Role.TARGET)
    return Arc((intent_scope, max(victim_scope - 1, 0)), role)


def _target_arc(scopes: tuple[int, int], role: Role) -> Arc:
    """Upweight insults with a nearby target on either side, and threats followed by a target."""
    target_scope, abuse_scope = scopes
    if role is Role.TARGET:
        return Arc((TARGET_SCOPE, 0), role, TARGETED if abuse_scope else 1.0)
    if role is Role.ABUSE and target_scope:
        return Arc(scopes, role, TARGETED)
    if role in (Role.ABUSE, Role.HARM):
        return Arc((0, ABUSE_SCOPE), Role.ABUSE)
    return Arc((max(target_scope - 1, 0), max(abuse_scope - 1, 0)), role)


def _negation_arc(scope: int, role: Role) -> Arc:
    """Downweight abuse within the scope of a negation. A pause ends the scope."""
    if role is Role.NEGATION:
        return Arc(NEGATION_SCOPE, role)
    if role is Role.ABUSE:
        return Arc(scope, role, NEGATED if scope else 1.0)
    return Arc(0 if role is Role.PAUSE else max(scope - 1, 0), role)


def _reported_speech_arc(voice: str, role: Role) -> Arc:
    """Downweight abuse in quotes or after a reporting verb, since it is not the author's own."""
    if role is Role.QUOTE:
        return Arc("own" if voice == "quoted" else "quoted", role)
    if role is Role.REPORT and voice == "own":
        return Arc("reported", role)
    if role is Role.PAUSE and voice == "reported":
        return Arc("own", role)
    return Arc(voice, role, REPORTED if role is Role.ABUSE and voice != "own" else 1.0)


@cache
def clause_grammar() -> Transducer:
    """Compose the five transducers into one that needs a single table lookup per word."""
    rules = [
        (False, _insult_arc),
        ((0, 0), _threat_arc),
        ((0, 0), _target_arc),
        (0, _negation_arc),
        ("own", _reported_speech_arc),
    ]
    return reduce(
        Transducer.compose, (Transducer.of(list(Role), *rule) for rule in rules)
    )


def find_matches(roles: Iterable[Role]) -> list[Match]:
    """Run the grammar over one clause. Weights on non-matching arcs apply to the previous match."""
    arcs = clause_grammar().arcs
    state, matches = 0, []
    for position, role in enumerate(roles):
        state, output, weight = arcs[state][role]
        if output is Role.ABUSE:
            matches.append(Match(position, weight))
        elif weight != 1.0:
            matches[-1] = Match(matches[-1].place, matches[-1].weight * weight)
    return matches
