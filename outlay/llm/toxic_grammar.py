"""A weighted grammar for detecting toxic clauses, composed of five small finite-state transducers.

Words are mapped to symbols. The insult and threat transducers rewrite their matches to ``ATTACK``. The
target transducer upweights attacks directed at a person, and the negation and reported-speech transducers
downweight attacks that are negated, reported or quoted. The composed transducer scans a text in one pass.
"""

import math
from collections.abc import Iterator, Mapping
from enum import IntEnum
from functools import cache, reduce

import regex

from outlay.llm.transducers import Transducer

WORD_PATTERN = r"[\p{L}\p{M}]+"
_TOKEN = regex.compile(WORD_PATTERN + r"""|['’](?:t|ll)\b|[.!?;,\n"“”„«»]""")

Symbol = IntEnum(
    "Symbol",
    "WORD PAUSE STOP LINE_END QUOTE INSULT VIOLENCE INTENT TARGET NEGATION REPORT ATTACK",
    start=0,
)

# A clause of weight w is toxic with probability 1 - exp(-w), so a weight of 0.7 gives about 50%.
INSULT_WEIGHT = 1.2
MILD_INSULT_WEIGHT = 0.5
THREAT_WEIGHT = 0.55
TARGETED_MULTIPLIER = 1.6
NEGATED_MULTIPLIER = 0.2
REPORTED_SPEECH_MULTIPLIER = 0.3

# Common English insults, and words that are harmless unless directed at a person.
INSULTS = {
    **dict.fromkeys(
        "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag".split(),
        INSULT_WEIGHT,
    ),
    **dict.fromkeys(
        "clown coward disgusting dumb filthy fool loser losers pathetic stupid trash ugly vermin worthless".split(),
        MILD_INSULT_WEIGHT,
    ),
}
# Fixed word classes for English, German, French and Spanish.
WORD_CLASSES = {
    Symbol.VIOLENCE: "kill murder stab shoot strangle hurt torture töten umbringen erschießen tuer égorger matar",
    Symbol.INTENT: "will 'll ’ll gonna going should must werde werden sollte vais allons faut voy vamos",
    Symbol.TARGET: "you your yourself yourselves du dich dir euch tu te toi vous tú eres usted ustedes",
    Symbol.NEGATION: "not never no 't ’t nor nobody nicht nie kein keine pas jamais aucun nunca ningún",
    Symbol.REPORT: "said says wrote claimed called shouted told sagte schrieb nannte dit écrit dijo escribió llamó",
    Symbol.PAUSE: ", but aber sondern mais pero sino",
    Symbol.STOP: ". ! ? ;",
    Symbol.QUOTE: '" “ ” „ « »',
}

# A lexicon entry such as "idiot*" is a stem, and matches any word formed by adding a short suffix.
STEM_MARK = "*"
MIN_STEM_LENGTH = 5
SUFFIX_LENGTHS = range(1, 5)

_SENTENCE_ENDS = (Symbol.STOP, Symbol.LINE_END)
_CLAUSE_ENDS = (Symbol.PAUSE, *_SENTENCE_ENDS)
# Scope of each word class: the number of following symbols it applies to.
_INTENT_REACH = 3
_TARGET_REACH = 4
_NEGATION_REACH = 3
_REPORT_REACH = 6


def _insult_transition(state: None, symbol: int) -> tuple[None, int, float]:
    return state, Symbol.ATTACK if symbol == Symbol.INSULT else symbol, 1.0


def _update_scope(
    scope: int,
    symbol: int,
    trigger: Symbol,
    max_scope: int,
    terminators: tuple[Symbol, ...],
) -> int:
    return (
        max_scope
        if symbol == trigger
        else 0 if symbol in terminators else max(scope - 1, 0)
    )


def _threat_transition(scope: int, symbol: int) -> tuple[int, int, float]:
    """Rewrite a violent verb to ``ATTACK`` only within the scope of an intent word."""
    output = Symbol.ATTACK if scope and symbol == Symbol.VIOLENCE else symbol
    return (
        _update_scope(scope, symbol, Symbol.INTENT, _INTENT_REACH, _CLAUSE_ENDS),
        output,
        1.0,
    )


def _target_transition(scope: int, symbol: int) -> tuple[int, int, float]:
    """Upweight targeted attacks. ``scope`` is positive after a target, negative after an attack with no target yet."""
    if symbol == Symbol.TARGET:
        return _TARGET_REACH, symbol, TARGETED_MULTIPLIER if scope < 0 else 1.0
    if symbol == Symbol.ATTACK:
        return (
            (scope, symbol, TARGETED_MULTIPLIER)
            if scope > 0
            else (-_TARGET_REACH, symbol, 1.0)
        )
    if symbol == Symbol.PAUSE:
        return scope, symbol, 1.0
    return (
        0 if symbol in _SENTENCE_ENDS else scope - (scope > 0) + (scope < 0),
        symbol,
        1.0,
    )


def _negation_transition(scope: int, symbol: int) -> tuple[int, int, float]:
    """Downweight the first attack within the scope of a negation in the same clause."""
    if scope and symbol == Symbol.ATTACK:
        return 0, symbol, NEGATED_MULTIPLIER
    return (
        _update_scope(scope, symbol, Symbol.NEGATION, _NEGATION_REACH, _CLAUSE_ENDS),
        symbol,
        1.0,
    )


def _reported_speech_transition(
    state: tuple[bool, int], symbol: int
) -> tuple[tuple[bool, int], int, float]:
    """Downweight attacks in a reporting verb's scope or in a quotation opened there, at most to the end of the line."""
    in_quote, scope = state
    weight = (
        REPORTED_SPEECH_MULTIPLIER
        if symbol == Symbol.ATTACK and (in_quote or scope)
        else 1.0
    )
    if in_quote:
        return (symbol not in (Symbol.QUOTE, Symbol.LINE_END), 0), symbol, weight
    if scope and symbol == Symbol.QUOTE:
        return (True, 0), symbol, weight
    return (
        (
            False,
            _update_scope(scope, symbol, Symbol.REPORT, _REPORT_REACH, _SENTENCE_ENDS),
        ),
        symbol,
        weight,
    )


@cache
def compose_grammar() -> Transducer:
    """Compose the five transducers into one."""
    components = (
        (_insult_transition, None),
        (_threat_transition, 0),
        (_target_transition, 0),
        (_negation_transition, 0),
        (_reported_speech_transition, (False, 0)),
    )
    return reduce(
        Transducer.then,
        (
            Transducer.of(transition, start, len(Symbol))
            for transition, start in components
        ),
    )


class ClauseScorer:
    """Scores text using the grammar and a weighted lexicon of insults (whole words or stems)."""

    def __init__(self, insults: Mapping[str, float]):
        fixed_symbols = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self._symbols = (
            dict.fromkeys(insults, Symbol.INSULT)
            | fixed_symbols
            | {"\n": Symbol.LINE_END}
        )
        self._weights = dict.fromkeys(
            WORD_CLASSES[Symbol.VIOLENCE].split(), THREAT_WEIGHT
        ) | dict(insults)
        self._triggers = frozenset(self._weights)
        self._stem_starts = {
            entry[:MIN_STEM_LENGTH] for entry in insults if entry.endswith(STEM_MARK)
        }

    def _inflected(self, tokens: list[str]) -> dict[str, str]:
        """Map out-of-vocabulary words to their longest matching lexicon stem, omitting words with no match."""
        if not self._stem_starts:
            return {}
        return {
            word: stem
            for word in tokens
            if word[:MIN_STEM_LENGTH] in self._stem_starts and word not in self._symbols
            for suffix_length in reversed(SUFFIX_LENGTHS)
            if (stem := word[:-suffix_length] + STEM_MARK) in self._weights
        }

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each matched clause's attack word and its weight, multiplied by the arc weights up to the next attack."""
        tokens = _TOKEN.findall(text.lower())
        stem_by_word = self._inflected(tokens)
        if not stem_by_word and self._triggers.isdisjoint(tokens):
            return
        arcs = compose_grammar().arcs
        state = 0
        word = ""
        weight = 0.0
        for token, entry in zip(tokens, map(stem_by_word.get, tokens, tokens)):
            state, output, factor = arcs[state][self._symbols.get(entry, Symbol.WORD)]
            if output == Symbol.ATTACK:
                if weight:
                    yield word, weight
                word, weight = token, self._weights[entry]
            weight *= factor
        if weight:
            yield word, weight

    def score(self, text: str) -> tuple[float, int]:
        """Return the probability that the text is toxic and the number of contributing clauses.

        Clause weights are halved at each successive rank, so weak matches do not accumulate in a long text.
        A word matched only by its stem may be a false positive, so only its highest-weighted clause counts.
        """
        clauses = sorted(self.clauses(text), key=lambda clause: clause[1])
        exact_weights = [weight for word, weight in clauses if word in self._weights]
        stem_match_weights = {
            word: weight for word, weight in clauses if word not in self._weights
        }
        weights = sorted([*exact_weights, *stem_match_weights.values()], reverse=True)
        return 1 - math.exp(
            -sum(weight * 0.5**rank for rank, weight in enumerate(weights))
        ), len(weights)
