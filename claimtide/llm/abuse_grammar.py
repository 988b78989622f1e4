"""A grammar of abusive clauses, built as a cascade of small weighted finite-state transducers.

A transducer maps a state and an input symbol to the next state, an output symbol and a weight.
The first two rewrite threats and insults as `ABUSE`. The other three reweight it based on the
preceding context in the clause. Every transducer starts each clause in state 0.
"""

from collections.abc import Callable
from enum import IntEnum


class Symbol(IntEnum):
    """Word classes that form the transducer alphabet."""

    OTHER = 0
    END = 1
    INSULT = 2
    INTENSIFIER = 3
    INTENT = 4
    VIOLENCE = 5
    TARGET = 6
    NEGATION = 7
    REPORT = 8
    ABUSE = 9


# Closed word classes in English, German, French and Spanish, plus a seed list of insults.
LEXICON = {
    Symbol.END: ". ! ? ; but aber mais pero",
    Symbol.INSULT: (
        "asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons"
        " scum scumbag arschloch trottel abruti connard imbécile gilipollas idiota imbécil"
    ),
    Symbol.INTENSIFIER: "complete damn fucking such total utter verdammter espèce maldito",
    Symbol.INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    Symbol.VIOLENCE: (
        "hurt kill murder shoot stab strangle erschießen töten umbringen frapper tuer golpear matar"
    ),
    Symbol.TARGET: "you you're your yourself dich dir euch te toi tu vous eres tú usted",
    Symbol.NEGATION: (
        "aren't don't isn't never no nobody not wasn't won't wouldn't"
        " kein keine nicht nie jamais ne pas nunca"
    ),
    Symbol.REPORT: (
        "called quoted said says shouted told wrote nannte sagte schrieb dit traité dijo llamó"
    ),
}
# Grammar weights, and the scope of each cue in words.
THREATENED = 1.5
PROMISED = 3.0
INTENSIFIED = 1.5
AIMED = 2.0
NEGATED = 0.05
REPORTED = 0.05
_INTENT_REACH = 3
_TARGET_REACH = 4
_NEGATION_REACH = 3
_REPORT_REACH = 8

Transducer = Callable[[int, Symbol], tuple[int, Symbol, float]]
# Transition table by state and symbol: (next state, weight of the abuse match ending here, or 0).
Arcs = list[list[tuple[int, float]]]


def threat(state: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Emit `ABUSE` for violence next to a target: "kill you", or "te tuer" after an intent cue."""
    intent, previous = divmod(state, len(Symbol))
    is_direct = (previous, symbol) == (Symbol.VIOLENCE, Symbol.TARGET)
    if is_direct or (intent and (previous, symbol) == (Symbol.TARGET, Symbol.VIOLENCE)):
        return 0, Symbol.ABUSE, PROMISED if intent else THREATENED
    if symbol in (Symbol.VIOLENCE, Symbol.TARGET):
        return intent * len(Symbol) + symbol, symbol, 1.0
    intent = _INTENT_REACH if symbol == Symbol.INTENT else max(intent - 1, 0)
    return intent * len(Symbol), symbol, 1.0


def insult(state: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Emit `ABUSE` for an insult, with a higher weight if it follows an intensifier."""
    if symbol == Symbol.INSULT:
        return 0, Symbol.ABUSE, INTENSIFIED if state else 1.0
    return int(symbol == Symbol.INTENSIFIER), symbol, 1.0


def make_scope_transducer(cue: Symbol, window_size: int, weight: float) -> Transducer:
    """Build a transducer that applies `weight` to abuse within `window_size` words after `cue`."""

    def step(state: int, symbol: Symbol) -> tuple[int, Symbol, float]:
        factor = weight if state and symbol == Symbol.ABUSE else 1.0
        return window_size if symbol == cue else max(state - 1, 0), symbol, factor

    return step


CASCADE = (
    threat,
    insult,
    make_scope_transducer(Symbol.TARGET, _TARGET_REACH, AIMED),
    make_scope_transducer(Symbol.NEGATION, _NEGATION_REACH, NEGATED),
    make_scope_transducer(Symbol.REPORT, _REPORT_REACH, REPORTED),
)


def compose(*cascade: Transducer) -> Arcs:
    """Compose a cascade of transducers into one transition table, multiplying their weights."""
    start = (0,) * len(cascade)
    state_ids = {start: 0}
    worklist = [start]
    arcs = []
    for states in worklist:
        row = []
        for input_symbol in Symbol:
            symbol = input_symbol
            weight = 1.0
            next_states = []
            for transducer, state in zip(cascade, states):
                state, symbol, factor = transducer(state, symbol)
                next_states.append(state)
                weight *= factor
            target = start if input_symbol == Symbol.END else tuple(next_states)
            if target not in state_ids:
                state_ids[target] = len(worklist)
                worklist.append(target)
            row.append((state_ids[target], weight if symbol == Symbol.ABUSE else 0.0))
        arcs.append(row)
    return arcs
