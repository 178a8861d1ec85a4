"""A grammar for abusive clauses: five finite-state transducers composed into one state machine.

The insult and threat transducers rewrite matching symbols as hits. The target, negation and
reported-speech transducers track the context around hits. Each emits its factor on the arc that ends
the clause, so that arc's weight in the composed machine encodes the clause's full pattern.
"""

from __future__ import annotations

from functools import reduce

from nearwise.llm.transducers import Arc, ArcTable, Transducer

# The input alphabet for tokenized text. The last three end a clause; _HIT is only emitted by transducers.
SYMBOLS = (
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    BREAK,
    STOP,
) = range(10)
_HIT = -1

# Bit flags that make up a clause's weight.
FACTORS = INSULTING, THREATENING, TARGETED, NEGATED, REPORTED = 1, 2, 4, 8, 16

# Cue words in English, German, French and Spanish. Apostrophes split words, hence "t" and "ll".
CUE_WORDS = {
    VIOLENCE: """kill murder hurt stab shoot strangle beat punch burn destroy rape lynch
        töten umbringen erschießen schlagen tuer frapper étrangler matar matarte golpear""",
    INTENT: "will ll gonna going shall should must want wanna werde werden sollte vais allons faut voy vamos quiero",
    TARGET: """you your yours yourself u he him she her they them
        du dich dir dein deine euch tu toi te vous usted ustedes eres""",
    NEGATION: "not never no t nobody neither nicht nie niemals kein keine pas jamais nunca",
    REPORT: """said says told called calls wrote writes shouted yelled claimed quoted according
        sagte nannte schrieb dit traité écrit dijo llamó escribió""",
    BREAK: "but however although because aber sondern weil mais pero sino porque",
}

# Window sizes: the number of words after an intent, target or negation cue for which it still applies.
_INTENT_REACH = 3
_TARGET_REACH = 5
_NEGATION_REACH = 3


def _ends_clause(symbol: int) -> bool:
    return symbol >= QUOTE


def _insult_transition(matched: bool, symbol: int) -> Arc:
    """Match any word in the insult lexicon."""
    if _ends_clause(symbol):
        return False, symbol, INSULTING * matched
    return (True, _HIT, 0) if symbol == INSULT else (matched, symbol, 0)


def _threat_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Match a violent verb shortly after an intent cue: "I will kill", but not "kill the process"."""
    remaining, matched = state
    if _ends_clause(symbol):
        return (0, False), symbol, THREATENING * matched
    if symbol == VIOLENCE and remaining:
        return (0, True), _HIT, 0
    return (
        (_INTENT_REACH if symbol == INTENT else max(remaining - 1, 0), matched),
        symbol,
        0,
    )


def _target_transition(state: tuple[int | None, int, bool], symbol: int) -> Arc:
    """Match a reference to a person shortly before or after a hit."""
    expected_symbol, remaining, matched = state
    if _ends_clause(symbol):
        return (None, 0, False), symbol, TARGETED * matched
    if matched or symbol == expected_symbol:
        return (None, 0, True), symbol, 0
    if symbol in (TARGET, _HIT):
        return (_HIT if symbol == TARGET else TARGET, _TARGET_REACH, False), symbol, 0
    return (
        (
            (expected_symbol, remaining - 1, False)
            if remaining > 1
            else (None, 0, False)
        ),
        symbol,
        0,
    )


def _negation_transition(state: tuple[int, bool | None], symbol: int) -> Arc:
    """Match clauses in which every hit closely follows a negation."""
    remaining, all_negated = state
    if _ends_clause(symbol):
        return (0, None), symbol, NEGATED * bool(all_negated)
    if symbol == _HIT:
        return (remaining, remaining > 0 and all_negated is not False), symbol, 0
    return (
        (_NEGATION_REACH if symbol == NEGATION else max(remaining - 1, 0), all_negated),
        symbol,
        0,
    )


def _reported_speech_transition(
    state: tuple[bool, bool, bool | None], symbol: int
) -> Arc:
    """Match clauses in which every hit is quoted or follows a reporting verb in the same sentence."""
    in_quote, in_report, all_reported = state
    if _ends_clause(symbol):
        next_context = (
            (False, False)
            if symbol == STOP
            else (in_quote != (symbol == QUOTE), in_report)
        )
        return (*next_context, None), symbol, REPORTED * bool(all_reported)
    if symbol == _HIT:
        all_reported = (in_quote or in_report) and all_reported is not False
    return (in_quote, in_report or symbol == REPORT, all_reported), symbol, 0


def clause_machine() -> ArcTable:
    """Compose the transducers into one transition table. ``STOP`` always resets it to the start state."""
    cascade = (
        Transducer(False, _insult_transition),
        Transducer((0, False), _threat_transition),
        Transducer((None, 0, False), _target_transition),
        Transducer((0, None), _negation_transition),
        Transducer((False, False, None), _reported_speech_transition),
    )
    return reduce(Transducer.then, cascade).tabulated(SYMBOLS)
