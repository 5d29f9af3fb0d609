"""Derive the trigrams a string must contain for a regular expression to match anywhere in it.

Spark uses Java's regex dialect, but patterns are parsed here with Python's parser. A pattern that the two could
interpret differently yields an empty query, so a query may give false positives but never false negatives. ASCII
letters are lowercased throughout, so the query is valid with or without `(?i)`.
"""

import re
import string
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from typing import TypeVar

GRAM_LENGTH = 3
# Maximum number of literal strings that a pattern segment may be expanded into.
MAX_EXPANSIONS = 16

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ESCAPE = re.compile(
    r"\\Q(?P<quoted>.*?)(?:\\E|\Z)|\\(?P<category>[pP]\{\w+\})|\\(?P<end>z)|\\.",
    re.DOTALL,
)
_SHARED_ESCAPE = re.compile(r"\\(?:[^A-Za-z0-9]|[dDsSwWABZtnrf]|b(?!\{))")
# Remaining escapes, nested character classes, and the comments and Unicode case flags.
_JAVA_ONLY = re.compile(r"\\|\[[^\]]*\[|&&|\[\^?\]|\(\?[A-Za-z-]*[xuU]")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)

Truth = TypeVar("Truth")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `parts`, or an OR if `is_choice` is set. Each part is a trigram or a nested query."""

    parts: frozenset["str | Demand"] = frozenset()
    is_choice: bool = False

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def evaluate(
        self,
        lookup: Callable[[str], Truth],
        and_op: Callable = and_,
        or_op: Callable = or_,
    ) -> Truth:
        """Combine the `lookup` results for all trigrams, e.g. booleans for one string or bitmasks for many."""
        results = (
            (
                lookup(part)
                if isinstance(part, str)
                else part.evaluate(lookup, and_op, or_op)
            )
            for part in self.parts
        )
        return reduce(or_op if self.is_choice else and_op, results)


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(frozenset(filter(None, queries)))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    return (
        TrigramQuery(alternatives, is_choice=True)
        if all(alternatives)
        else TrigramQuery()
    )


def _any_of_literals(literals: Iterable[str]) -> TrigramQuery:
    def extract_trigrams(text: str) -> frozenset[str]:
        return frozenset(
            text[start : start + GRAM_LENGTH]
            for start in range(len(text) - GRAM_LENGTH + 1)
        )

    return _any_of(TrigramQuery(extract_trigrams(text)) for text in literals)


def _flatten_groups(sequence: Iterable[tuple]) -> Iterator[tuple]:
    for opcode, operand in sequence:
        if opcode in (syntax.SUBPATTERN, syntax.ATOMIC_GROUP):
            yield from _flatten_groups(
                operand[-1] if opcode is syntax.SUBPATTERN else operand
            )
        else:
            yield opcode, operand


def _concat_expansions(heads: set[str], tails: set[str]) -> set[str]:
    return (
        {head + tail for head in heads for tail in tails}
        if len(heads) * len(tails) <= MAX_EXPANSIONS
        else set()
    )


def _union_expansions(alternatives: list[set[str]]) -> set[str]:
    expansions = set().union(*alternatives)
    return (
        expansions if all(alternatives) and len(expansions) <= MAX_EXPANSIONS else set()
    )


def _expand_sequence(sequence: Iterable[tuple]) -> set[str]:
    return reduce(
        _concat_expansions,
        (_expand_item(*item) for item in _flatten_groups(sequence)),
        {""},
    )


def _expand_item(opcode: object, operand: object) -> set[str]:
    """Return all strings that a pattern item can match, or an empty set if there are too many to enumerate."""
    if opcode is syntax.LITERAL:
        return {chr(operand).translate(_ASCII_LOWER)}
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if opcode is syntax.RANGE and operand[1] - operand[0] < MAX_EXPANSIONS:
        return _union_expansions(
            [
                _expand_item(syntax.LITERAL, code)
                for code in range(operand[0], operand[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _union_expansions([_expand_item(*member) for member in operand])
    if opcode is syntax.BRANCH:
        return _union_expansions(list(map(_expand_sequence, operand[1])))
    if opcode in _REPEAT_OPCODES and operand[1] <= GRAM_LENGTH:
        min_reps, max_reps, body = *operand[:2], _expand_sequence(operand[2])
        return _union_expansions(
            [
                reduce(_concat_expansions, [body] * n, {""})
                for n in range(min_reps, max_reps + 1)
            ]
        )
    return set()


def _sequence_to_query(sequence: Iterable[tuple]) -> TrigramQuery:
    queries, literals = [], {""}
    for opcode, operand in _flatten_groups(sequence):
        item_literals = _expand_item(opcode, operand)
        if extended := _concat_expansions(literals, item_literals):
            literals = extended
            continue
        queries.append(_any_of_literals(literals))
        literals = item_literals or {""}
        if opcode is syntax.BRANCH:
            queries.append(_any_of(map(_sequence_to_query, operand[1])))
        elif opcode in _REPEAT_OPCODES and operand[0] > 0:
            queries.append(_sequence_to_query(operand[2]))
    return _all_of([*queries, _any_of_literals(literals)])


def _translate_escape(escape: re.Match) -> str:
    if escape["quoted"] is not None:
        return re.escape(escape["quoted"])
    return r"\w" if escape["category"] else r"\Z" if escape["end"] else escape[0]


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every string that a valid pattern matches. An empty query filters nothing out."""
    translated = _ESCAPE.sub(_translate_escape, pattern)
    if _JAVA_ONLY.search(_SHARED_ESCAPE.sub("_", translated)):
        return TrigramQuery()
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _sequence_to_query(syntax.parse(translated))
    except re.error:
        return TrigramQuery()
