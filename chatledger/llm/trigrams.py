"""Which trigrams a text must hold for a regular expression to match it.

The expression is taken apart into the strings that every match holds in a row: ``gh[ps]_\\w+`` needs ``ghp_`` or
``ghs_``.  Where it leaves open what comes next, one such set of strings ends and another begins (Cox, "Regular
expression matching with a trigram index", 2012).
"""

from __future__ import annotations

import re
import warnings
from itertools import product
from re import _parser as parser
from string import ascii_lowercase, ascii_uppercase

#: Strings that are told apart at most; beyond them a new set begins.
MOST = 16
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

Strings = frozenset[str]
#: A query: of each clause, at least one list of trigrams must be there as a whole.
Query = list[list[list[str]]]


def _characters(items: list) -> Strings | None:
    """The characters of a set such as ``[ab0-3]``; none if there are too many to tell apart."""
    found: set[str] = set()
    for kind, value in items:
        if kind is parser.LITERAL:
            found.add(chr(value))
        elif kind is parser.RANGE and value[1] - value[0] < MOST:
            found |= set(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return frozenset(found) if len(found) <= MOST and all(c.isprintable() for c in found) else None


class _Strings:
    """Sets of strings of which each match holds one, as far as the expression is read; ``now`` may still go on."""

    def __init__(self) -> None:
        self.done: list[Strings] = []
        self.now: Strings = frozenset({""})

    def end(self) -> None:
        self.done.append(self.now)
        self.now = frozenset({""})

    def add(self, strings: Strings | None) -> None:
        if strings is None or len(self.now) * len(strings) > MOST:
            self.end()
        if strings and len(strings) <= MOST:
            self.now = frozenset(map("".join, product(self.now, strings)))

    def read(self, items) -> None:
        for kind, value in items:
            if kind is parser.LITERAL:
                self.add(_characters([(kind, value)]))
            elif kind is parser.IN:
                self.add(_characters(value))
            elif kind is parser.SUBPATTERN:
                self.read(value[3])
            elif kind is parser.BRANCH:
                self._either(value[1])
            elif kind in (parser.MAX_REPEAT, parser.MIN_REPEAT, parser.POSSESSIVE_REPEAT):
                self._repeated(*value)
            elif kind not in (parser.AT, parser.ASSERT, parser.ASSERT_NOT):  # these take up no characters
                self.end()

    def _either(self, branches: list) -> None:
        parts = [_Strings() for _ in branches]
        for part, branch in zip(parts, branches):
            part.read(branch)
        if any(p.done for p in parts):  # no branch goes on from what came before, nor into what follows
            self.end()
            self.done.append(frozenset().union(*[max([*p.done, p.now], key=_worth) for p in parts]))
        else:
            self.add(frozenset().union(*[p.now for p in parts]))

    def _repeated(self, least: int, most: int, items) -> None:
        part = _Strings()
        part.read(items)
        if least == 0:
            self.add(part.now | {""} if most == 1 and not part.done else None)
            return
        for _ in range(min(least, MOST)):
            self.read(items)
        if most != least or least > MOST:
            self.end()


def _worth(strings: Strings) -> int:
    return min(map(len, strings), default=0)


def mandatory_trigrams(pattern: str) -> Query:
    """The query that every text matching ``pattern`` satisfies once its A-Z are lower-cased; empty if nothing is sure.

    Nothing is sure of a pattern that Python cannot read, or reads otherwise than Java does: sets within sets, and
    letters of any script in either case.
    """
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("error")
            items = parser.parse(pattern)
    except (re.error, Warning):
        return []
    if re.search(r"\(\?[a-zA-Z]*[uU]|\[[^\]]*\[", pattern):
        return []
    found = _Strings()
    found.read(items)
    found.end()
    query = []
    for strings in found.done:
        parts = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in (s.translate(_LOWER) for s in strings)}
        if parts and all(parts):
            least = [p for p in parts if not any(other < p for other in parts)]  # more trigrams than another part has say nothing
            query.append(sorted(map(sorted, least)))
    return query
