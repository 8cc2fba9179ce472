"""Boolean trigram queries: what any text that matches a regular expression must contain.

A query is a conjunction of clauses, each a set of byte trigrams of which one at least
must occur. Letters are folded to lower case, so one index serves patterns in either
case. An empty query says nothing: the pattern has to be tried on every text.
"""

from __future__ import annotations

import re
from itertools import product

# Longest list of alternative strings that is followed through a pattern.
_MOST_STRINGS = 64

Query = frozenset[frozenset[bytes]]


def _folded(code: int) -> str:
    """The character, in lower case if it is an ASCII letter."""
    return chr(code).lower() if code < 128 else chr(code)


def _trigrams(text: str) -> set[bytes]:
    data = text.encode("utf-8")
    return {data[i : i + 3] for i in range(len(data) - 2)}


def _needed(strings: set[str]) -> Query:
    """Clauses that hold if one of the strings occurs."""
    each = [_trigrams(s) for s in strings]
    if not each or not all(each):
        return frozenset()
    if len(each) == 1:
        return frozenset(frozenset([t]) for t in each[0])
    return frozenset([frozenset(min(t) for t in each)]) | frozenset(
        frozenset([t]) for t in set.intersection(*each)
    )


def _walk(tokens) -> tuple[set[str] | None, Query]:
    """(every string the tokens can match, or None if too many; the clauses they need)."""
    exact: set[str] | None = {""}
    # The exact strings matched since the last part that can match anything.
    run, query = {""}, frozenset()
    for kind, value in tokens:
        name = str(kind)
        own: set[str] | None = None
        inner: Query = frozenset()
        if name == "LITERAL":
            own = {_folded(value)}
        elif name == "IN":
            if all(str(k) == "LITERAL" for k, _ in value) and len(value) <= 8:
                own = {_folded(v) for _, v in value}
        elif name == "SUBPATTERN":
            own, inner = _walk(value[3])
        elif name == "BRANCH":
            walked = [_walk(branch) for branch in value[1]]
            if all(strings is not None for strings, _ in walked):
                own = set().union(*(strings for strings, _ in walked))
            else:
                inner = frozenset.intersection(*(q for _, q in walked))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, part = value
            strings, needs = _walk(part)
            if (low, high) == (0, 1) and strings is not None:
                own = strings | {""}
            elif low == high == 1:
                own, inner = strings, needs
            elif low > 0:
                inner = needs if strings is None else _needed(strings)
        elif name == "AT":
            own = {""}
        query |= inner
        if own is not None and len(run) * len(own) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, own)}
            exact = None if exact is None else {a + b for a, b in product(exact, own)}
        else:
            query |= _needed(run)
            run, exact = own if own is not None else {""}, None
    return exact, query | (_needed(run) if exact is None else frozenset())


def trigram_query(pattern: str) -> Query:
    """The clauses that every text matching ``pattern`` fulfils."""
    strings, query = _walk(re._parser.parse(pattern))
    return query | (_needed(strings) if strings is not None else frozenset())
