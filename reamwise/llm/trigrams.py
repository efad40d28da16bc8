"""Which trigrams a text must hold to match a regular expression."""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Spelled-out variants of an expression; beyond them a part counts as "anything".
MOST_VARIANTS = 400
MOST_CLASS = 8


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Boolean trigram query of a pattern: alternatives, each a set of trigrams that all must occur.

    Trigrams are lower-case and meant for lower-cased texts.  An empty list means
    that the pattern has matches without any mandatory trigram, so every text
    must be scanned.
    """
    wanted = {frozenset(part[i:i + 3] for part in variant for i in range(len(part) - 2))
              for variant in _variants(_parser.parse(pattern))}
    if frozenset() in wanted:
        return []
    return sorted((w for w in wanted if not any(o < w for o in wanted)), key=sorted)


# A variant is a tuple of literal parts with anything between them; ("ab", "") is "ab" followed by anything.
_ANYTHING = {("", "")}


def _join(left: set[tuple[str, ...]], right: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    if len(left) * len(right) > MOST_VARIANTS:
        right = _ANYTHING
    return {a[:-1] + (a[-1] + b[0],) + b[1:] for a in left for b in right}


def _variants(nodes) -> set[tuple[str, ...]]:
    out = {("",)}
    for kind, value in nodes:
        if kind is op.LITERAL:
            step = {(chr(value).lower(),)}
        elif kind is op.IN:
            step = _members(value)
        elif kind is op.SUBPATTERN:
            step = _variants(value[-1])
        elif kind is op.BRANCH:
            step = set().union(*(_variants(branch) for branch in value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            if (least, most) == (0, 1):
                step = _variants(inner) | {("",)}
            else:
                step = _join(_variants(inner), _ANYTHING) if least else _ANYTHING
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            step = {("",)}
        else:
            step = _ANYTHING
        out = _join(out, step)
    return out


def _members(items) -> set[tuple[str, ...]]:
    chars: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            chars.add(chr(value).lower())
        elif kind is op.RANGE and value[1] - value[0] < MOST_CLASS:
            chars.update(chr(c).lower() for c in range(value[0], value[1] + 1))
        else:
            return _ANYTHING
    return {(c,) for c in chars} if 0 < len(chars) <= MOST_CLASS else _ANYTHING
