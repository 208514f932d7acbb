"""Search-term helpers.

Store searches are case-insensitive substring matches in which ``%`` and
``_`` typed by the user stay wildcards, as in SQL ``LIKE``.  A backslash
escapes ``%``, ``_`` or another backslash; before any other character it
means nothing and is dropped, because Spark rejects such an escape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_term(term: str | None, trim: bool) -> str | None:
    """The term as the search sees it, or None when there is nothing to match."""
    if term is None:
        return None
    if trim:
        term = term.strip()
    return term if term != "" else None


def like_pattern(term: str) -> str:
    """``%term%`` with user wildcards kept and only valid escapes left."""
    out: list[str] = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1] if i + 1 < len(term) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            if nxt is None:
                out.append("\\\\")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def contains_ci(col: Column, term: str) -> Column:
    """Case-insensitive ``LIKE '%term%'``; NULL input gives NULL (no match)."""
    return col.ilike(like_pattern(term))


def any_contains_ci(cols: list[Column], term: str | None) -> Column:
    """True when any column contains the term; always true without a term."""
    if term is None:
        return F.lit(True)
    tests = [F.coalesce(contains_ci(c, term), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, tests)


def ordered_words_pattern(term: str) -> str | None:
    """``%w1%w2%...%`` for words that must occur in order, or None if no words."""
    words = term.split()
    if not words:
        return None
    return "%" + "%".join(like_pattern(w)[1:-1] for w in words) + "%"


def join_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``, NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
