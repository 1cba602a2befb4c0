"""Text expressions: title case and ordered keyword routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    A run starts at the beginning or after any non-letter (space, digit,
    hyphen, underscore), and letters include every Unicode letter, so
    ``'SME'`` -> ``'Sme'`` and ``' sme-x'`` -> ``' Sme-X'``.  Surrounding spaces
    are kept.  Built from a zero-width split so it stays a JVM expression.
    """
    s = _col(c)
    parts = F.split(s, r"(?<=\P{L})")
    cased = F.transform(
        parts,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 2147483647))),
    )
    return F.when(s.isNotNull(), F.array_join(cased, ""))


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """True when the text contains any of the phrases (plain substrings)."""
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | text.contains(phrase)
    return cond


def first_match(text: Column, rules: Sequence[tuple[str, Sequence[str]]], default=None) -> Column:
    """Label of the first rule with a phrase contained in the text.

    ``rules`` is an ordered list of ``(label, phrases)``; the first rule that
    matches wins, as a chain of CASE branches evaluated row by row on the JVM.
    """
    expr = None
    for label, phrases in rules:
        cond = contains_any(text, phrases)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr
