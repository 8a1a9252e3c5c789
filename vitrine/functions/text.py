"""Text folding and phrase matching.

Matching is by plain substring of folded text: no word boundaries, no accent or
apostrophe folding. Folding maps the dotted capital I to a plain ``i`` before
lowercasing, because Spark lowercases it to ``i`` plus a combining dot, which
would stop ``İndirim`` from matching ``indirim``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_CAPITAL_I = "İ"


def fold(c: Column) -> Column:
    """Lowercase a text column after mapping the dotted capital I to ``i``."""
    return F.lower(F.translate(c, DOTTED_CAPITAL_I, "i"))


def fold_literal(s: str) -> str:
    """The same folding for a phrase given in Python."""
    return s.replace(DOTTED_CAPITAL_I, "i").lower()


def content_text(title: Column, description: Column) -> Column:
    """Folded ``title + ' ' + description``; a NULL description is empty, a NULL title gives NULL."""
    return fold(F.concat(title, F.lit(" "), F.coalesce(description, F.lit(""))))


def contains_any(text: Column, phrases: tuple[str, ...] | list[str]) -> Column:
    """True when any phrase occurs in the text; NULL text gives NULL."""
    if not phrases:
        return F.when(text.isNotNull(), F.lit(False))
    return reduce(lambda a, b: a | b, [text.contains(F.lit(fold_literal(p))) for p in phrases])


def normalise_handle(c: Column) -> Column:
    """Handle as typed to a comparable key: trim white space, drop every leading '@', lowercase."""
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(F.regexp_replace(trimmed, r"^@+", ""))
