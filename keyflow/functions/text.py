"""Column expressions over text: words, first characters, character tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (general category L). Digits,
# punctuation, spaces, underscores and combining marks all separate words.
WORD_PATTERN = r"\p{L}+"


def words(text: Column) -> Column:
    """The words of ``text`` in reading order; an empty array when none."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def first_char(text: Column) -> Column:
    """The first code point of ``text`` as a one-character string ('' if empty)."""
    return F.substring(text, 1, 1)


def contains_any(text: Column, chars: Iterable[str]) -> Column:
    """True if ``text`` holds any of ``chars``; exact, case-sensitive code points."""
    cond = None
    for ch in chars:
        c = text.contains(ch)
        cond = c if cond is None else (cond | c)
    if cond is None:
        return F.lit(False)
    return cond


def is_blank(text: Column) -> Column:
    """Null, empty, or only white space."""
    return text.isNull() | text.rlike(r"\A\s*\z")
