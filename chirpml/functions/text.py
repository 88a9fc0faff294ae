"""Text cleaning as native column expressions.

Every step of the cleaning chain is a ``regexp_replace``/``lower``/``trim``
expression, so the whole chain stays inside whole-stage code generation and
needs no Python on the executors.  The steps are exposed one by one (each is
a query of its own) and composed by :func:`clean_text`.

Whitespace means the six characters Java's ``\\s`` matches: space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mention: "@" followed by the longest run of ASCII letters, digits, "_" and "+".
MENTION_PATTERN = r"@[\w+]*"
# Characters a cleaned word may keep: ASCII letters and "#".
SPECIAL_CHAR_PATTERN = r"[^a-zA-Z#\s]"
WHITESPACE_RUN = r"\s+"
TRAILING_WHITESPACE = r"\s+\z"
# A maximal run of one repeated character.
REPEAT_RUN = r"(.)\1+"

DEFAULT_NULL_TEXT = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null_text(c: Column | str, null_text: str = DEFAULT_NULL_TEXT) -> Column:
    """A missing text becomes the literal word ``null``; other texts are untouched."""
    return F.coalesce(_col(c), F.lit(null_text))


def _split_rejoin(c: Column) -> Column:
    """Whitespace runs become one space and trailing whitespace goes.

    This is what splitting at whitespace runs (dropping trailing empty
    pieces, keeping a leading one) and rejoining with single spaces does.
    """
    return F.regexp_replace(F.regexp_replace(c, TRAILING_WHITESPACE, ""), WHITESPACE_RUN, " ")


def strip_mentions(c: Column | str) -> Column:
    """Delete every ``@`` and the name characters after it, also mid-word.

    Words are rejoined with single spaces first, so a word that was only a
    mention leaves two adjacent spaces behind.
    """
    return F.regexp_replace(_split_rejoin(_col(c)), MENTION_PATTERN, "")


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower-casing (locale independent)."""
    return F.lower(_col(c))


def strip_special_chars(c: Column | str) -> Column:
    """Inside each word keep only ASCII letters and ``#``; pieces of a word fuse."""
    return F.regexp_replace(_split_rejoin(_col(c)), r"[^a-zA-Z# ]", "")


def squeeze_repeats(c: Column | str) -> Column:
    """Collapse each maximal run of one repeated character to one copy."""
    return F.regexp_replace(_col(c), REPEAT_RUN, "$1")


def drop_short_words(c: Column | str, min_len: int = 1) -> Column:
    """Keep words whose squeezed form has at least ``min_len`` characters.

    Kept words keep their spelling and order and are joined with single
    spaces.  With ``min_len=1`` only empty pieces go, so the step reduces to
    whitespace normalisation and is written as one regex for speed.
    """
    c = _col(c)
    if min_len <= 1:
        return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    words = F.split(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")), " ")
    kept = F.filter(words, lambda w: F.length(squeeze_repeats(w)) >= F.lit(min_len))
    return F.array_join(kept, " ")


def clean_text(c: Column | str, min_len: int = 1, null_text: str = DEFAULT_NULL_TEXT) -> Column:
    """The full cleaning chain before lemmas.

    null -> ``null``; mentions removed; lower-cased; everything but a-z, ``#``
    and whitespace removed; short words dropped and whitespace normalised.
    The result holds only a-z, ``#`` and single inner spaces.
    """
    x = F.regexp_replace(fill_null_text(c, null_text), MENTION_PATTERN, "")
    x = F.regexp_replace(F.lower(x), SPECIAL_CHAR_PATTERN, "")
    return drop_short_words(x, min_len)
