"""Column expressions for corpus text.

A token is a maximal run of characters other than the five word separators
below. Vertical tab, no-break space, ideographic space and every other
character stay inside tokens, and nothing is case-folded or normalised, so
tokens compare as exact bytes. All expressions are built-in Spark SQL and run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word separators: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = " \t\n\r\f"

# One token: a run of anything but a word separator (Java regex syntax).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A run of word separators.
SEPARATOR_RUN_PATTERN = r"[ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order of appearance; null text gives null.

    Splitting at separator runs and dropping the empty strings a leading or
    trailing separator leaves is cheaper than matching every token.
    """
    parts = F.split(_col(text), SEPARATOR_RUN_PATTERN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def line_pieces(text: Column | str) -> Column:
    """Array of the non-empty pieces of ``text`` cut at line feeds, in order.

    Only line feeds cut: a carriage return before a line feed stays at the end
    of its piece and a piece of blanks is kept. Null text gives null.
    """
    return F.filter(F.split(_col(text), "\n", -1), lambda p: p != F.lit(""))


def collection_of(file_path: Column | str) -> Column:
    """The text between the first and second '/' of a path, '' if there are fewer than two."""
    p = _col(file_path)
    return F.when(F.size(F.split(p, "/", -1)) >= 3, F.split(p, "/", -1).getItem(1)).otherwise(
        F.lit("")
    )


def has_visible_char(text: Column | str) -> Column:
    """True when ``text`` holds a character outside the Unicode White_Space property."""
    return F.regexp_like(
        _col(text),
        F.lit(r"[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"),
    )
