"""Column expressions for splitting and testing text.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
# A term that consists of Unicode letters only.
LETTERS_ONLY_PATTERN = r"^\p{L}+$"


def word_tokens(text: Column) -> Column:
    """Array of the word tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def is_letters_only(term: Column) -> Column:
    """True when every character of ``term`` is a Unicode letter."""
    return term.rlike(LETTERS_ONLY_PATTERN)


def split_on_spaces(line: Column) -> Column:
    """Split at every U+0020 and drop empty tokens; tabs stay inside tokens."""
    return F.filter(F.split(line, " "), lambda t: t != F.lit(""))


def split_on_spaces_keep_empty(line: Column) -> Column:
    """Split at every U+0020 keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, as a classic string splitter does, so an
    empty line gives one empty token and a line of spaces only gives none.
    """
    # Remove the run of trailing spaces, then split. An all-space line becomes the
    # empty string after trimming, which must give no tokens rather than one.
    trimmed = F.regexp_replace(line, r" +\z", "")
    parts = F.split(trimmed, " ")
    return F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(parts)


def strip_control_and_spaces(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces, tabs)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
