"""String expressions for tokenising text and reading titles."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not white space. (?U) makes \s match every
# Unicode White_Space character (tab, no-break space, ...); U+001C..U+001F are added because
# Python's str.split also treats the four information separators as white space.
TOKEN_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"

# The 32 ASCII punctuation characters, stripped from both ends of a token.
ASCII_PUNCTUATION = string.punctuation


def tokenize(text: Column) -> Column:
    """Array of the non-white-space runs of ``text``; an empty or blank text gives []."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def normalize_token(token: Column) -> Column:
    """Strip ASCII punctuation from both ends, then lower-case. A token made only of
    punctuation becomes the empty string; inner and non-ASCII punctuation stays."""
    return F.lower(F.btrim(token, F.lit(ASCII_PUNCTUATION)))


def title_year(title: Column) -> Column:
    """Year of a ``Title (YYYY)`` string: the four characters just before the last one,
    as an int, or NULL unless they are four ASCII digits."""
    four = F.substring(title, -5, 4)
    return F.when((F.length(title) >= 5) & four.rlike("^[0-9]{4}$"), four.cast("int"))


def title_without_year(title: Column) -> Column:
    """The title with its last six characters (`` (YYYY)``) removed."""
    return F.substring(title, F.lit(1), F.greatest(F.length(title) - 6, F.lit(0)))
