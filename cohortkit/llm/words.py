"""Words of a text as an array column, made by Spark's own functions alone."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII = [chr(k) for k in range(128)]
# ASCII characters that end a word: all but letters, and all but letters and digits.
NOT_LETTERS = "".join(c for c in _ASCII if c not in ascii_letters)
NOT_ALPHANUMERIC = "".join(c for c in _ASCII if c not in ascii_letters + digits)


def spaced_words(text: Column, breaks: str = NOT_ALPHANUMERIC) -> Column:
    """``text`` with A-Z in lower case and a space for each of the ``breaks``."""
    return F.translate(text, ascii_uppercase + breaks, ascii_lowercase + " " * len(breaks))


def word_list(text: Column, breaks: str = NOT_ALPHANUMERIC) -> Column:
    """Runs of characters outside ``breaks``, with A-Z in lower case; empty for null and for texts without words."""
    return F.array_remove(F.split(F.coalesce(spaced_words(text, breaks), F.lit("")), " "), "")
