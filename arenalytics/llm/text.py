"""Column expressions for splitting text into words and lines, shared by the text operators.

A NULL text is an empty text everywhere in this package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: the separators of space-separated words.
SPACES = r"[\x20\x09-\x0D]+"
# Everything ASCII that is neither a digit nor a lower-case letter separates plain words.
NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(text: Column) -> Column:
    """The text, or the empty text for NULL."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case.

    ``lower`` does just that on pure ASCII text and is much faster there.
    """
    text = text_or_empty(text)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def space_words(text: Column) -> Column:
    """The words between ASCII white space, in order."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, in order."""
    return F.array_remove(F.split(ascii_lower(text), NOT_PLAIN), "")
