"""What the text operators agree on: which characters part words, and how A-Z is lower-cased."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space characters; every other character belongs to a word.
SPACE = " \t\n\x0b\x0c\r"
#: A word, as a pattern for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """All words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
