"""Word splitting of category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed. Case, punctuation and accents are kept.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for empty or blank text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
