"""Column expressions that split raw comma-separated sale lines.

Two splitting rules are supported:

* quote-aware: a comma separates fields only when an even number of double
  quotes precede it on the line; quotes that open or close a quoted span are
  removed and a doubled quote inside a span stands for one quote. A quote in
  the middle of a field toggles quoting just like one at its start, so
  ``a,b"c,d"e,f`` has the three fields ``a``, ``bc,de`` and ``f``.
* quote-blind: every comma separates fields and quotes stay in the pieces.

Both are pure JVM expressions (regular expressions and array access), so they
run inside whole-stage code generation and never leave the executor's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match on the line with a comma put in front: a run of
# characters that are neither comma nor quote, or a quoted span (which may run
# to the end of the line when it is never closed). Possessive quantifiers keep
# the Java matcher linear and its stack flat on lines thousands of characters
# long.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

# The first field of a line, quotes still in place.
_FIRST_FIELD_PATTERN = r'^((?:[^,"]++|"[^"]*+(?:"|$))*+)'

# The second field, quotes still in place.
_SECOND_FIELD_PATTERN = r'^(?:[^,"]++|"[^"]*+(?:"|$))*+,((?:[^,"]++|"[^"]*+(?:"|$))*+)'

# One quoted span inside a raw field. Group 1 is the span's text; group 2 is
# captured when another span starts right after the closing quote, which makes
# the closing and opening quotes one escaped quote.
_QUOTED_SPAN = r'"([^"]*+)(?:"(?=(")?)|$)'


def raw_fields(line: Column) -> Column:
    """Array of the line's quote-aware fields, quotes still in place.

    A line without any quote splits at every comma, which the literal split
    does several times faster than the pattern; only quoted lines pay for it.
    """
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)).otherwise(
        F.split(line, ",", -1)
    )


def unquote(raw_field: Column) -> Column:
    """Remove the quoting from one raw field; a doubled quote in a span is one quote."""
    return F.when(
        raw_field.contains('"'),
        F.regexp_replace(raw_field, F.lit(_QUOTED_SPAN), F.lit("$1$2")),
    ).otherwise(raw_field)


def field(fields: Column, index: int) -> Column:
    """Unquoted field ``index`` (0-based) of an array from :func:`raw_fields`, or NULL."""
    return unquote(F.get(fields, F.lit(index)))


def field_or_empty(fields: Column, index: int) -> Column:
    """Like :func:`field`, but a field the line does not have is the empty string."""
    return F.coalesce(field(fields, index), F.lit(""))


def blind_pieces(line: Column) -> Column:
    """Split at every comma; quote characters stay and trailing empty pieces count."""
    return F.split(line, ",", -1)


def first_field_unquoted(line: Column) -> Column:
    """The line's first quote-aware field with its quoting removed.

    Matches only the start of the line instead of splitting all of it.
    """
    return unquote(F.regexp_extract(line, _FIRST_FIELD_PATTERN, 1))


def second_field_unquoted(line: Column) -> Column:
    """The line's second quote-aware field, empty if it has none; the rest isn't split."""
    plain = F.substring_index(F.substring_index(line, ",", 2), ",", -1)
    quoted = unquote(F.regexp_extract(line, _SECOND_FIELD_PATTERN, 1))
    return F.when(line.contains('"'), quoted).when(line.contains(","), plain).otherwise("")


def has_fields(line: Column, n: int) -> Column:
    """Whether the line has at least ``n`` quote-aware fields, found without splitting it."""
    commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","), F.lit("")))
    quoted = line.rlike(rf'^(?:(?:[^,"]++|"[^"]*+(?:"|$))*+,){{{n - 1}}}')
    return F.when(line.contains('"'), quoted).otherwise(commas >= n - 1)


def text_before_first_comma(line: Column) -> Column:
    """Everything before the first comma, or the whole line when it has none."""
    return F.substring_index(line, ",", 1)
