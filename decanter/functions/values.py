"""Column expressions that turn field text into months, money, points and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus, digits, then optionally a point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Sums are exact: amounts are read as decimals of the greatest width, and only
# the final total is turned into a double. A plain decimal that doesn't fit stops
# the job rather than being left out or rounded.
FRACTION_DIGITS = 12
EXACT_AMOUNT = f"decimal(38,{FRACTION_DIGITS})"
TOO_FINE = rf"\.[0-9]{{{FRACTION_DIGITS}}}[0-9]*[1-9]"

# Money as stored by the amount parser: cents, up to 16 integer digits.
MONEY = "decimal(18,2)"

# A point text without its parentheses: a tag, two plain decimals and perhaps further tokens.
POINT = r"^[^ ]*+ -?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?( |\z)"

# Text of a location whose point is unknown.
UNKNOWN_POINT = "POINT (null,null)"


def month_text(sale_date: Column) -> Column:
    """First two characters of the date text; the year is dropped."""
    return F.substring(sale_date, 1, 2)


def has_month(sale_date: Column) -> Column:
    return F.char_length(sale_date) >= 2


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def exact_amount(text: Column) -> Column:
    """Decimal value of a plain-decimal text, NULL for anything else.

    Raises an error for a plain decimal with more than 26 integer digits or 12
    fraction digits.
    """
    too_long = F.raise_error(F.concat(F.lit("amount doesn't fit: "), text)).cast(EXACT_AMOUNT)
    value = F.when(text.rlike(TOO_FINE), too_long).otherwise(F.coalesce(text.try_cast(EXACT_AMOUNT), too_long))
    return F.when(is_plain_decimal(text), value)


def money(text: Column) -> Column:
    """decimal(18,2) of a plain decimal with at most two fraction digits that fits."""
    ok = F.coalesce(text.rlike(r"^-?0*[0-9]{1,16}(\.[0-9]{1,2})?\z"), F.lit(False))
    return F.when(ok, text.try_cast(MONEY))


def fill_location(location: Column) -> Column:
    """The location text, or the unknown-point text when it is empty."""
    return F.when(location == "", F.lit(UNKNOWN_POINT)).otherwise(location)


def point_tokens(location: Column) -> Column:
    """Tokens of a point text: parentheses removed, split at single spaces."""
    return F.split(F.translate(location, "()", ""), " ", -1)


def point_struct(location: Column) -> Column:
    """struct(longitude, latitude) of a point text, NULL unless both parse.

    Tokens 1 and 2 must both be decimal numbers; token 0 (the ``POINT`` tag)
    is not checked and further tokens are ignored.
    """
    tokens = point_tokens(location)
    lon = F.get(tokens, F.lit(1))
    lat = F.get(tokens, F.lit(2))
    known = is_plain_decimal(lon) & is_plain_decimal(lat)
    return F.when(
        known,
        F.struct(lon.cast("double").alias("longitude"), lat.cast("double").alias("latitude")),
    )


def is_point(location: Column) -> Column:
    """Whether :func:`point_struct` reads the text, found without splitting it."""
    bare = F.replace(F.replace(location, F.lit("("), F.lit("")), F.lit(")"), F.lit(""))
    return F.coalesce(bare.rlike(POINT), F.lit(False))


def point_state(location: Column) -> Column:
    """``empty``, ``known`` or ``malformed``."""
    return (
        F.when(location == "", F.lit("empty"))
        .when(point_struct(location).isNotNull(), F.lit("known"))
        .otherwise(F.lit("malformed"))
    )


def calendar_date(text: Column) -> Column:
    """Date of ``MM/dd/yyyy``, ``M/d/yyyy`` or ``yyyy-MM-dd`` text; NULL otherwise.

    The shape is checked with a pattern first so that only real calendar
    dates (no 02/30) come out of the lenient-free ``try_to_date``.
    """
    slash = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    dashed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return (
        F.when(slash, F.try_to_date(text, "M/d/yyyy"))
        .when(dashed, F.try_to_date(text, "yyyy-MM-dd"))
    )


def utc_date(moment: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def month_number(day: Column) -> Column:
    """Months since year 0 of a date, so that months can be counted and compared."""
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def year_month(text: Column) -> Column:
    """``yyyy-MM`` of a calendar date text, NULL when it is no date."""
    return F.date_format(calendar_date(text), "yyyy-MM")
