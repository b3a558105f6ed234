"""Validation of parsed sale lines.

A line fails with the first of these reasons, checked in order:

``too_few_fields``  fewer than 23 quote-aware fields (blank lines included)
``short_date``      the sale date is shorter than two characters
``bad_amount``      the amount is not a plain decimal (``$12.00``, ``1,234.00``,
                    ``N/A`` and empty text all fail); any length will do
``bad_location``    the point text is neither empty nor a readable point

The city and month summary needs the first three to hold; a malformed point
only makes the location unknown there. Quarantine keeps the failing line's
file, line number and raw text so that it can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.sources.lines import FULL_SALE_FIELDS, HEADER_PREFIX, is_header_by_prefix, with_sale_fields

REASONS = ("too_few_fields", "short_date", "bad_amount", "bad_location")


class InvalidSalesError(ValueError):
    """Raised when a run is set to stop on invalid sale lines and finds some."""


def summary_failure(n_fields: Column, sale_date: Column, sale_amount: Column) -> Column:
    """First reason the summary cannot use a line, NULL when it can."""
    return (
        F.when(n_fields < FULL_SALE_FIELDS, F.lit("too_few_fields"))
        .when(~V.has_month(sale_date), F.lit("short_date"))
        .when(~V.is_plain_decimal(sale_amount), F.lit("bad_amount"))
    )


def failure_reason(
    n_fields: Column, sale_date: Column, sale_amount: Column, location: Column
) -> Column:
    """First failing check of a parsed sale line, NULL for a good line."""
    return F.coalesce(
        summary_failure(n_fields, sale_date, sale_amount),
        F.when((location != "") & ~V.is_point(location), F.lit("bad_location")),
    )


def with_reason(sales: DataFrame) -> DataFrame:
    """Add ``reason`` to parsed sale lines."""
    return sales.withColumn(
        "reason",
        failure_reason(F.col("n_fields"), F.col("sale_date"), F.col("sale_amount"), F.col("location")),
    )


def with_summary_validity(sales: DataFrame) -> DataFrame:
    """Add ``reason`` as the summary sees it (a malformed point is allowed)."""
    return sales.withColumn(
        "reason", summary_failure(F.col("n_fields"), F.col("sale_date"), F.col("sale_amount"))
    )


def validate_sales(sales: DataFrame) -> DataFrame:
    """Quarantine rows: every parsed line that fails, with its first reason."""
    return (
        with_reason(sales)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "value", "reason")
    )


def line_outcomes(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Every raw line with its outcome: ``header``, a failure reason or ``ok``.

    The header test looks at the raw text, so a header line is ``header``
    whatever its fields hold.
    """
    header = is_header_by_prefix(F.col("value"), prefix)
    parsed = with_sale_fields(lines)
    reason = failure_reason(F.col("n_fields"), F.col("sale_date"), F.col("sale_amount"), F.col("location"))
    return parsed.withColumn(
        "outcome", F.when(header, F.lit("header")).otherwise(F.coalesce(reason, F.lit("ok")))
    )


def validation_summary(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Raw line count per outcome; the counts sum to the number of lines."""
    return line_outcomes(lines, prefix).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def enforce_valid(sales: DataFrame, on_error: str = "fail", summary_only: bool = True) -> DataFrame:
    """Keep the lines that pass; stop at the first failing line or drop the failing ones.

    With ``on_error='fail'`` the check is an ``assert_true`` inside the
    filter, so it runs in the tasks as the lines stream past and the error
    names the line and its reason; no separate pass over the data is made.
    ``summary_only`` uses the summary's checks (a malformed point passes).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    checked = with_summary_validity(sales) if summary_only else with_reason(sales)
    if on_error == "drop":
        return checked.where(F.col("reason").isNull()).drop("reason")
    message = F.concat(F.lit("invalid sale line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason"))
    return checked.where(F.assert_true(F.col("reason").isNull(), message).isNull()).drop("reason")


def check_quarantine(quarantine: DataFrame, on_error: str = "continue") -> int:
    """Count quarantined lines and stop the run when ``on_error='fail'``.

    Counting reads the quarantine once; callers that also write it should
    write first and count the written copy.
    """
    if on_error not in ("continue", "fail"):
        raise ValueError(f"on_error must be 'continue' or 'fail', not {on_error!r}")
    bad = quarantine.count()
    if bad and on_error == "fail":
        raise InvalidSalesError(f"{bad} sale lines failed validation")
    return bad
