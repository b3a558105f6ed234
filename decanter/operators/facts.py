"""Per-line projections of parsed sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions import csv as csvf
from decanter.functions import values as V
from decanter.functions.text import words
from decanter.operators.validate import summary_failure
from decanter.sources.lines import CATEGORY_FIELDS, FULL_SALE_FIELDS, is_header_by_prefix


def usable_sales(sales: DataFrame) -> DataFrame:
    """Sale lines a join can use: at least 23 fields and a two-character date."""
    return sales.where((F.col("n_fields") >= FULL_SALE_FIELDS) & V.has_month(F.col("sale_date")))


def usable_invoices(lines: DataFrame) -> DataFrame:
    """Distinct invoices of the raw lines that :func:`usable_sales` keeps, headers left out.

    Only the first two fields are read and the commas counted, which costs far
    less than splitting the lines. Joins use it to find what has no sale.
    """
    value = F.col("value")
    usable = ~is_header_by_prefix(value) & csvf.has_fields(value, FULL_SALE_FIELDS) & V.has_month(csvf.second_field_unquoted(value))
    return lines.where(usable).select(csvf.first_field_unquoted(value).alias("invoice")).distinct()


def sale_facts(sales: DataFrame) -> DataFrame:
    """(line_id, invoice, month, city, sale_amount, location) of usable lines.

    The month is the date's first two characters, so all years of a month
    merge; the amount stays text; an empty location becomes the unknown-point
    text.
    """
    return usable_sales(sales).select(
        "line_id",
        "invoice",
        V.month_text(F.col("sale_date")).alias("month"),
        "city",
        "sale_amount",
        V.fill_location(F.col("location")).alias("location"),
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    """Lines the summary can use, with ``month`` and exact ``amount`` added."""
    ok = summary_failure(F.col("n_fields"), F.col("sale_date"), F.col("sale_amount")).isNull()
    return sales.where(ok).withColumns(
        {
            "month": V.month_text(F.col("sale_date")),
            "amount": V.exact_amount(F.col("sale_amount")),
        }
    )


def sale_coordinates(sales: DataFrame) -> DataFrame:
    """Longitude and latitude of every line with a point field; both or neither."""
    point = V.point_struct(F.col("location"))
    return (
        sales.where(F.col("n_fields") >= 8)
        .withColumn("_point", point)
        .select("line_id", "location", F.col("_point.longitude"), F.col("_point.latitude"))
    )


def sale_amounts(sales: DataFrame) -> DataFrame:
    """Amount text as decimal(18,2) money, with a validity flag."""
    return (
        sales.where(F.col("n_fields") >= FULL_SALE_FIELDS)
        .withColumn("amount", V.money(F.col("sale_amount")))
        .select("line_id", "sale_amount", "amount", F.col("amount").isNotNull().alias("valid"))
    )


def category_tokens(sales: DataFrame) -> DataFrame:
    """One row per word of the category name, with its 0-based position."""
    return (
        sales.where(F.col("n_fields") >= CATEGORY_FIELDS)
        .select("line_id", F.posexplode(words(F.col("category_name"))).alias("pos", "word"))
        .withColumn("pos", F.col("pos").cast("int"))
    )
