"""Aggregations of valid sale lines by month and city (or other keys).

The three summary measures are written as aggregate Column expressions so
that one ``agg`` computes all of them in a single pass with map-side partial
aggregation. A city that holds a large share of all lines is then reduced to
one partial row per task before the exchange, so hot keys do not skew the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions import values as V

SUMMARY_KEYS = ("month", "city")


def total_sales_expr(amount: str = "amount") -> Column:
    """Exact decimal sum, returned as double."""
    return F.sum(F.col(amount)).cast("double")


def lowest_known_point_expr(invoice: str = "invoice", point: str = "_point") -> Column:
    """struct(invoice, longitude, latitude) of the lowest invoice with a known point.

    ``point`` names a column made by :func:`with_point`. Equal invoices fall
    to the lower longitude, then latitude. NULL when no line of the group has
    a known point.
    """
    p = F.col(point)
    return F.min(
        F.when(
            p.isNotNull(),
            F.struct(F.col(invoice).alias("invoice"), p.longitude.alias("longitude"), p.latitude.alias("latitude")),
        )
    )


def with_point(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``_point`` = struct(longitude, latitude) of the location text, read once per row."""
    return df.withColumn("_point", V.point_struct(F.col(location)))


def top_label_expr(label: str = "label") -> Column:
    """Most frequent non-NULL label; ties go to the lowest label."""
    return F.mode(F.col(label), deterministic=True)


def total_sales(valid: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    return valid.groupBy(*keys).agg(
        total_sales_expr().alias("total_sales"), F.count(F.lit(1)).alias("n_lines")
    )


def first_location(valid: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    return (
        with_point(valid)
        .groupBy(*keys)
        .agg(lowest_known_point_expr().alias("_p"))
        .select(*keys, "_p.invoice", "_p.longitude", "_p.latitude")
    )


def most_frequent_label(labelled: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Label on the most lines per group, with that count.

    Counting (group, label) pairs first keeps every hash map small: at most
    one entry per label per group.
    """
    per_label = labelled.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("label")))
    return (
        per_label.groupBy(*keys)
        .agg(best.alias("_b"))
        .select(*keys, F.col("_b.label").alias("top_label"), (-F.col("_b.neg_n")).alias("n"))
    )


def summarise(labelled: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Per group: lowest invoice's known point, top label and exact total.

    Expects ``amount`` (decimal), ``invoice``, ``location`` and ``label``
    columns; a NULL label adds to the total but does not vote.
    """
    return (
        with_point(labelled)
        .groupBy(*keys)
        .agg(
            lowest_known_point_expr().alias("_p"),
            top_label_expr().alias("top_label"),
            total_sales_expr().alias("total_sales"),
        )
        .select(
            *keys,
            F.col("_p.longitude").alias("longitude"),
            F.col("_p.latitude").alias("latitude"),
            "top_label",
            "total_sales",
        )
    )


def sort_by_keys(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Order by the keys; only worth doing right before a sink."""
    return df.orderBy(*keys)
