"""Joining sale lines to the outside labeller's invoice labels.

A full outer join cannot split a skewed partition, so every "keep unmatched
rows from both sides" join here is written as a left outer join from the
sales side plus an anti join for labels that match no sale. The left join
can be split by adaptive skew handling when one invoice carries a large share
of the lines, and the anti join probes the distinct sale invoices, which
partial aggregation has already reduced. The caller can find those invoices in
the raw lines (:func:`decanter.operators.facts.usable_invoices`), so that every
line is split only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_label_per_invoice(labels: DataFrame) -> DataFrame:
    """One label per invoice: the lowest in byte order (empty counts)."""
    return labels.groupBy("invoice").agg(F.min("label").alias("label"))


def sale_invoices(sales: DataFrame) -> DataFrame:
    """Distinct invoice texts of sale lines."""
    return sales.select("invoice").distinct()


def enrich(facts: DataFrame, labels: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Sale facts with the invoice's single label; labels without a sale kept.

    ``labels`` must hold at most one row per invoice (see
    :func:`lowest_label_per_invoice`), so no sale line is repeated. ``invoices``
    are the distinct invoices of ``facts``; without it they are read from there.
    """
    matched = facts.join(labels, "invoice", "left").select(
        "invoice", "month", "city", "sale_amount", "location", "label"
    )
    orphans = labels.join(sale_invoices(facts) if invoices is None else invoices, "invoice", "left_anti").select(
        "invoice",
        F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("sale_amount"),
        F.lit(None).cast("string").alias("location"),
        "label",
    )
    return matched.unionByName(orphans)


def join_labels(sales: DataFrame, labels: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Every (sale line, label line) pair with the same invoice, plus unmatched lines.

    ``sales`` has ``invoice`` and ``line_id``; ``labels`` has ``invoice``,
    ``line_id`` and ``label``; ``invoices`` is as in :func:`enrich`.
    """
    s = sales.select("invoice", F.col("line_id").alias("sale_line_id"))
    lab = labels.select("invoice", F.col("line_id").alias("label_line_id"), "label")
    matched = s.join(lab, "invoice", "left")
    unmatched = lab.join(sale_invoices(sales) if invoices is None else invoices, "invoice", "left_anti").select(
        "invoice", F.lit(None).cast("bigint").alias("sale_line_id"), "label_line_id", "label"
    )
    return matched.select("invoice", "sale_line_id", "label_line_id", "label").unionByName(unmatched)


def cogroup_invoices(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Each invoice's sale lines and labels side by side, repeats kept.

    Each side is collected per invoice with partial aggregation before the
    join, so the join is one-to-one. The arrays hold every line of an
    invoice, so one invoice with very many lines makes one large row.
    """
    sale_struct = F.struct("month", "city", "sale_amount", "location")
    sales_side = facts.groupBy("invoice").agg(F.sort_array(F.collect_list(sale_struct)).alias("sales"))
    label_side = labels.groupBy("invoice").agg(F.sort_array(F.collect_list("label")).alias("labels"))
    return sales_side.join(label_side, "invoice", "full_outer").select("invoice", "sales", "labels")
