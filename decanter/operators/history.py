"""What was known when: totals as they stood at the end of every month.

Each delivered version of an invoice is in force from its arrival until the next
one arrives. At month-ends only the last version of a month counts, so an invoice
is first reduced to one row per month of arrival and month of sale. Even an invoice
with very many lines then fits into one small group, and the raw lines are parsed
and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import values as V


def month_totals_as_known(sales: DataFrame) -> DataFrame:
    """Each sale month's lines and total as known at the end of every month.

    ``sales`` has one row per valid line: invoice, sale_day (a date), amount (exact),
    arrived_at and line_id. A line replaces the invoice's earlier one, also where
    it moves the sale to another month. A sale month has a row from the month of its
    first arrival to that of the feed's last one. Later arrivals add rows but never
    change the earlier ones.
    """
    sold, known = V.month_number(F.col("sale_day")), V.month_number(V.utc_date(F.col("arrived_at")))
    order = F.struct("arrived_at", "line_id")
    versions = (
        sales.groupBy("invoice", known.alias("known"), sold.alias("sold"))
        .agg(F.max(F.struct("arrived_at", "line_id", "amount")).alias("latest"))
        .select("invoice", "known", "sold", "latest.*")
    )
    replaced = F.lead("known").over(Window.partitionBy("invoice").orderBy(order))
    comes = F.struct("known", F.lit(1).alias("n"), "amount")
    goes = F.struct(F.col("replaced").alias("known"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount"))
    changes = (
        versions.withColumn("replaced", replaced)
        .select("sold", F.explode(F.when(F.col("replaced").isNull(), F.array(comes)).otherwise(F.array(comes, goes))).alias("change"))
        .groupBy("sold", "change.known")
        .agg(F.sum("change.n").alias("n"), F.sum("change.amount").alias("amount"))
    )
    # From here on there is at most one row for each two calendar months.
    so_far = Window.partitionBy("sold").orderBy("known")
    last = F.max("known").over(Window.partitionBy(F.lit(0)))
    standing = changes.select(
        "sold",
        "known",
        F.sum("n").over(so_far).alias("n_invoices"),
        F.sum("amount").over(so_far).cast("double").alias("total_sales"),
        F.coalesce(F.lead("known").over(so_far) - 1, last).alias("until"),
    )
    return standing.select(
        V.month_name(F.col("sold")).alias("sale_month"), F.explode(F.sequence("known", "until")).alias("at"), "n_invoices", "total_sales"
    ).select("sale_month", V.month_name(F.col("at")).alias("known_month"), "n_invoices", "total_sales")
