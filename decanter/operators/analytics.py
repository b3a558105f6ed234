"""Multi-level totals, shares and time series over valid sale lines.

Windows here always run over already-aggregated rows (one per city and
month, or per city and family), never over raw lines, so a window partition
holds at most a few hundred rows even when one city has a third of all sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.sources.lines import materialize


def _exact_total(amount: str = "amount"):
    return F.sum(F.col(amount))


def city_month_rollup(valid: DataFrame) -> DataFrame:
    """Totals per (month, city), per month and overall, tagged by ``level``."""
    g = F.grouping_id("month", "city")
    rolled = valid.rollup("month", "city").agg(
        _exact_total().cast("double").alias("total_sales"),
        F.count(F.lit(1)).alias("n_lines"),
        g.alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "month_city").when(F.col("_g") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "city", "total_sales", "n_lines")


def family_city_cube(valid: DataFrame) -> DataFrame:
    """Counts and totals for every (family, city), per family, per city and overall."""
    return valid.cube("family", "city").agg(
        F.count(F.lit(1)).alias("n_lines"), _exact_total().cast("double").alias("total_sales")
    )


def share_within(counts: DataFrame, whole: str, part: str) -> DataFrame:
    """Add ``share`` = n / total n of the same ``whole`` key."""
    return counts.withColumn(
        "share", (F.col("n") / F.sum("n").over(Window.partitionBy(whole))).cast("double")
    ).select(whole, part, "n", "share")


def monthly_totals(valid: DataFrame, keys=("city", "year_month")) -> DataFrame:
    """Exact total per key, kept as decimal for further arithmetic."""
    return valid.groupBy(*keys).agg(_exact_total().alias("total"))


def running_sales_by_city(valid: DataFrame) -> DataFrame:
    w = Window.partitionBy("city").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly_totals(valid)
    return totals.select(
        "city",
        "year_month",
        F.col("total").cast("double").alias("month_total"),
        F.sum("total").over(w).cast("double").alias("running_total"),
    )


def month_over_month_sales(valid: DataFrame) -> DataFrame:
    """Total next to the previous calendar month's total of the same city.

    The previous row of the city is used only when it is exactly one month
    earlier; a gap gives NULL.
    """
    totals = monthly_totals(valid).withColumn("_m", F.to_date(F.concat(F.col("year_month"), F.lit("-01"))))
    w = Window.partitionBy("city").orderBy("_m")
    prev_m = F.lag("_m").over(w)
    prev_t = F.lag("total").over(w)
    with_prev = totals.select(
        "city",
        "year_month",
        "total",
        F.when(prev_m == F.add_months(F.col("_m"), -1), prev_t).alias("prev"),
    )
    return with_prev.select(
        "city",
        "year_month",
        F.col("total").cast("double").alias("total"),
        F.col("prev").cast("double").alias("prev_total"),
        (F.col("total") - F.col("prev")).cast("double").alias("change"),
    )


def city_centroids(sales: DataFrame) -> DataFrame:
    """Mean known point per city over lines with a point field."""
    pts = materialize(sales.where(F.col("n_fields") >= 8), "_p", V.point_struct(F.col("location")))
    return (
        pts.where(F.col("_p").isNotNull())
        .groupBy("city")
        .agg(
            F.avg("_p.longitude").alias("longitude"),
            F.avg("_p.latitude").alias("latitude"),
            F.count(F.lit(1)).alias("n_points"),
        )
    )


def top_by_total(valid: DataFrame, key: str, k: int) -> DataFrame:
    """The k keys with the highest exact total, ties to the lower key; ``rank`` 1..k."""
    totals = valid.groupBy(key).agg(_exact_total().alias("_t"))
    order = [F.col("_t").desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        F.col("_t").cast("double").alias("total_sales"),
    )
