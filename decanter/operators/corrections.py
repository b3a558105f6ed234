"""What later deliveries of an invoice changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import csv as csvf


def sales_corrections(lines: DataFrame) -> DataFrame:
    """One row per field that differs between a version of an invoice and the one before it.

    ``lines`` has invoice, arrived_at, line_id and the raw line as value. Versions are
    ordered by arrival, then line_id. A field that a line doesn't have counts as empty,
    and quotes that a field doesn't need change nothing.

    Few invoices are delivered twice, so the others are dropped before any line is
    split. Versions are compared within each delivery first. Between deliveries only
    the first and the last line of each are needed, so an invoice that holds a large
    share of all lines is spread over as many groups as there were deliveries.
    """
    repeated = lines.groupBy("invoice").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    versions = lines.join(repeated, "invoice", "left_semi").repartition("invoice", "arrived_at")
    version = F.struct("line_id", "value")

    delivery = Window.partitionBy("invoice", "arrived_at").orderBy("line_id")
    within = versions.select("invoice", F.lag(version).over(delivery).alias("old"), version.alias("new"))
    ends = versions.groupBy("invoice", "arrived_at").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("invoice").orderBy("arrived_at"))
    between = ends.select("invoice", earlier.alias("old"), F.col("first").alias("new"))

    changed = within.union(between).where("old.value != new.value")
    fields = F.arrays_zip(csvf.raw_fields(F.col("old.value")).alias("old"), csvf.raw_fields(F.col("new.value")).alias("new"))
    compared = changed.select(
        F.col("new.line_id").alias("line_id"),
        F.col("old.line_id").alias("previous_line_id"),
        "invoice",
        F.posexplode(fields).alias("field_no", "field"),
    )
    return compared.select(
        "line_id",
        F.col("field_no").cast("int").alias("field_no"),
        "previous_line_id",
        "invoice",
        F.coalesce(csvf.unquote(F.col("field.old")), F.lit("")).alias("old_value"),
        F.coalesce(csvf.unquote(F.col("field.new")), F.lit("")).alias("new_value"),
    ).where("old_value != new_value")
