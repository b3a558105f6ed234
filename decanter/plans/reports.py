"""Reports over the sale lines that need fields or versions the summary jobs don't read.

Like the batch jobs, each takes a Spark session and the folder of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions import csv as csvf
from decanter.functions import values as V
from decanter.operators import amounts, classify, corrections, history, ml, stores
from decanter.plans import batch
from decanter.sources import lines as L

STORE_FIELDS = (("store_id", 2), ("store_title", 3), ("street", 4), ("city", 5), ("postal_code", 6), ("location", 7))
CLEAN_FIELDS = (("invoice", 0), ("sale_date", 1), ("store_id", 2), ("category_name", 11), ("sale_amount", 22))
AFFINITY_FIELDS = (("sale_date", 1), ("store_id", 2), ("category_name", 11))
PRICE_FIELDS = (("invoice", 0), ("city", 5), ("unit_price", 19), ("bottles", 20), ("sale_amount", 22))


def fields_of_sales(spark: SparkSession, tables_dir: str, fields: tuple[tuple[str, int], ...]) -> DataFrame:
    """Non-header sale lines with some of their fields by name and position."""
    lines = batch.sale_line_table(spark, tables_dir)
    return L.with_sale_fields(lines.where(~L.is_header_by_prefix(F.col("value"))), fields)


def month_totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale month's lines in force and total, as known at the end of each month since."""
    sales = batch.dated_valid_sales(spark, tables_dir)
    return history.month_totals_as_known(sales.withColumn("sale_day", V.calendar_date(F.col("sale_date"))))


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that stores buy together in a month, with support and lift."""
    sales = fields_of_sales(spark, tables_dir, AFFINITY_FIELDS)
    dated = sales.where((F.col("n_fields") >= L.CATEGORY_FIELDS) & (F.col("store_id") != "") & (F.col("category_name") != ""))
    dated = dated.withColumn("sale_day", V.calendar_date(F.col("sale_date")))
    return stores.category_affinity(dated.where(F.col("sale_day").isNotNull()))


def lines_with_store(spark: SparkSession, tables_dir: str, *more: tuple[str, int]) -> DataFrame:
    """Sale lines that name a store and have a point field."""
    sales = fields_of_sales(spark, tables_dir, (*STORE_FIELDS, *more))
    return sales.where((F.col("n_fields") >= 8) & (F.col("store_id") != ""))


def store_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean record per store: settled names, address and position."""
    return stores.store_directory(lines_with_store(spark, tables_dir))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sales table: each invoice once, typed, labelled and placed."""
    sales = fields_of_sales(spark, tables_dir, CLEAN_FIELDS)
    dated = sales.where((F.col("n_fields") >= L.FULL_SALE_FIELDS) & V.is_plain_decimal(F.col("sale_amount"))).withColumns(
        {"sale_date": V.calendar_date(F.col("sale_date")), "sale_amount": F.col("sale_amount").try_cast("double")}
    )
    valid = dated.where(F.col("sale_date").isNotNull()).select("arrived_at", "line_id", *[name for name, _ in CLEAN_FIELDS])
    return stores.clean_sales(valid, store_directory(spark, tables_dir))


def local_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's share of all sales made within 10 km of it."""
    sold = F.when(F.col("n_fields") >= L.FULL_SALE_FIELDS, V.exact_amount(F.col("sale_amount")))
    lines = lines_with_store(spark, tables_dir, ("sale_amount", 22))
    return stores.local_market_share(stores.store_directory(lines, total_sales=F.coalesce(F.sum(sold), F.lit(0))))


def sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each later delivery of an invoice changed, field by field."""
    value = F.col("value")
    lines = batch.sale_line_table(spark, tables_dir).where(~L.is_header_by_prefix(value) & csvf.has_fields(value, L.FULL_SALE_FIELDS))
    return corrections.sales_corrections(lines.select(csvf.first_field_unquoted(value).alias("invoice"), "arrived_at", "line_id", "value"))


def labels_from_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines labelled by the 20 most frequent words of the category names."""
    return classify.labels_from_keywords(batch.parsed_sales(spark, tables_dir), batch.top_words(spark, tables_dir))


def archive_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single sale in the archive of joined lines, second sales of an invoice included."""
    return L.read_archived_sales(batch.archive_line_table(spark, tables_dir))


def amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines whose amount isn't unit price times bottles."""
    sales = fields_of_sales(spark, tables_dir, PRICE_FIELDS)
    return amounts.amount_mismatches(sales.where(F.col("n_fields") >= L.FULL_SALE_FIELDS))


def label_classifier_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the label model predicts for a fifth of the labelled invoices, which it never saw."""
    sales = batch.parsed_sales(spark, tables_dir).where(F.col("n_fields") >= L.FULL_SALE_FIELDS)
    return ml.held_out_predictions(ml.latest_pairs(sales, batch.feed_labels(spark, tables_dir)))
