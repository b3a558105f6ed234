"""Data-quality reports over the sale and label feeds.

Each report is one or two aggregations; none collects raw lines per key
except where the output itself is a short list (distinct spellings or
distinct labels of one key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions import csv as csvf
from decanter.functions import values as V
from decanter.functions.rules import family_of, label_of
from decanter.sources.lines import CATEGORY_FIELDS, HEADER_PREFIX, is_header_by_name, with_blind_fields, with_sale_fields


def data_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Non-empty lines that do not start with the header prefix, with ``invoice``.

    The invoice is the first quote-aware field, quotes removed; the rest of
    the line is not split.
    """
    kept = lines.where((F.col("value") != "") & ~F.col("value").startswith(prefix))
    return kept.withColumn("invoice", csvf.first_field_unquoted(F.col("value")))


def duplicate_invoices(lines: DataFrame) -> DataFrame:
    """Invoices on two or more data lines, with how many distinct texts they had."""
    return (
        data_lines(lines)
        .groupBy("invoice")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("value").alias("n_versions"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("n_lines") >= 2)
    )


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Invoices the labeller gave two or more distinct labels."""
    return (
        labels.groupBy("invoice")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.size("labels") >= 2)
    )


def unlabelled_invoices(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct sale invoices with no label line, with their sale line count."""
    per_invoice = sales.groupBy("invoice").agg(F.count(F.lit(1)).alias("n_lines"))
    return per_invoice.join(labels.select("invoice").distinct(), "invoice", "left_anti")


def orphan_labels(sale_invoices: DataFrame, labels: DataFrame) -> DataFrame:
    """Label lines whose invoice occurs on no sale line."""
    return labels.join(sale_invoices.select("invoice").distinct(), "invoice", "left_anti").select(
        "line_id", "invoice", "label"
    )


def current_lines(df: DataFrame, key: str = "invoice") -> DataFrame:
    """The latest line per key: latest ``arrived_at``, ties to the higher ``line_id``.

    ``max_by`` keeps one candidate per key in each task's partial aggregate,
    so a key delivered very often costs no more than any other.
    """
    others = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*others), F.struct("arrived_at", "line_id"))
    return df.groupBy(key).agg(latest.alias("_cur"), F.count(F.lit(1)).alias("_n")).select(
        key, "_cur.*", "_n"
    )


def label_agreement(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """(rule label of the invoice's current line, lowest feed label) -> invoices."""
    current = current_lines(sales.select("invoice", "arrived_at", "line_id", "category_name"))
    rule = current.select("invoice", label_of(F.col("category_name")).alias("rule_label"))
    feed = labels.groupBy("invoice").agg(F.min("label").alias("feed_label"))
    return (
        rule.join(feed, "invoice")
        .groupBy("rule_label", "feed_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def spelling_key(text) -> F.Column:
    """Text without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def spelling_variants(df: DataFrame, col: str, key_name: str) -> DataFrame:
    """Keys of ``col`` spelled two or more ways when case and outer spaces are ignored.

    The distinct spellings of one key are few, so collecting them per key
    stays small however many lines share the key.
    """
    keyed = df.withColumn(key_name, spelling_key(F.col(col)))
    return (
        keyed.where(F.col(key_name) != "")
        .groupBy(key_name)
        .agg(F.array_sort(F.collect_set(col)).alias("variants"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.size("variants") >= 2)
    )


def city_name_variants(sales: DataFrame) -> DataFrame:
    """Cities spelled two or more ways when case and outer spaces are ignored."""
    return spelling_variants(sales.where(F.col("n_fields") >= 6), "city", "city_key")


def location_quality(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("n_fields") >= 8)
        .groupBy(V.point_state(F.col("location")).alias("status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def field_count_histogram(sales: DataFrame) -> DataFrame:
    return sales.groupBy("n_fields").agg(F.count(F.lit(1)).alias("n"))


def quote_blind_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose category field differs between quote-aware and quote-blind splits."""
    kept = lines.where(~is_header_by_name(F.col("value")))
    quoted = with_sale_fields(kept, fields=(("q", 11),)).select("line_id", "value", F.col("n_fields").alias("nq"), "q")
    both = with_blind_fields(quoted, fields=(("b", 11),))
    q = F.when(F.col("nq") >= CATEGORY_FIELDS, F.col("q"))
    b = F.when(F.col("n_fields") >= CATEGORY_FIELDS, F.col("b"))
    return (
        both.select("line_id", q.alias("quoted_category"), b.alias("blind_category"))
        .where(~F.col("quoted_category").eqNullSafe(F.col("blind_category")))
        .select(
            "line_id",
            "quoted_category",
            "blind_category",
            F.when(F.col("quoted_category").isNotNull(), family_of(F.col("quoted_category"))).alias("quoted_family"),
            F.when(F.col("blind_category").isNotNull(), family_of(F.col("blind_category"))).alias("blind_family"),
        )
    )


def label_coverage_by_month(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of sale lines per month whose invoice has at least one label line."""
    labelled = labels.select("invoice").distinct().withColumn("_has", F.lit(True))
    flagged = facts.join(labelled, "invoice", "left")
    return (
        flagged.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count("_has").alias("n_labelled"))
        .withColumn("share", (F.col("n_labelled") / F.col("n_lines")).cast("double"))
    )


def file_audit(outcomes: DataFrame) -> DataFrame:
    """Per delivered file: line counts by outcome and whether line 1 is a header."""
    header = F.col("outcome") == "header"
    return outcomes.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(header, 1)).alias("n_header"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_ok"),
        F.count(F.when(~header & (F.col("outcome") != "ok"), 1)).alias("n_bad"),
        F.coalesce(F.bool_or(F.when(F.col("line_no") == 1, header)), F.lit(False)).alias("header_first"),
    )


def arrival_lateness(sales: DataFrame) -> DataFrame:
    """Lines per whole number of days between sale date and arrival date.

    The arrival date is the UTC day of ``arrived_at``.
    """
    dated = sales.where(F.col("n_fields") >= 2).withColumn("_d", V.calendar_date(F.col("sale_date")))
    return (
        dated.where(F.col("_d").isNotNull())
        .groupBy(F.datediff(V.utc_date(F.col("arrived_at")), F.col("_d")).cast("int").alias("lateness_days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
