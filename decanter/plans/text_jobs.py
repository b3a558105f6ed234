"""The summary as a chain of jobs that exchange plain text files.

::

    sale files ─┬─ label_invoices ──► invoice_labels ─┐
                ├─ join_sales ◄───────────────────────┘
                │      └──► joined_sales ──► summarise_sales ──► city_month_summary
                └─ count_sales ──► family_counts, word_counts, top_words

Every job can be run alone, by another scheduler or on another cluster, since it
reads only the text that the one before it wrote. Input is a file, a folder, a
pattern or a list of these. How lines are spread over files doesn't matter.

All outputs are tab-separated text without a header. Tabs, line ends and backslashes
inside a field are escaped (:func:`decanter.sources.sinks.escaped`), so files change
no value. A missing position prints as ``null``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.operators import aggregate as agg
from decanter.operators import classify, facts, headers, joins, words
from decanter.sources import lines as L
from decanter.sources.sinks import escaped, unescaped, write_tsv

Paths = str | list[str]

LABEL_COLUMNS = ("invoice", "label")
JOINED_COLUMNS = ("invoice", "month", "city", "sale_amount", "location", "label")
SUMMARY_COLUMNS = ("month", "city", "longitude", "latitude", "top_label", "total_sales")


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Lines of text files as ``value``; only a line feed, or one after a carriage return, ends a line."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_fields(spark: SparkSession, paths: Paths, columns: tuple[str, ...]) -> DataFrame:
    """Text columns of tab-separated files that one of these jobs wrote."""
    split = L.materialize(spark.read.option("lineSep", "\n").text(paths), "_fields", F.split("value", "\t", -1))
    return split.select(*[unescaped(F.get("_fields", F.lit(at))).alias(name) for at, name in enumerate(columns)])


def _write(rows: DataFrame, path: str, **options) -> None:
    def text(name: str, kind: str) -> Column:
        return escaped(F.col(name)).alias(name) if kind == "string" else F.col(name)

    write_tsv(rows.select(*[text(*column) for column in rows.dtypes]), path, **options)


def _sales(spark: SparkSession, paths: Paths) -> DataFrame:
    return L.sale_lines(read_lines(spark, paths))


def label_invoices(spark: SparkSession, sales: Paths, out: str) -> None:
    """Write one label for each invoice, the lowest of those its lines get by the keyword rules."""
    _write(joins.lowest_label_per_invoice(classify.invoice_labels(_sales(spark, sales))), out)


def join_sales(spark: SparkSession, sales: Paths, labels: Paths, out: str) -> None:
    """Write every usable sale line with its invoice's label, each line ending in a tab."""
    labelled = facts.sale_facts(_sales(spark, sales).withColumn("line_id", F.lit(0)))
    joined = labelled.join(read_fields(spark, labels, LABEL_COLUMNS), "invoice", "left")
    _write(joined.select(*JOINED_COLUMNS), out, trailing_tab=True)


def summarise_sales(spark: SparkSession, joined: Paths, out: str) -> None:
    """Write the city and month summary of joined sales, in order of month and city."""
    rows = read_fields(spark, joined, JOINED_COLUMNS).where(V.is_plain_decimal(F.col("sale_amount")))
    summary = agg.summarise(rows.withColumn("amount", V.exact_amount(F.col("sale_amount"))))
    _write(agg.sort_by_keys(summary.select(*SUMMARY_COLUMNS)), out)


def count_sales(spark: SparkSession, sales: Paths, out: str, k: int = 20) -> None:
    """Write sale lines by drink family, all words of the category names, and the most frequent ones by rank."""
    kept = headers.drop_headers_by_name(read_lines(spark, sales))
    families = classify.count_by_family(classify.with_family(classify.with_category(L.with_sale_fields(kept))))
    _write(families.orderBy("family"), os.path.join(out, "family_counts"), single_file=True)
    counts = os.path.join(out, "word_counts")
    _write(words.word_counts(_sales(spark, sales)).select("word", "n"), counts)
    stored = read_fields(spark, counts, ("word", "n")).withColumn("n", F.col("n").cast("long"))
    _write(words.top_k(stored, k).orderBy("rank").select("rank", "word", "n"), os.path.join(out, "top_words"), single_file=True)


def read_summary(spark: SparkSession, summary: Paths) -> DataFrame:
    """A written summary with its types."""
    numbers = {name: F.col(name).try_cast("double") for name in ("longitude", "latitude", "total_sales")}
    return read_fields(spark, summary, SUMMARY_COLUMNS).withColumns(numbers)


def run_chain(spark: SparkSession, sales: Paths, out: str) -> dict:
    """Run all jobs, each on the text of the one before; returns where each output is."""
    made = {name: os.path.join(out, name) for name in ("invoice_labels", "joined_sales", "city_month_summary", "counts")}
    label_invoices(spark, sales, made["invoice_labels"])
    join_sales(spark, sales, made["invoice_labels"], made["joined_sales"])
    summarise_sales(spark, made["joined_sales"], made["city_month_summary"])
    count_sales(spark, sales, made["counts"])
    return made
