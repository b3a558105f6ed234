"""Loading delivered text files and writing TSV."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from decanter.functions import values
from decanter.sources import lines as L
from decanter.sources.sinks import write_tsv
from tests.golden_lines import GOLDEN


def test_text_files_parse_like_line_tables(spark, scratch_dir):
    drop = os.path.join(scratch_dir, "drop")
    os.makedirs(drop)
    for name, part in (("a.csv", GOLDEN[:5]), ("b.csv", GOLDEN[5:])):
        with open(os.path.join(drop, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(part) + "\n")
    lines = L.read_text_lines(spark, drop)
    assert lines.select("line_id").distinct().count() == len(GOLDEN)
    assert lines.select("file_name").distinct().count() == 2
    sales = L.read_sales_files(spark, drop)
    got = {r.invoice: (r.city, r.category_name, r.sale_amount) for r in sales.collect()}
    assert got["INV-03"] == ("Alden", "IMPORTED VODKA", "30.00")
    assert got["INV-07"] == ("", "", "1.25")
    assert len(got) == 8


def test_tsv_round_trip_keeps_empty_and_null(spark, scratch_dir):
    df = spark.createDataFrame([("a", "", None, 1.5), ("b c", " x ", "y", None)], "k string, e string, n string, d double")
    path = os.path.join(scratch_dir, "out")
    write_tsv(df, path, trailing_tab=True, single_file=True)
    back = spark.read.text(path).select(F.split("value", "\t", -1).alias("p")).collect()
    assert sorted(r.p for r in back) == [["a", "", "null", "1.5", ""], ["b c", " x ", "y", "null", ""]]


def test_label_and_archive_files(spark, scratch_dir):
    # Made-up labeller and archive lines, including a line without a tab.
    labels = os.path.join(scratch_dir, "labels")
    os.makedirs(labels)
    with open(os.path.join(labels, "batch.tsv"), "w", encoding="utf-8") as fh:
        fh.write("INV-1\tRum\nINV-2\tVodka\textra\nINV-3\n")
    got = sorted((r.invoice, r.label) for r in L.read_label_files(spark, labels).collect())
    assert got == [("INV-1", "Rum"), ("INV-2", "Vodka"), ("INV-3", None)]
    archive = os.path.join(scratch_dir, "archive")
    os.makedirs(archive)
    with open(os.path.join(archive, "part-r-00000"), "w", encoding="utf-8") as fh:
        fh.write("OLD-1\t01\tAlden\t5.00\tPOINT (null,null)\tRum\t\nOLD-2\tVodka\t\n")
    got = {r.invoice: (r.n_fields, r.label) for r in L.read_enriched_files(spark, archive).collect()}
    assert got == {"OLD-1": (6, "Rum"), "OLD-2": (2, None)}


def test_parsed_sales_survive_a_write_and_read(spark, scratch_dir):
    from decanter.plans import batch
    from tests.compare import spark_rows
    from tests.conftest import tables

    parsed = batch.read_sales(spark, tables("odd"))
    path = os.path.join(scratch_dir, "sales")
    parsed.write.parquet(path)
    assert spark_rows(spark.read.parquet(path)) == spark_rows(parsed)


def test_amounts_keep_every_digit(spark):
    texts = ["12345678901234567890.00", "0.0000000004", "00000000000000000012.00", "-3", "12.00\r", "$1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(values.exact_amount(F.col("t")), values.money(F.col("t"))).collect()
    exact = [None if r[0] is None else str(r[0].normalize() + 0) for r in rows]
    assert exact == ["12345678901234567890", "4E-10", "12", "-3", None, None]
    assert [None if r[1] is None else float(r[1]) for r in rows] == [None, None, 12.0, -3.0, None, None]
    with pytest.raises(Exception, match="doesn't fit"):
        spark.createDataFrame([("1" * 40,)], "t string").select(values.exact_amount(F.col("t"))).collect()
