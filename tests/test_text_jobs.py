"""The chain of text jobs: files change no value, and their layout doesn't matter."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from decanter.operators import classify, facts, joins
from decanter.operators import aggregate as agg
from decanter.plans import batch, text_jobs
from decanter.sources.sinks import escaped, unescaped
from tests.compare import spark_rows
from tests.conftest import tables


def expected_summary(spark, folder):
    """The same figures without files in between."""
    sales = batch.parsed_sales(spark, folder)
    labels = joins.lowest_label_per_invoice(classify.invoice_labels(sales))
    summary = agg.summarise(facts.valid_sales(sales).join(labels, "invoice"))
    return summary.select(*text_jobs.SUMMARY_COLUMNS)


def test_escapes_return_the_text(spark):
    texts = ["", "a", "\t", "\\", "\\t", "\\\\t\t\n", "é\r\\n\\", "null", " x "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    rows = df.select("t", "e", unescaped(F.col("e")).alias("back")).collect()
    assert all(r.back == r.t and not set(r.e) & set("\t\n\r") for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chain_equals_the_summary_without_files(spark, scratch_dir, scale):
    folder = tables(scale)
    lines = batch.sale_line_table(spark, folder)
    one, many = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "many")
    lines.select("value").coalesce(1).write.text(one)
    lines.where("line_id % 3 = 0").select("value").repartition(3).write.option("lineSep", "\r\n").text(f"{many}/a")
    lines.where("line_id % 3 != 0").select("value").repartition(5).write.text(f"{many}/b")
    single = next(os.path.join(one, name) for name in os.listdir(one) if name.endswith(".txt"))

    expected = spark_rows(expected_summary(spark, folder))
    for number, paths in enumerate([single, [f"{many}/a", f"{many}/b"]]):
        made = text_jobs.run_chain(spark, paths, os.path.join(scratch_dir, str(number)))
        assert spark_rows(text_jobs.read_summary(spark, made["city_month_summary"])) == expected
        families = text_jobs.read_fields(spark, f"{made['counts']}/family_counts", ("family", "n")).withColumn("n", F.col("n").cast("long"))
        assert spark_rows(families) == spark_rows(batch.family_counts(spark, folder))
        top = text_jobs.read_fields(spark, f"{made['counts']}/top_words", ("rank", "word", "n"))
        assert [(r.word, int(r.n)) for r in sorted(top.collect(), key=lambda r: int(r.rank))] == [
            (r.word, r.n) for r in batch.top_words(spark, folder).orderBy("rank").collect()
        ]


def test_odd_values_survive_all_files(spark, scratch_dir):
    # Made-up lines: a tab and a backslash in the city, an empty city, a carriage return inside a category.
    def line(invoice, city, category):
        fields = [invoice, "01/02/2024", "1", "", "", city, "", "POINT (1.5 -2)", "", "", "", category, *[""] * 10, "2.50", ""]
        return ",".join(fields)

    cities = ["A\tB", "C\\t", "", " é ", "null"]
    path = os.path.join(scratch_dir, "sales")
    rows = [(line(f"i{i}", city, "RUM\rSPICED"),) for i, city in enumerate(cities)]
    spark.createDataFrame(rows, "value string").write.text(path)
    made = text_jobs.run_chain(spark, path, os.path.join(scratch_dir, "out"))
    got = text_jobs.read_summary(spark, made["city_month_summary"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(("01", city, 1.5, -2.0, "Rum", 2.5) for city in cities)
