"""Single sales, corrections, nearby stores and keyword labels on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from decanter.operators import classify, corrections, stores
from decanter.plans import runs
from decanter.sources import lines as L
from tests.test_runs import _lines

LINES = "invoice string, arrived_at timestamp, line_id long, value string"


def test_corrections_follow_the_order_of_arrival(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)
    rows = [
        ("a", second, 1, "a,x,1"),
        ("a", first, 2, "a,x,1"),
        ("a", first, 3, "a,y,1"),  # changed and, a week later, changed back
        ("a", second, 4, 'a,"x",1,,'),  # the same fields, written another way
        ("a", second, 5, "a,x,1.0"),
        ("b", first, 6, "b,,"),
        ("b", second, 7, 'b,"p, ""q""",,z'),
        ("c", first, 8, "c,only,once"),
    ]
    found = {tuple(r) for r in corrections.sales_corrections(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {
        (3, 1, 2, "a", "x", "y"),
        (1, 1, 3, "a", "y", "x"),
        (5, 2, 4, "a", "1", "1.0"),
        (7, 1, 6, "b", "", 'p, "q"'),
        (7, 3, 6, "b", "", "z"),
    }
    assert corrections.sales_corrections(spark.createDataFrame([], LINES)).count() == 0


def test_an_invoice_on_most_lines_loses_no_correction(spark):
    lines = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, "").otherwise(F.col("id").cast("string")).alias("invoice"),
        F.timestamp_seconds(F.col("id") % 7).alias("arrived_at"),
        F.col("id").alias("line_id"),
        F.concat(F.lit(","), F.col("id").cast("string")).alias("value"),
    )
    found = corrections.sales_corrections(lines)
    assert found.count() == 1999
    assert found.select("line_id").distinct().count() == found.select("previous_line_id").distinct().count() == 1999


def test_nearby_stores_across_the_date_line_and_the_pole(spark):
    rows = [
        ("west", 179.97, 10.0, 1),
        ("east", -179.97, 10.0, 3),
        ("pole", 0.0, 89.96, 5),
        ("beyond", 180.0, 89.96, 5),
        ("twin a", 5.0, 50.0, -2),
        ("twin b", 5.0, 50.0, 2),
        ("ten km north", 5.0, 50.0899, 0),
        ("eleven km north", 5.0, 49.9, 4),
        ("off the globe", 181.0, 10.0, 9),
        ("nowhere", None, None, 9),
    ]
    table = spark.createDataFrame(rows, "store_id string, longitude double, latitude double, sales int")
    shares = stores.local_market_share(table.withColumn("total_sales", F.col("sales").cast("decimal(38,12)")))
    assert {r.store_id: tuple(r)[1:] for r in shares.collect()} == {
        "west": (1, 1.0, 4.0, 0.25),
        "east": (1, 3.0, 4.0, 0.75),
        "pole": (1, 5.0, 10.0, 0.5),
        "beyond": (1, 5.0, 10.0, 0.5),
        "twin a": (2, -2.0, 0.0, None),
        "twin b": (2, 2.0, 0.0, None),
        "ten km north": (2, 0.0, 0.0, None),
        "eleven km north": (0, 4.0, 4.0, 1.0),
    }


def test_labels_follow_the_rank_of_keywords(spark):
    sales = spark.createDataFrame(
        [(1, "i", "DARK RUM"), (2, "i", "CRUMBLE"), (3, "j", "rum"), (4, "k", ""), (5, "l", "DARK élan")],
        "line_id long, invoice string, category_name string",
    ).withColumn("n_fields", F.lit(12))
    keywords = spark.createDataFrame([(2, "DARK"), (1, "RUM"), (3, "élan")], "rank int, word string")
    labels = {r.line_id: r.label for r in classify.labels_from_keywords(sales, keywords).collect()}
    assert labels == {1: "Rum", 2: "Rum", 3: "Other", 4: "Other", 5: "Dark"}
    none = classify.labels_from_keywords(sales, keywords.limit(0)).collect()
    assert [r.label for r in none] == ["Other"] * 5


def test_keyword_labels_are_written_with_their_keywords(spark, tmp_path):
    from tests.golden_lines import write_golden

    runs.run_labels_from_top_words(spark, write_golden(spark, str(tmp_path / "tables")), str(tmp_path / "out"))
    words = _lines(str(tmp_path / "out" / "keywords"))
    assert words[:4] == ["1\tCRUMBLE", "2\tIMPORTED", "3\tWHISKIES", "4\t&"]
    assert "INV-01\tWhiskies" in _lines(str(tmp_path / "out" / "invoice_labels"))


def test_every_sale_of_an_archived_line(spark):
    rows = {
        1: "i1\t01\tAlden\t5\tPOINT (1 2)\t02\t\t$6\tPOINT (null,null)\tRum\tRum\t",
        2: "i2\tRum\t",
        3: "i3\t01\tAlden\t5\tPOINT (1 2)\t",
        4: "i4\t01\tAlden\t5\tnowhere\t02\tAlden\t6\tPOINT (1 2)\t",
        5: "",
        6: "i6\t01\tAlden\t5\tPOINT (1 2)\ta\tb\tc",
        7: "i7\t01\tAlden\t5\tPOINT (1 2)\t\t",
    }
    lines = spark.createDataFrame([(n, "f", n, value) for n, value in rows.items()], L.ARCHIVE_LINE_SCHEMA)
    assert sorted(tuple(r) for r in L.read_archived_sales(lines).collect()) == [
        (1, 1, "i1", "01", "Alden", "5", "POINT (1 2)", ["Rum", "Rum"]),
        (1, 2, "i1", "02", "", "$6", "POINT (null,null)", ["Rum", "Rum"]),
        (3, 1, "i3", "01", "Alden", "5", "POINT (1 2)", []),
        (6, 1, "i6", "01", "Alden", "5", "POINT (1 2)", ["a", "b", "c"]),
        (7, 1, "i7", "01", "Alden", "5", "POINT (1 2)", [""]),
    ]
