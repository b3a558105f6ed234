"""Hand-derived results on a small invented sales file with edge rows."""

from __future__ import annotations

import pytest

from decanter.plans import batch
from tests.golden_lines import write_golden

@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_family_counts_quote_aware(spark, golden_dir):
    got = {r.family: r.n for r in batch.family_counts(spark, golden_dir).collect()}
    assert got == {"MISC": 2, "RUM": 2, "VODKA": 1, "WHISKEY": 3}


def test_family_counts_quote_blind(spark, golden_dir):
    got = {r.family: r.n for r in batch.family_counts_quote_blind(spark, golden_dir).collect()}
    assert got == {"MISC": 3, "RUM": 2, "WHISKEY": 3}


def test_top_words_order(spark, golden_dir):
    got = [(r.word, r.n) for r in batch.top_words(spark, golden_dir).orderBy("rank").collect()]
    assert got == [
        ("CRUMBLE", 2), ("IMPORTED", 2), ("WHISKIES", 2), ("&", 1), ("BOURBON", 1),
        ("CANADIAN", 1), ("Imported", 1), ("LIQUEUR", 1), ("RUM", 1), ("SPICED", 1),
        ("STRAIGHT", 1), ("VODKA", 1), ("Vodka", 1), ("WHISKEY", 1),
    ]


def test_labels(spark, golden_dir):
    got = dict((r.invoice, r.label) for r in batch.invoice_labels(spark, golden_dir).collect())
    assert got == {
        "INV-01": "Whiskies", "INV-02": "Whiskies", "INV-03": "Vodka", "INV-04": "Imported",
        "INV-05": "Other", "INV-06": "Other", "INV-07": "Other", "INV-08": "Rum",
    }


def test_city_month_summary(spark, golden_dir):
    got = [tuple(r) for r in batch.city_month_summary(spark, golden_dir).orderBy("month", "city").collect()]
    assert got == [
        ("01", "ALDEN", None, None, "Other", 7.0),
        ("01", "Alden", -93.5, 41.5, "Whiskies", 150.75),
        ("02", "Alden", -93.5, 41.5, "Imported", 7.5),
        ("03", "", None, None, "Other", 1.25),
        ("12", "Brook", -91.0, 42.0, "Rum", 1.23456785e7),
    ]


def test_quoted_fields_are_unwrapped(spark, golden_dir):
    row = batch.read_sales(spark, golden_dir).where("invoice = 'INV-03'").collect()[0]
    assert (row.city, row.category_name, row.n_fields) == ("Alden", "IMPORTED VODKA", 23)


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,"b,c",d', ["a", "b,c", "d"]),
        ('a,"b ""x"", c",d', ["a", 'b "x", c', "d"]),
        ('a,"b\\",d', ["a", "b\\", "d"]),
        ('a,,""', ["a", "", ""]),
        ('a,b"c,d"e,f', ["a", "bc,de", "f"]),
        ('a,"b"c,d', ["a", "bc", "d"]),
        ("", [""]),
        ('"abc', ["abc"]),
    ],
)
def test_quote_rules(spark, line, fields):
    from pyspark.sql import functions as F

    from decanter.functions.csv import raw_fields, unquote

    df = spark.createDataFrame([(line,)], "value string")
    got = df.select(F.transform(raw_fields(F.col("value")), unquote).alias("f")).collect()[0].f
    assert got == fields


def test_invalid_lines_stop_or_drop(spark, tmp_path):
    from pyspark.errors import PySparkException

    from decanter.operators.validate import enforce_valid
    from decanter.sources import lines as L

    # Made-up lines: one good, one with an amount that is not a plain number.
    rows = [(1, "f", 1, None, "A,01/02/2020" + ",x" * 20 + ",1.00"), (2, "f", 2, None, "B,01/02/2020" + ",x" * 20 + ",$1.00")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, value string")
    sales = L.sale_lines(df)
    assert [r.line_id for r in enforce_valid(sales, "drop").collect()] == [1]
    with pytest.raises(PySparkException, match="invalid sale line 2: bad_amount"):
        enforce_valid(sales, "fail").collect()
