"""Reports against their reference SQL and the laws they keep."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from decanter.operators import amounts, history, ml, stores
from decanter.operators.validate import validate_sales
from decanter.plans import batch, reports, reports_sql
from decanter.sources import lines as L
from tests.compare import assert_same, spark_rows
from tests.conftest import tables

JOBS = [
    "month_totals_as_known",
    "category_affinity",
    "store_directory",
    "amount_mismatches",
    "clean_sales",
    "local_market_share",
    "sales_corrections",
    "labels_from_top_words",
    "archive_sales",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_report_matches_reference_sql(spark, job, scale):
    assert_same(getattr(reports, job)(spark, tables(scale)), getattr(reports_sql, job.upper()), tables(scale))


def dated_lines(spark, folder):
    return batch.dated_valid_sales(spark, folder).select("invoice", F.to_date(F.concat("year_month", F.lit("-01"))).alias("sale_day"), "amount", "arrived_at", "line_id")


def test_later_arrivals_never_change_what_was_known(spark):
    """A replay of the feed: each month's figures are final once the month is over."""
    lines = dated_lines(spark, tables("odd")).cache()
    whole = spark_rows(history.month_totals_as_known(lines))
    for end in ("2016-03", "2019-11", "2023-06"):
        until = lines.where(F.date_format("arrived_at", "yyyy-MM") <= end)
        assert spark_rows(history.month_totals_as_known(until)) == type(whole)({row: n for row, n in whole.items() if row[1] <= end})
    again = lines.unionByName(lines.withColumn("line_id", F.col("line_id") + 10**9))
    assert spark_rows(history.month_totals_as_known(again)) == whole


def test_a_correction_moves_a_sale_to_another_month(spark):
    # Made-up versions of two invoices.
    rows = [("a", "2024-01-05", "10", "2024-01-20", 1), ("a", "2024-02-05", "12", "2024-03-01", 2), ("b", "2024-01-09", "5", "2024-01-31", 3), ("b", "2023-12-09", "5", "2024-01-31", 4)]
    df = spark.createDataFrame(rows, "invoice string, day string, amount string, at string, line_id long")
    sales = df.select("invoice", F.to_date("day").alias("sale_day"), F.col("amount").cast("decimal(38,12)").alias("amount"), F.to_timestamp("at").alias("arrived_at"), "line_id")
    assert {tuple(r) for r in history.month_totals_as_known(sales).collect()} == {
        *[("2023-12", f"2024-0{m}", 1, 5.0) for m in (1, 2, 3)],
        ("2024-01", "2024-01", 1, 10.0),
        ("2024-01", "2024-02", 1, 10.0),
        ("2024-01", "2024-03", 0, 0.0),
        ("2024-02", "2024-03", 1, 12.0),
    }


def test_affinity_counts_baskets_once(spark):
    lines = [("s1", "2024-01-03", "A"), ("s1", "2024-01-30", "B"), ("s1", "2024-01-30", "B"), ("s2", "2024-01-01", "A"), ("s1", "2023-01-03", "B"), ("s1", "2023-01-03", "a"), ("s1", "2023-01-03", "A")]
    df = spark.createDataFrame(lines, "store_id string, day string, category_name string").withColumn("sale_day", F.to_date("day"))
    expected = {("A", "B", 2, 3, 2, 2 * 3 / 6), ("A", "a", 1, 3, 1, 1.0), ("B", "a", 1, 2, 1, 1.5)}
    for sales in (df, df.unionByName(df)):
        assert {tuple(r) for r in stores.category_affinity(sales).collect()} == expected
    assert stores.category_affinity(df.limit(0)).count() == 0


def test_amounts_of_any_length_are_compared_exactly(spark):
    nines = "9" * 40
    rows = [
        (1, "0.01", "1", "0.02"),
        (2, "0.01", "1", "0.0200001"),
        (3, nines, "1", nines),
        (4, "1", nines, nines[:-1] + "8"),
        (5, "1.0000000000001", "3", "3.01"),
        (6, "-2.5", "4", "-10.02"),
        (7, "x", "4", "1"),
        (8, "0.1234567", "1", "0.1134567"),
    ]
    df = spark.createDataFrame(rows, "line_id long, unit_price string, bottles string, sale_amount string").withColumns({"invoice": F.lit("i"), "city": F.lit("")})
    for prices in (df, df.toDF("line_id", "bottles", "unit_price", "sale_amount", "invoice", "city")):
        assert {r.line_id for r in amounts.amount_mismatches(prices).collect()} == {2, 4, 6}


def test_a_very_long_amount_passes_validation(spark):
    # Made-up lines: 30 digits before the point, and 13 after it.
    for amount in ("1" * 30, "0.1234567890123"):
        line = ",".join(["i1", "01/02/2024", *[""] * 20, amount, ""])
        lines = spark.createDataFrame([(1, "f", 1, dt.datetime(2024, 1, 3), line)], L.SALE_LINE_SCHEMA)
        assert validate_sales(L.sale_lines(lines)).count() == 0


def test_held_out_labels_never_reach_the_model(spark):
    folder = tables("sf0.01")
    pairs = ml.latest_pairs(batch.parsed_sales(spark, folder).where("n_fields >= 23"), batch.feed_labels(spark, folder)).cache()
    found = ml.held_out_predictions(pairs).collect()
    assert len(found) == pairs.where("crc32(cast(invoice as binary)) % 5 = 0").count() > 100
    assert sum(r.label == r.predicted for r in found) >= 0.85 * len(found)
    # With all held-out labels changed, the predictions stay.
    changed = pairs.withColumn("label", F.when(F.expr("crc32(cast(invoice as binary)) % 5 = 0"), "Rico").otherwise(F.col("label")))
    assert {(r.invoice, r.predicted) for r in ml.held_out_predictions(changed).collect()} == {(r.invoice, r.predicted) for r in found}
    by_category = defaultdict(set)
    names = {r.invoice: r.category_name for r in pairs.collect()}
    for row in found:
        by_category[names[row.invoice]].add(row.predicted)
    assert all(len(predicted) == 1 for predicted in by_category.values())
    shares = {r.label: (r.n, r.accuracy) for r in ml.accuracy(spark.createDataFrame(found)).collect()}
    assert shares[None][0] == len(found) == sum(n for label, (n, _) in shares.items() if label)
