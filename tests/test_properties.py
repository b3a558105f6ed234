"""Properties that hold for any input: the split returns the fields written, and job invariants."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decanter.functions.csv import has_fields, raw_fields, second_field_unquoted, unquote
from decanter.functions.values import is_point, point_struct
from decanter.operators import aggregate as agg
from decanter.operators import analytics, classify, facts, joins
from decanter.plans import batch
from tests.compare import spark_rows
from tests.conftest import tables


def quoted(field: str, always: bool) -> str:
    """The field as a feed writes it: in quotes where it holds a comma or a quote."""
    return '"' + field.replace('"', '""') + '"' if always or "," in field or '"' in field else field


RECORDS = st.lists(st.lists(st.tuples(st.text(alphabet='ab ,"\t', max_size=8), st.booleans()), min_size=1, max_size=6), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(RECORDS)
def test_split_returns_the_written_fields(spark, records):
    rows = [(i, ",".join(quoted(*field) for field in record)) for i, record in enumerate(records)]
    df = spark.createDataFrame(rows, "i int, value string")
    got = {r.i: r.f for r in df.select("i", F.transform(raw_fields(F.col("value")), unquote).alias("f")).collect()}
    assert got == {i: [text for text, _ in record] for i, record in enumerate(records)}


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet='ab ,",,"', max_size=14), min_size=1, max_size=60))
def test_fields_found_without_splitting_equal_those_of_the_split(spark, lines):
    value, fields = F.col("value"), raw_fields(F.col("value"))
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    second = F.coalesce(unquote(F.get(fields, F.lit(1))), F.lit(""))
    checks = [has_fields(value, n) == (F.size(fields) >= n) for n in (1, 2, 3, 5)] + [second_field_unquoted(value) == second]
    assert all(all(row) for row in df.select(*checks).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_usable_invoices_are_those_of_the_parsed_lines(spark, scale):
    folder = tables(scale)
    parsed = joins.sale_invoices(facts.usable_sales(batch.parsed_sales(spark, folder)))
    assert spark_rows(facts.usable_invoices(batch.sale_line_table(spark, folder))) == spark_rows(parsed)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_family_counts_sum_to_kept_lines(spark, scale):
    folder = tables(scale)
    total = batch.family_counts(spark, folder).agg(F.sum("n")).collect()[0][0]
    assert total == batch.family_lines(spark, folder).count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rollup_levels_share_one_grand_total(spark, scale):
    rows = batch.city_month_rollup(spark, tables(scale)).groupBy("level").agg(F.sum("total_sales").alias("t"), F.sum("n_lines").alias("n")).collect()
    totals = {r.level: (round(r.t, 2), r.n) for r in rows}
    assert totals["month_city"] == totals["month"] == totals["all"]


def test_external_labels_equal_rule_labels_when_the_feed_holds_them(spark, scratch_dir):
    folder = tables("sf0.001")
    valid = facts.valid_sales(batch.parsed_sales(spark, folder))
    unique = valid.groupBy("invoice").agg(F.count(F.lit(1)).alias("c")).where("c = 1").select("invoice")
    once = valid.join(unique, "invoice")
    rule = classify.with_label(once)
    feed = joins.lowest_label_per_invoice(rule.select("invoice", "label"))
    external = agg.summarise(once.join(feed, "invoice", "left"))
    assert spark_rows(external) == spark_rows(agg.summarise(rule))


@pytest.mark.parametrize("job", ["city_month_summary", "word_counts", "family_city_cube", "duplicate_invoices"])
def test_partitioning_does_not_change_results(spark, scratch_dir, job):
    folder = tables("odd")
    lines = batch.sale_line_table(spark, folder).repartition(13, F.rand(7))
    moved = os.path.join(scratch_dir, "moved")
    lines.write.parquet(os.path.join(moved, "liquor_csv.parquet"))
    assert spark_rows(getattr(batch, job)(spark, moved)) == spark_rows(getattr(batch, job)(spark, folder))


def test_running_total_ends_at_city_total(spark):
    folder = tables("sf0.001")
    dated = batch.dated_valid_sales(spark, folder)
    last = analytics.running_sales_by_city(dated).groupBy("city").agg(F.max_by("running_total", "year_month").alias("r"))
    full = dated.groupBy("city").agg(F.sum("amount").cast("double").alias("t"))
    for r in last.join(full, "city").collect():
        assert r.r == pytest.approx(r.t)


TOKENS = st.sampled_from(["POINT", "(", ")", " ", " ", " ", "-", "1", "-93.6", "41.5", "(41.5", "41.5)", ".", "\n", "x"])


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(TOKENS, max_size=9).map("".join), min_size=1, max_size=200))
def test_a_point_found_without_splitting_is_one_that_can_be_read(spark, texts):
    texts += ["POINT (-93.6 41.5)", " 1 2", "POINT (1 2 3)", "POINT  1 2", "POINT (1 2\n)", "POINT (1 2x)", "POINT 1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", is_point(F.col("t")).alias("found"), point_struct(F.col("t")).isNotNull().alias("read")).collect()
    assert [r for r in got if r.found != r.read] == []
    assert any(r.found for r in got)
