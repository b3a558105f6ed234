"""Estimates and samples checked against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decanter.operators import facts, words
from decanter.plans import batch
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_distinct_invoices_within_five_percent(spark, folder):
    est = {r.city: r.n_invoices for r in batch.approx_distinct_invoices_by_city(spark, folder).collect()}
    valid = facts.valid_sales(batch.parsed_sales(spark, folder))
    exact = {r.city: r.n for r in valid.groupBy("city").agg(F.count_distinct("invoice").alias("n")).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        allowed = 5 if n <= 100 else 0.05 * n
        assert abs(est[city] - n) <= allowed, (city, est[city], n)


def test_quantiles_lie_within_one_percent_of_rank(spark, folder):
    got = {r.family: r for r in batch.approx_amount_quantiles_by_family(spark, folder).collect()}
    valid = batch.valid_family_sales(spark, folder).select("family", F.col("amount").cast("double").alias("a"))
    by_family: dict[str, list[float]] = {}
    for r in valid.collect():
        by_family.setdefault(r.family, []).append(r.a)
    assert set(got) == set(by_family)
    for family, values in by_family.items():
        values.sort()
        n = len(values)
        assert got[family].n_lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n))]
            assert lo <= getattr(got[family], name) <= hi, (family, name)


def test_heavy_hitters_match_exact_counts(spark, folder):
    got = {r.word: r.n for r in batch.approx_top_words(spark, folder).collect()}
    exact = {r.word: r.n for r in batch.word_counts(spark, folder).collect()}
    total = sum(exact.values())
    for word, n in exact.items():
        if n >= 0.011 * total:
            assert word in got
        if n < 0.009 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.001 * total


def test_sample_is_reproducible_and_about_one_percent(spark, folder):
    first = batch.sample_sales_by_city(spark, folder)
    again = batch.sample_sales_by_city(spark, folder).repartition(7)
    a = sorted(first.collect())
    assert a == sorted(again.collect())
    ids = [r.line_id for r in a]
    assert len(ids) == len(set(ids))
    valid = facts.valid_sales(batch.parsed_sales(spark, folder))
    n_valid = valid.count()
    assert valid.join(first.select("line_id"), "line_id").count() == len(ids)
    if n_valid >= 10_000:
        assert abs(len(ids) - 0.01 * n_valid) <= 0.1 * 0.01 * n_valid


def test_top_k_cut_keeps_global_leader_split_across_inputs(spark):
    # Made-up category names: each half has 20 words of its own three times,
    # and the word SHARED twice, so SHARED leads only over both halves.
    rows = []
    for half in ("A", "B"):
        for i in range(20):
            rows += [(f"{half}{i:02d}",)] * 3
        rows += [("SHARED",)] * 2
    df = spark.createDataFrame(rows, "category_name string").repartition(2).withColumn("n_fields", F.lit(24))
    top = words.top_k(words.word_counts(df), 1).collect()
    assert [(r.word, r.n) for r in top] == [("SHARED", 4)]
    ranked = words.top_k(words.word_counts(df), 5).collect()
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]
