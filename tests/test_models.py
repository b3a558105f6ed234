"""Graph components, clusters, the label model and the forecast."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from decanter.functions.rules import label_of
from decanter.operators import graph, ml, quality
from decanter.plans import batch, batch_sql
from tests.compare import assert_same
from tests.conftest import tables


def _union_find(words, pairs):
    parent = {w: w for w in words}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for w in words:
        groups.setdefault(find(w), []).append(w)
    return {w: min(members) for members in groups.values() for w in members}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find_and_sql(spark, scale):
    folder = tables(scale)
    got = {r.word: r.component for r in batch.word_cooccurrence_components(spark, folder).collect()}
    sales = batch.parsed_sales(spark, folder).where("n_fields >= 12")
    from decanter.operators import words

    all_words = [r.word for r in words.explode_words(sales).select("word").distinct().collect()]
    pairs = [(r.first, r.second) for r in words.word_pairs(sales).distinct().collect()]
    assert got == _union_find(all_words, pairs)
    assert_same(batch.word_cooccurrence_components(spark, folder), batch_sql.WORD_COOCCURRENCE_COMPONENTS, folder)


def test_components_on_a_chain_and_a_lone_word(spark):
    nodes = spark.createDataFrame([("C",), ("B",), ("A",), ("Z",), ("Y",)], "node string")
    edges = graph.undirected_edges(spark.createDataFrame([("C", "B"), ("B", "A"), ("Z", "Z")], "first string, second string"))
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "Y": "Y", "Z": "Z"}


def test_clusters_assign_each_point_to_its_nearest_centre(spark):
    points = batch.known_points(spark, tables("sf0.001"))
    assigned, centres = ml.location_clusters(points, k=5)
    cs = {r.cluster: (r.centre_longitude, r.centre_latitude) for r in centres.collect()}
    rows = assigned.collect()
    assert sum(r.n_points for r in centres.collect()) == len(rows) == points.count()
    for r in rows:
        d = {c: math.dist((r.longitude, r.latitude), xy) for c, xy in cs.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_label_model_agrees_with_rules_on_unlabelled_invoices(spark, scale):
    folder = tables(scale)
    pred = batch.label_classifier(spark, folder)
    sales = batch.parsed_sales(spark, folder).where("n_fields >= 23")
    current = quality.current_lines(sales.select("invoice", "arrived_at", "line_id", "category_name"))
    rule = current.select("invoice", label_of(F.col("category_name")).alias("rule"))
    unlabelled = current.join(batch.feed_labels(spark, folder).select("invoice").distinct(), "invoice", "left_anti")
    joined = pred.join(rule, "invoice")
    assert pred.count() == unlabelled.count() == joined.count()
    agree = joined.where(F.col("label") == F.col("rule")).count()
    assert agree >= 0.9 * joined.count()


def test_label_cleaning_keeps_known_names_only(spark):
    # Made-up labeller output with case and space noise.
    df = spark.createDataFrame([("a", "rum"), ("b", "Rum "), ("c", ""), ("d", "Gin"), ("e", "OTHER")], "invoice string, label string")
    got = {r.invoice: r.label for r in ml.clean_labels(df).collect()}
    assert got == {"a": "Rum", "b": "Rum", "e": "Other"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_zero_and_last_year_over_all_cities(spark, scale):
    totals = batch.monthly_totals_by_city(spark, tables(scale)).withColumn("total", F.col("total").cast("double")).toPandas()
    for last in sorted(totals["year_month"].unique())[-3:]:
        before = totals[totals["year_month"] < last]
        forecast = ml.monthly_forecast(spark.createDataFrame(before)).toPandas().set_index("city")["forecast"]
        assert len(forecast) == before["city"].nunique()

        def total_of(month):
            return totals[totals["year_month"] == month].set_index("city")["total"].reindex(forecast.index).fillna(0)

        # Cities that sold nothing count with zero.
        actual, year_ago = total_of(last), total_of(f"{int(last[:4]) - 1}{last[4:]}")
        assert (forecast - actual).abs().mean() < min(actual.abs().mean(), (year_ago - actual).abs().mean())


def test_forecast_counts_months_without_sales(spark):
    rows = [("often", f"2024-{m:02d}", 10.0 * m) for m in (1, 2, 4, 5)] + [("seldom", "2024-01", 99.0), ("new", "2024-05", 7.0)]
    got = ml.monthly_forecast(spark.createDataFrame(rows, "city string, year_month string, total double")).collect()
    assert {(r.city, r.forecast_month, r.forecast, r.n_months, r.n_months_sold) for r in got} == {
        ("often", "2024-06", 20.0, 5, 4),
        ("seldom", "2024-06", 0.0, 5, 1),
        ("new", "2024-06", 7.0, 1, 1),
    }


def test_label_model_on_held_out_invoices(spark):
    folder = tables("sf0.01")
    sales = batch.parsed_sales(spark, folder).where("n_fields >= 23").select("invoice", "category_name").distinct()
    labels = ml.clean_labels(batch.feed_labels(spark, folder)).select("invoice", "label").distinct()
    held_out = F.pmod(F.xxhash64("invoice"), F.lit(5)) == 0
    pairs = sales.join(labels, "invoice")
    train = pairs.where(~held_out).groupBy("category_name", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    model = ml.train_label_model(train)
    test = sales.join(labels.select("invoice"), "invoice").where(held_out)
    scored = ml.predict_labels(model, test).withColumn("rule", label_of(F.col("category_name")))
    n = scored.count()
    assert n > 100
    assert scored.where(F.col("label") == F.col("rule")).count() >= 0.9 * n
