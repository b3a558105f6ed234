"""Keyed merges: batches in arrival order equal one merge, and re-runs change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from decanter.operators import upsert
from decanter.plans import batch
from decanter.sources.lines import label_lines
from tests.compare import spark_rows
from tests.conftest import tables


def _batches(df, n):
    files = [r.file_name for r in df.groupBy("file_name").agg(F.min("arrived_at").alias("t")).orderBy("t", "file_name").collect()]
    step = (len(files) + n - 1) // n
    return [df.where(F.col("file_name").isin(files[i : i + step])) for i in range(0, len(files), step)]


def test_sales_merged_in_batches_equal_one_merge(spark, scratch_dir):
    folder = tables("sf0.001")
    candidates = batch.parsed_sales(spark, folder).where(F.col("n_fields") >= 23)
    table = os.path.join(scratch_dir, "sales_by_invoice")
    for part in _batches(candidates, 3):
        upsert.merge_into(spark, table, part, "invoice", batch.SALE_PAYLOAD, "versions")
    merged = upsert.read_keyed_table(spark, table)
    expected = batch.upsert_sales_by_invoice(spark, folder)
    cols = expected.columns
    assert spark_rows(merged.select(*cols)) == spark_rows(expected)


def test_reapplying_a_batch_changes_nothing(spark, scratch_dir):
    folder = tables("odd")
    labels = label_lines(batch.label_line_table(spark, folder)).select("line_id", "file_name", "arrived_at", "invoice", "label")
    table = os.path.join(scratch_dir, "labels_by_invoice")
    parts = _batches(labels, 2)
    upsert.merge_into(spark, table, parts[0], "invoice", batch.LABEL_PAYLOAD, "n_lines")
    once = spark_rows(upsert.read_keyed_table(spark, table))
    upsert.merge_into(spark, table, parts[0], "invoice", batch.LABEL_PAYLOAD, "n_lines")
    assert spark_rows(upsert.read_keyed_table(spark, table)) == once
    for part in parts[1:]:
        upsert.merge_into(spark, table, part, "invoice", batch.LABEL_PAYLOAD, "n_lines")
    final = upsert.read_keyed_table(spark, table)
    expected = batch.merge_labels(spark, folder)
    assert spark_rows(final.select(*expected.columns)) == spark_rows(expected)


def _labels(spark, *lines):
    """Made-up label lines of (file_name, line_id, invoice, label), arriving in order of line_id."""
    rows = [(file, line, dt.datetime(2024, 1, 1) + dt.timedelta(days=line), invoice, label) for file, line, invoice, label in lines]
    return spark.createDataFrame(rows, "file_name string, line_id long, arrived_at timestamp, invoice string, label string")


def _merge(spark, table, batch_of_lines, buckets=16):
    return upsert.merge_into(spark, table, batch_of_lines, "invoice", batch.LABEL_PAYLOAD, "n_lines", buckets)


@pytest.mark.parametrize("step", ["_commit", "latest_by_key"])
def test_a_merge_that_died_can_be_run_again(spark, scratch_dir, monkeypatch, step):
    labels = label_lines(batch.label_line_table(spark, tables("sf0.001")))
    table = os.path.join(scratch_dir, "labels_by_invoice")

    def die(*_):
        raise RuntimeError("died before the merge took effect")

    with monkeypatch.context() as patched:
        patched.setattr(upsert, step, die)
        with pytest.raises(RuntimeError):
            _merge(spark, table, labels)
    assert upsert.read_keyed_table(spark, table) is None
    _merge(spark, table, labels)
    expected = batch.merge_labels(spark, tables("sf0.001"))
    assert spark_rows(upsert.read_keyed_table(spark, table).select(*expected.columns)) == spark_rows(expected)


def test_a_small_merge_rewrites_only_its_buckets(spark, scratch_dir):
    table = os.path.join(scratch_dir, "labels_by_invoice")
    _merge(spark, table, _labels(spark, *[("first", i, f"i{i}", "Rum") for i in range(200)]))
    _, before = upsert._current_state(spark, table)
    _merge(spark, table, _labels(spark, ("second", 500, "i7", "Vodka"), ("second", 501, "i7", "Other")))
    _, after = upsert._current_state(spark, table)
    changed = [bucket for bucket in after["rows"] if after["rows"][bucket] != before["rows"].get(bucket)]
    assert len(before["rows"]) == 16 and len(changed) == 1
    rows = {row.invoice: (row.label, row.n_lines) for row in upsert.read_keyed_table(spark, table).collect()}
    assert len(rows) == 200 and rows["i7"] == ("Other", 3) and rows["i8"] == ("Rum", 1)


def test_one_of_two_merges_at_once_fails_and_can_follow(spark, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "labels_by_invoice")
    _merge(spark, table, _labels(spark, ("first", 1, "a", "Rum")))
    mine, theirs = _labels(spark, ("mine", 2, "a", "Vodka")), _labels(spark, ("theirs", 3, "b", "Rico"))
    commit = upsert._commit

    def overtaken(*args):
        monkeypatch.setattr(upsert, "_commit", commit)
        _merge(spark, table, theirs)
        commit(*args)

    monkeypatch.setattr(upsert, "_commit", overtaken)
    with pytest.raises(upsert.MergeConflict):
        _merge(spark, table, mine)
    assert {row.invoice: row.label for row in upsert.read_keyed_table(spark, table).collect()} == {"a": "Rum", "b": "Rico"}
    assert _merge(spark, table, mine) == 3 == _merge(spark, table, mine)
    assert {row.invoice: row.label for row in upsert.read_keyed_table(spark, table).collect()} == {"a": "Vodka", "b": "Rico"}
