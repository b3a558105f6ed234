"""Runnable jobs: compute, write the outputs and report what was skipped.

Each ``run_*`` function reads the feeds in ``tables_dir`` and writes below
``out_dir`` (which must not hold the outputs yet). It returns a small report
of counts. Jobs with several outputs parse the raw lines once into a Parquet
table and derive every output from it, so the costly split runs once and the
written table cuts the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.operators import aggregate as agg
from decanter.operators import classify, facts, headers, joins, ml, upsert, validate
from decanter.plans import batch, reports
from decanter.sources import lines as L
from decanter.sources.sinks import write_joined_lines, write_table, write_tsv


def _path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def _count_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def run_family_counts(spark: SparkSession, tables_dir: str, out_dir: str, quote_aware: bool = True) -> dict:
    """Family counts as TSV; reports lines skipped for having too few fields.

    Short lines are counted in the same aggregation as the families (as a
    NULL family), so the input is read once. The result has at most nine
    rows, which is all that reaches the driver.
    """
    lines = batch.sale_line_table(spark, tables_dir)
    kept = headers.drop_headers_by_name(lines)
    split = L.with_sale_fields(kept) if quote_aware else L.with_blind_fields(kept)
    tagged = classify.with_family(split).withColumn(
        "family", F.when(F.col("n_fields") >= L.CATEGORY_FIELDS, F.col("family"))
    )
    rows = tagged.groupBy("family").agg(F.count(F.lit(1)).alias("n")).collect()
    skipped = sum(r.n for r in rows if r.family is None)
    counts = spark.createDataFrame([(r.family, r.n) for r in rows if r.family is not None], "family string, n bigint")
    write_tsv(counts.orderBy("family"), _path(out_dir, "family_counts"), single_file=True)
    return {"families": len(rows) - (1 if skipped else 0), "skipped_short_lines": skipped}


def run_word_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    counts = batch.word_counts(spark, tables_dir)
    write_tsv(counts.orderBy("word"), _path(out_dir, "word_counts"))
    return {}


def run_top_words(spark: SparkSession, tables_dir: str, out_dir: str, k: int = 20) -> dict:
    top = batch.top_words(spark, tables_dir, k)
    write_tsv(top.orderBy("rank").select("word", "n"), _path(out_dir, "top_words"), single_file=True)
    return {}


def run_invoice_labels(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    labels = batch.invoice_labels(spark, tables_dir)
    write_tsv(labels.orderBy("invoice", "label"), _path(out_dir, "invoice_labels"))
    return {}


def run_enriched_sales(spark: SparkSession, tables_dir: str, out_dir: str, in_place: bool = False) -> dict:
    """Joined (or in-place labelled) sale lines as TSV, each line ending in a tab."""
    rows = batch.enriched_sales_in_place(spark, tables_dir) if in_place else batch.enriched_sales(spark, tables_dir)
    write_joined_lines(rows, _path(out_dir, "enriched_sales"))
    return {}


def _parsed_with_reason(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Parse once, keep the summary's failure reason, and write the parsed table."""
    parsed = validate.with_summary_validity(batch.parsed_sales(spark, tables_dir))
    path = _path(out_dir, "parsed_sales")
    write_table(parsed, path)
    return spark.read.parquet(path)


def _quarantine(parsed: DataFrame, out_dir: str, on_error: str) -> int:
    path = _path(out_dir, "quarantine")
    write_table(parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "value", "reason"), path)
    return validate.check_quarantine(parsed.sparkSession.read.parquet(path), on_error)


def _valid_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).withColumns(
        {"month": V.month_text(F.col("sale_date")), "amount": V.exact_amount(F.col("sale_amount"))}
    )


def run_city_month_summary(spark: SparkSession, tables_dir: str, out_dir: str, on_error: str = "continue") -> dict:
    """Quarantine unusable lines, then write the summary sorted by month and city."""
    parsed = _parsed_with_reason(spark, tables_dir, out_dir)
    bad = _quarantine(parsed, out_dir, on_error)
    summary = agg.summarise(classify.with_label(_valid_from_parsed(parsed)))
    write_tsv(agg.sort_by_keys(summary), _path(out_dir, "city_month_summary"))
    return {"quarantined": bad}


def run_city_month_summary_external_labels(spark: SparkSession, tables_dir: str, out_dir: str, on_error: str = "continue") -> dict:
    """The three chained steps: invoice labels, enriched join, then the summary."""
    parsed = _parsed_with_reason(spark, tables_dir, out_dir)
    bad = _quarantine(parsed, out_dir, on_error)
    labels = joins.lowest_label_per_invoice(batch.feed_labels(spark, tables_dir))
    labels_path = _path(out_dir, "invoice_labels")
    write_tsv(labels.orderBy("invoice"), labels_path)
    parts = F.split(F.col("value"), "\t", -1)
    stored_labels = spark.read.text(labels_path).select(
        F.get(parts, F.lit(0)).alias("invoice"), F.get(parts, F.lit(1)).alias("label")
    )
    enriched = joins.enrich(facts.sale_facts(parsed), stored_labels)
    write_joined_lines(enriched, _path(out_dir, "enriched_sales"))
    valid = _valid_from_parsed(parsed).join(stored_labels, "invoice", "left")
    write_tsv(agg.sort_by_keys(agg.summarise(valid)), _path(out_dir, "city_month_summary"))
    return {"quarantined": bad}


def run_legacy_enriched_summary(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Summary of the joined-line archive; reports the lines it could not use."""
    archive = L.read_enriched(batch.archive_line_table(spark, tables_dir))
    usable = (F.col("n_fields") >= 5) & V.is_plain_decimal(F.col("sale_amount"))
    tagged = archive.withColumn("_ok", F.coalesce(usable, F.lit(False)))
    path = _path(out_dir, "archive_lines")
    write_table(tagged, path)
    stored = spark.read.parquet(path)
    skipped = stored.where(~F.col("_ok")).count()
    prepared = stored.where(F.col("_ok")).withColumn("amount", V.exact_amount(F.col("sale_amount")))
    write_tsv(agg.sort_by_keys(agg.summarise(prepared)), _path(out_dir, "legacy_summary"))
    return {"skipped_lines": skipped}


def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the parsed sale, label and archive tables."""
    write_table(batch.read_sales(spark, tables_dir), _path(out_dir, "sales"))
    write_table(batch.read_labels(spark, tables_dir), _path(out_dir, "labels"))
    write_table(batch.read_enriched(spark, tables_dir), _path(out_dir, "archive"))
    return {name: _count_rows(spark, _path(out_dir, name)) for name in ("sales", "labels", "archive")}


def run_validate_sales(spark: SparkSession, tables_dir: str, out_dir: str, on_error: str = "continue") -> dict:
    """Write every failing line with its first reason; stop the run if asked to."""
    path = _path(out_dir, "quarantine")
    write_table(batch.validate_sales(spark, tables_dir), path)
    return {"quarantined": validate.check_quarantine(spark.read.parquet(path), on_error)}


def run_file_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    write_table(batch.file_audit(spark, tables_dir), _path(out_dir, "file_audit"))
    return {}


def run_upsert_sales(spark: SparkSession, tables_dir: str, table_path: str) -> dict:
    """Merge the feed's full sale lines into the keyed table at ``table_path``."""
    candidates = batch.parsed_sales(spark, tables_dir).where(F.col("n_fields") >= L.FULL_SALE_FIELDS)
    state = upsert.merge_into(spark, table_path, candidates, "invoice", batch.SALE_PAYLOAD, "versions")
    return {"state": state}


def run_merge_labels(spark: SparkSession, tables_dir: str, table_path: str) -> dict:
    """Merge the label feed into the keyed label table at ``table_path``."""
    labels = L.label_lines(batch.label_line_table(spark, tables_dir))
    state = upsert.merge_into(spark, table_path, labels, "invoice", batch.LABEL_PAYLOAD, "n_lines")
    return {"state": state}


def run_label_classifier(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    write_table(batch.label_classifier(spark, tables_dir), _path(out_dir, "predicted_labels"))
    return {}


def run_label_holdout(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the held-out predictions; report the accuracy over all and per label."""
    path = _path(out_dir, "held_out_labels")
    write_table(reports.label_classifier_holdout(spark, tables_dir), path)
    rows = ml.accuracy(spark.read.parquet(path)).collect()
    return {"accuracy": {row.label or "all": round(row.accuracy, 4) for row in rows}}


def run_labels_from_top_words(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the keywords in order of rank, then invoice and label of every sale line by them."""
    path = _path(out_dir, "keywords")
    write_tsv(batch.top_words(spark, tables_dir).orderBy("rank").select("rank", "word"), path, single_file=True)
    parts = F.split(F.col("value"), "\t", -1)
    keywords = spark.read.text(path).select(F.get(parts, F.lit(0)).cast("int").alias("rank"), F.get(parts, F.lit(1)).alias("word"))
    labels = classify.labels_from_keywords(batch.parsed_sales(spark, tables_dir), keywords)
    write_tsv(labels.select("invoice", "label"), _path(out_dir, "invoice_labels"))
    return {}


def _run_report(name: str):
    def run(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
        write_table(getattr(reports, name)(spark, tables_dir), _path(out_dir, name))
        return {}

    return run


# Reports that are written as one table.
REPORTS = (
    "month_totals_as_known",
    "category_affinity",
    "store_directory",
    "amount_mismatches",
    "clean_sales",
    "local_market_share",
    "sales_corrections",
    "archive_sales",
)

RUNS = {
    **{name: _run_report(name) for name in REPORTS},
    "labels_from_top_words": run_labels_from_top_words,
    "label_classifier_holdout": run_label_holdout,
    "family_counts": run_family_counts,
    "family_counts_quote_blind": lambda s, t, o: run_family_counts(s, t, o, quote_aware=False),
    "word_counts": run_word_counts,
    "top_words": run_top_words,
    "invoice_labels": run_invoice_labels,
    "enriched_sales": run_enriched_sales,
    "enriched_sales_in_place": lambda s, t, o: run_enriched_sales(s, t, o, in_place=True),
    "city_month_summary": run_city_month_summary,
    "city_month_summary_external_labels": run_city_month_summary_external_labels,
    "legacy_enriched_summary": run_legacy_enriched_summary,
    "ingest": run_ingest,
    "validate_sales": run_validate_sales,
    "file_audit": run_file_audit,
    "upsert_sales_by_invoice": run_upsert_sales,
    "merge_labels": run_merge_labels,
    "label_classifier": run_label_classifier,
}

