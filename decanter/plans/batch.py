"""Batch jobs over the three raw feeds.

Every job takes a Spark session and the directory that holds the feeds as
Parquet line tables (``liquor_csv.parquet``, ``label_tsv.parquet``,
``enriched_tsv.parquet``) and returns a DataFrame; nothing runs until the
caller writes or collects it. The ``run_*`` helpers in :mod:`decanter.plans.runs`
add the writing and reporting steps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.operators import aggregate as agg
from decanter.operators import analytics, approx, classify, facts, graph, headers, joins, ml, quality, upsert, validate, words
from decanter.sources import lines as L

SALES_TABLE = "liquor_csv.parquet"
LABELS_TABLE = "label_tsv.parquet"
ARCHIVE_TABLE = "enriched_tsv.parquet"


def sale_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_line_table(spark, os.path.join(tables_dir, SALES_TABLE), L.SALE_LINE_SCHEMA)


def label_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_line_table(spark, os.path.join(tables_dir, LABELS_TABLE), L.LABEL_LINE_SCHEMA)


def archive_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_line_table(spark, os.path.join(tables_dir, ARCHIVE_TABLE), L.ARCHIVE_LINE_SCHEMA)


def parsed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header sale lines (prefix rule), split quote-aware."""
    return L.sale_lines(sale_line_table(spark, tables_dir))


def feed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label feed lines that hold a tab, as (line_id, arrived_at, invoice, label)."""
    return L.label_lines(label_line_table(spark, tables_dir)).select("line_id", "arrived_at", "invoice", "label")


# --- ingestion -------------------------------------------------------------


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale table: the six used fields and the field count of every non-header line."""
    return L.read_sales(sale_line_table(spark, tables_dir))


def read_sales_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale table split at every comma, header dropped by its exact first field."""
    return L.read_sales_unquoted(sale_line_table(spark, tables_dir))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label feed line as (invoice, label); a line without a tab has no label."""
    return L.read_labels(label_line_table(spark, tables_dir))


def read_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined-line archive in named columns, with the field count of each line."""
    return L.read_enriched(archive_line_table(spark, tables_dir))


def drop_headers_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale lines without those starting with ``Invoice``."""
    return headers.drop_headers_by_prefix(sale_line_table(spark, tables_dir)).select("line_id", "value")


def drop_headers_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale lines without those whose first field is the header name."""
    return headers.drop_headers_by_name(sale_line_table(spark, tables_dir)).select("line_id", "value")


# --- validation ------------------------------------------------------------


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every non-header line that fails a check, with the first reason."""
    return validate.validate_sales(parsed_sales(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line counts per outcome (header, a failure reason or ok)."""
    return validate.validation_summary(sale_line_table(spark, tables_dir))


# --- per-line projections --------------------------------------------------


def sale_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice, month text, city, amount text and point text of every usable sale line."""
    return facts.sale_facts(parsed_sales(spark, tables_dir))


def classify_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drink family of every line with a category field."""
    return classify.classify_family(parsed_sales(spark, tables_dir))


def category_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every category name, with its position."""
    return facts.category_tokens(parsed_sales(spark, tables_dir))


def sale_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of every line with a point field; both or neither."""
    return facts.sale_coordinates(parsed_sales(spark, tables_dir))


def sale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount text as money with a validity flag, for every full line."""
    return facts.sale_amounts(parsed_sales(spark, tables_dir))


# --- family counts, words, labels, joins and the summary --------------------


def family_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the family count reads: header dropped by name, 12+ quote-aware fields."""
    kept = headers.drop_headers_by_name(sale_line_table(spark, tables_dir))
    return classify.with_family(classify.with_category(L.with_sale_fields(kept)))


def family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per drink family, header dropped by name, quote-aware split."""
    return classify.count_by_family(family_lines(spark, tables_dir))


def family_counts_quote_blind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per drink family when every comma splits, quotes ignored."""
    blind = L.read_sales_unquoted(sale_line_table(spark, tables_dir))
    return classify.count_by_family(classify.with_family(classify.with_category(blind)))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every category-name word over all lines."""
    return words.word_counts(parsed_sales(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent category-name words from exact global counts."""
    return words.top_k(word_counts(spark, tables_dir), k)


def invoice_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(invoice, label) of every line with a category field, by the keyword rules."""
    return classify.invoice_labels(parsed_sales(spark, tables_dir))


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable sale lines with the labeller's lowest label per invoice, plus labels with no sale."""
    sale_rows = facts.sale_facts(parsed_sales(spark, tables_dir))
    labels = joins.lowest_label_per_invoice(feed_labels(spark, tables_dir))
    return joins.enrich(sale_rows, labels, facts.usable_invoices(sale_line_table(spark, tables_dir)))


def enriched_sales_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable sale lines labelled from their own category name, without a join."""
    labelled = classify.with_label(facts.usable_sales(parsed_sales(spark, tables_dir)))
    return labelled.select(
        "invoice",
        V.month_text(F.col("sale_date")).alias("month"),
        "city",
        "sale_amount",
        V.fill_location(F.col("location")).alias("location"),
        "label",
    )


def valid_labelled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sale lines with month, exact amount and in-place label."""
    return classify.with_label(facts.valid_sales(parsed_sales(spark, tables_dir)))


def city_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and city: known point of the lowest invoice, top rule label and exact total."""
    return agg.summarise(valid_labelled_sales(spark, tables_dir))


def city_month_summary_external_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city and month summary with labels from the labeller's feed; unlabelled lines do not vote."""
    valid = facts.valid_sales(parsed_sales(spark, tables_dir))
    labels = joins.lowest_label_per_invoice(feed_labels(spark, tables_dir))
    return agg.summarise(valid.join(labels, "invoice", "left"))


def legacy_enriched_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city and month summary of the joined-line archive, as the archive was written."""
    archive = L.read_enriched(archive_line_table(spark, tables_dir))
    sales = archive.where((F.col("n_fields") >= 5) & V.is_plain_decimal(F.col("sale_amount")))
    return agg.summarise(sales.withColumn("amount", V.exact_amount(F.col("sale_amount"))))


def cogroup_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice's sale lines and feed labels side by side, repeats kept and sorted."""
    sale_rows = facts.usable_sales(parsed_sales(spark, tables_dir)).withColumn(
        "month", V.month_text(F.col("sale_date"))
    )
    return joins.cogroup_invoices(sale_rows, feed_labels(spark, tables_dir))


def join_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (sale line, label line) pair of an invoice, plus the unmatched lines of each side."""
    sales = facts.usable_sales(parsed_sales(spark, tables_dir))
    return joins.join_labels(sales, feed_labels(spark, tables_dir), facts.usable_invoices(sale_line_table(spark, tables_dir)))


def total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total and line count per month and city over valid lines."""
    return agg.total_sales(facts.valid_sales(parsed_sales(spark, tables_dir)))


def first_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and city, the lowest invoice with a known point and that point."""
    return agg.first_location(facts.valid_sales(parsed_sales(spark, tables_dir)))


def most_frequent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and city, the rule label on most lines and how many lines carry it."""
    return agg.most_frequent_label(valid_labelled_sales(spark, tables_dir))



# --- data quality ----------------------------------------------------------


def duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices delivered on several lines, with how many distinct texts and when."""
    return quality.duplicate_invoices(sale_line_table(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices the labeller gave two or more different labels."""
    return quality.conflicting_labels(feed_labels(spark, tables_dir))


def unlabelled_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale invoices without any label line."""
    sales = facts.usable_sales(parsed_sales(spark, tables_dir))
    return quality.unlabelled_invoices(sales, feed_labels(spark, tables_dir))


def orphan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lines whose invoice is on no sale line."""
    sale_invoices = quality.data_lines(sale_line_table(spark, tables_dir))
    return quality.orphan_labels(sale_invoices, feed_labels(spark, tables_dir))


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per (rule label of the current line, lowest feed label)."""
    sales = facts.usable_sales(parsed_sales(spark, tables_dir))
    return quality.label_agreement(sales, feed_labels(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities spelled several ways once case and outer spaces are ignored."""
    return quality.city_name_variants(parsed_sales(spark, tables_dir))


def location_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per point state: empty, known or malformed."""
    return quality.location_quality(parsed_sales(spark, tables_dir))


def field_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header lines per quote-aware field count."""
    return quality.field_count_histogram(parsed_sales(spark, tables_dir))


def quote_blind_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose category field changes when quotes are ignored, with both families."""
    return quality.quote_blind_mismatches(sale_line_table(spark, tables_dir))


def label_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of sale lines whose invoice has a label line."""
    sale_rows = facts.sale_facts(parsed_sales(spark, tables_dir))
    return quality.label_coverage_by_month(sale_rows, feed_labels(spark, tables_dir))


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: arrival, line counts by outcome and whether line 1 is a header."""
    return quality.file_audit(validate.line_outcomes(sale_line_table(spark, tables_dir)))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per number of days between sale date and arrival."""
    return quality.arrival_lateness(parsed_sales(spark, tables_dir))


# --- keyed current versions ------------------------------------------------

SALE_PAYLOAD = ["line_id", "arrived_at", "sale_date", "city", "location", "category_name", "sale_amount"]
LABEL_PAYLOAD = ["label", "arrived_at", "line_id"]


def upsert_sales_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sale per invoice over the whole feed (one merge of everything)."""
    candidates = parsed_sales(spark, tables_dir).where(F.col("n_fields") >= L.FULL_SALE_FIELDS)
    rows = candidates.select("invoice", *SALE_PAYLOAD, F.lit(1).cast("bigint").alias("_versions"))
    return upsert.latest_by_key(rows, "invoice", SALE_PAYLOAD, "versions")


def merge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current label per invoice over the whole label feed."""
    rows = feed_labels(spark, tables_dir).select("invoice", *LABEL_PAYLOAD, F.lit(1).cast("bigint").alias("_versions"))
    return upsert.latest_by_key(rows, "invoice", LABEL_PAYLOAD, "n_lines")


# --- breakdowns by family, label, city and calendar month -----------------


def family_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a category field and their family."""
    return classify.with_family(classify.with_category(parsed_sales(spark, tables_dir)))


def valid_family_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.with_family(facts.valid_sales(parsed_sales(spark, tables_dir)))


def dated_valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full lines with a plain-decimal amount and a calendar sale date, with ``year_month``."""
    sales = parsed_sales(spark, tables_dir).where(
        (F.col("n_fields") >= L.FULL_SALE_FIELDS) & V.is_plain_decimal(F.col("sale_amount"))
    )
    dated = sales.withColumns(
        {"year_month": V.year_month(F.col("sale_date")), "amount": V.exact_amount(F.col("sale_amount"))}
    )
    return dated.where(F.col("year_month").isNotNull())


def family_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per city and drink family."""
    return family_sales(spark, tables_dir).groupBy("city", "family").agg(F.count(F.lit(1)).alias("n"))


def family_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total and line count per month and drink family."""
    return valid_family_sales(spark, tables_dir).groupBy("month", "family").agg(
        agg.total_sales_expr().alias("total_sales"), F.count(F.lit(1)).alias("n_lines")
    )


def word_counts_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences within each drink family."""
    return words.word_counts(family_sales(spark, tables_dir), keys=("family",))


def top_words_by_family(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent words of each drink family."""
    return words.top_k_per_group(word_counts_by_family(spark, tables_dir), "family", k)


def city_year_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city summary per calendar month with its year."""
    labelled = classify.with_label(dated_valid_sales(spark, tables_dir))
    return agg.summarise(labelled, keys=("year_month", "city"))


def top_cities_by_sales(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k cities with the highest exact total sales."""
    return analytics.top_by_total(facts.valid_sales(parsed_sales(spark, tables_dir)), "city", k)


def city_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per month and city, per month, and overall."""
    return analytics.city_month_rollup(facts.valid_sales(parsed_sales(spark, tables_dir)))


def family_city_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and totals for every family and city combination with all subtotals."""
    return analytics.family_city_cube(valid_family_sales(spark, tables_dir))


def family_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's share of a city's lines."""
    return analytics.share_within(family_counts_by_city(spark, tables_dir), "city", "family")


def running_sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per city with the running total."""
    return analytics.running_sales_by_city(dated_valid_sales(spark, tables_dir))


def month_over_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per city next to the previous calendar month's."""
    return analytics.month_over_month_sales(dated_valid_sales(spark, tables_dir))


def city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean known point of each city."""
    return analytics.city_centroids(parsed_sales(spark, tables_dir))


def label_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and exact totals per month and rule label."""
    return valid_labelled_sales(spark, tables_dir).groupBy("month", "label").agg(
        F.count(F.lit(1)).alias("n_lines"), agg.total_sales_expr().alias("total_sales")
    )


def word_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each pair of adjacent category-name words."""
    return words.word_pair_counts(parsed_sales(spark, tables_dir))


# --- estimates and samples -------------------------------------------------


def approx_distinct_invoices_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct invoices per city from fixed-size sketches."""
    valid = facts.valid_sales(parsed_sales(spark, tables_dir))
    return approx.approx_distinct(valid, "city", "invoice").withColumnRenamed("n_distinct", "n_invoices")


def approx_amount_quantiles_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per family."""
    q = approx.approx_quantiles(valid_family_sales(spark, tables_dir), "family", "amount")
    return q.select("family", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"), F.col("n").alias("n_lines"))


def approx_top_words(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Words with at least ``min_share`` of all occurrences, found with a bounded summary."""
    occurrences = words.explode_words(classify.with_category(parsed_sales(spark, tables_dir)))
    return approx.heavy_hitters(occurrences, "word", min_share)


def sample_sales_by_city(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded, partitioning-independent sample of valid lines."""
    valid = facts.valid_sales(parsed_sales(spark, tables_dir))
    return approx.bernoulli_sample(valid, "line_id", fraction, seed).select("line_id", "city")


# --- graphs and models -----------------------------------------------------


def word_cooccurrence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category word with the lowest word it is connected to by shared names."""
    sales = classify.with_category(parsed_sales(spark, tables_dir))
    nodes = words.explode_words(sales).select(F.col("word").alias("node")).distinct()
    edges = graph.undirected_edges(words.word_pairs(sales))
    comps = graph.connected_components(nodes, edges)
    return comps.select(F.col("node").alias("word"), "component")


def known_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, city, longitude, latitude) of lines with a readable point."""
    sales = parsed_sales(spark, tables_dir).where(F.col("n_fields") >= 8)
    pts = L.materialize(sales, "_p", V.point_struct(F.col("location")))
    return pts.where(F.col("_p").isNotNull()).select("line_id", "city", "_p.longitude", "_p.latitude")


def location_kmeans(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Regional clusters of known sale points: centre and size of each."""
    _, centres = ml.location_clusters(known_points(spark, tables_dir), k=k)
    return centres


def label_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(category_name, label, weight): invoices whose sale line and feed label pair up.

    Sale and label lines are first reduced to distinct (invoice, category)
    and (invoice, label) pairs, so an invoice delivered many times adds one
    vote per pair instead of one per combination of lines; the training set
    then has at most one row per distinct category name and label.
    """
    sales = parsed_sales(spark, tables_dir).where(F.col("n_fields") >= L.FULL_SALE_FIELDS)
    categories = sales.select("invoice", "category_name").distinct()
    labels = ml.clean_labels(feed_labels(spark, tables_dir)).select("invoice", "label").distinct()
    pairs = categories.join(labels, "invoice")
    return pairs.groupBy("category_name", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label of every sale invoice the labeller missed.

    The model scores each distinct category name once; the invoices take the
    label of their current line's category name by a join.
    """
    sales = parsed_sales(spark, tables_dir).where(F.col("n_fields") >= L.FULL_SALE_FIELDS)
    model = ml.train_label_model(label_training_rows(spark, tables_dir))
    current = quality.current_lines(sales.select("invoice", "arrived_at", "line_id", "category_name"))
    missed = current.join(feed_labels(spark, tables_dir).select("invoice").distinct(), "invoice", "left_anti")
    names = missed.select("category_name").distinct()
    scored = ml.predict_labels(model, names).select("category_name", "label")
    return missed.join(scored, "category_name").select("invoice", "label")


def monthly_totals_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_totals(dated_valid_sales(spark, tables_dir))


def monthly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next calendar month's total per city from its monthly history."""
    return ml.monthly_forecast(monthly_totals_by_city(spark, tables_dir))


# --- reports for rule and feed upkeep ---------------------------------------


def current_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered full line of every invoice (corrections replace, re-sends collapse)."""
    candidates = parsed_sales(spark, tables_dir).where(F.col("n_fields") >= L.FULL_SALE_FIELDS)
    return quality.current_lines(candidates.select("invoice", "arrived_at", "line_id", "n_fields", "sale_date", "city", "location", "category_name", "sale_amount"))


def city_month_summary_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and month summary counting each invoice once, by its latest delivery."""
    return agg.summarise(classify.with_label(facts.valid_sales(current_sale_lines(spark, tables_dir))))


def category_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names spelled more than one way when case and outer white space are ignored."""
    sales = classify.with_category(parsed_sales(spark, tables_dir))
    return quality.spelling_variants(sales, "category_name", "category_key")


def unclassified_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names that no family rule or no label rule matches, with their line counts."""
    sales = classify.with_label(classify.with_family(classify.with_category(parsed_sales(spark, tables_dir))))
    missed = sales.where((F.col("family") == "MISC") | (F.col("label") == "Other"))
    return missed.groupBy("category_name", "family", "label").agg(F.count(F.lit(1)).alias("n_lines"))
