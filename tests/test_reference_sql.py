"""Every batch job with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from decanter.plans import batch, batch_sql
from tests.compare import assert_same
from tests.conftest import tables

JOBS = [
    "read_sales",
    "read_sales_unquoted",
    "read_labels",
    "read_enriched",
    "drop_headers_by_prefix",
    "drop_headers_by_name",
    "validate_sales",
    "validation_summary",
    "sale_facts",
    "classify_family",
    "category_tokens",
    "sale_coordinates",
    "sale_amounts",
    "family_counts",
    "family_counts_quote_blind",
    "word_counts",
    "top_words",
    "invoice_labels",
    "enriched_sales",
    "enriched_sales_in_place",
    "city_month_summary",
    "city_month_summary_external_labels",
    "legacy_enriched_summary",
    "cogroup_invoices",
    "join_labels",
    "total_sales",
    "first_location",
    "most_frequent_label",
    "duplicate_invoices",
    "conflicting_labels",
    "unlabelled_invoices",
    "orphan_labels",
    "label_agreement",
    "city_name_variants",
    "location_quality",
    "field_count_histogram",
    "quote_blind_mismatches",
    "label_coverage_by_month",
    "file_audit",
    "arrival_lateness",
    "upsert_sales_by_invoice",
    "merge_labels",
    "family_counts_by_city",
    "family_sales_by_month",
    "word_counts_by_family",
    "top_words_by_family",
    "city_year_month_summary",
    "top_cities_by_sales",
    "city_month_rollup",
    "family_city_cube",
    "family_share_by_city",
    "running_sales_by_city",
    "month_over_month_sales",
    "city_centroids",
    "label_sales_by_month",
    "word_pair_counts",
    "city_month_summary_current",
    "category_name_variants",
    "unclassified_categories",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, job, scale):
    folder = tables(scale)
    df = getattr(batch, job)(spark, folder)
    assert_same(df, getattr(batch_sql, job.upper()), folder)
