"""Rule-based classification of sale lines by category name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.rules import FAMILY_FALLBACK, FAMILY_RULES, LABEL_FALLBACK, LABEL_RULES, family_of, label_of
from decanter.sources.lines import CATEGORY_FIELDS


def with_family(df: DataFrame, col: str = "category_name", rules=FAMILY_RULES, fallback=FAMILY_FALLBACK) -> DataFrame:
    """Add ``family``: the first family rule whose text occurs in ``col``."""
    return df.withColumn("family", family_of(F.col(col), rules, fallback))


def with_label(df: DataFrame, col: str = "category_name", rules=LABEL_RULES, fallback=LABEL_FALLBACK) -> DataFrame:
    """Add ``label``: the first keyword rule whose keyword occurs in ``col``."""
    return df.withColumn("label", label_of(F.col(col), rules, fallback))


def with_category(sales: DataFrame) -> DataFrame:
    """Parsed sale lines that have a category field (at least 12 fields)."""
    return sales.where(F.col("n_fields") >= CATEGORY_FIELDS)


def classify_family(sales: DataFrame) -> DataFrame:
    """Family of every sale line that has a category field."""
    return with_family(with_category(sales)).select("line_id", "category_name", "family")


def invoice_labels(sales: DataFrame) -> DataFrame:
    """(invoice, label) for every sale line that has a category field."""
    return with_label(with_category(sales)).select("invoice", "label")


def labels_from_keywords(sales: DataFrame, keywords: DataFrame, fallback: str = LABEL_FALLBACK) -> DataFrame:
    """(line_id, invoice, label) by the first of the ranked keywords that occurs in the category name.

    ``keywords`` has rank and word, a short list such as the most frequent words. The
    label is the keyword with only its first letter upper-case. Rank decides, not the
    position in the name.
    """
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda keyword: keyword.word)
    one_row = keywords.agg(ranked.alias("_keywords"))
    first = F.get(F.filter("_keywords", lambda word: F.col("category_name").contains(word)), F.lit(0))
    found = with_category(sales).join(F.broadcast(one_row)).select("line_id", "invoice", first.alias("_word"))
    label = F.concat(F.upper(F.substring("_word", 1, 1)), F.lower(F.expr("substring(_word, 2)")))
    return found.select("line_id", "invoice", F.coalesce(label, F.lit(fallback)).alias("label"))


def count_by_family(df: DataFrame) -> DataFrame:
    """Lines per family; families without lines get no row.

    Eight keys only: partial aggregation shrinks every task to eight rows
    before the exchange, so the raw rows are never shuffled by family.
    """
    return df.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
