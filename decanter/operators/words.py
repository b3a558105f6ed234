"""Word statistics over category names.

Counts are exact and global: every occurrence is counted through map-side
partial aggregation and one exchange, and any top-k cut is taken only after
the final counts, never per task or per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.text import words
from decanter.sources.lines import CATEGORY_FIELDS


def explode_words(df: DataFrame, col: str = "category_name", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence in ``col``; empty text gives no rows."""
    return df.select(*keep, F.explode(words(F.col(col))).alias("word"))


def word_counts(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per word (and per ``keys``) over lines with a category field."""
    tokens = explode_words(sales.where(F.col("n_fields") >= CATEGORY_FIELDS), keep=keys)
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = 20, item: str = "word") -> DataFrame:
    """The k highest counts, ties broken by the lower item; ``rank`` 1..k.

    Plans as a bounded top-k (``TakeOrderedAndProject``): each task keeps k
    rows, so nothing is sorted in full.
    """
    top = counts.orderBy(F.col("n").desc(), F.col(item).asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(item).asc())).cast("int")
    )
    return ranked.select("rank", item, "n")


def top_k_per_group(counts: DataFrame, group: str, k: int, item: str = "word") -> DataFrame:
    """The k highest counts within each group, ``rank`` 1..k."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", item, "n")
    )


def word_pairs(sales: DataFrame, col: str = "category_name") -> DataFrame:
    """Each word with the word right after it in the same field."""
    ws = sales.where(F.col("n_fields") >= CATEGORY_FIELDS).select(words(F.col(col)).alias("_w"))
    pairs = F.arrays_zip(
        F.slice(F.col("_w"), 1, F.greatest(F.size("_w") - 1, F.lit(0))).alias("first"),
        F.slice(F.col("_w"), 2, F.greatest(F.size("_w") - 1, F.lit(0))).alias("second"),
    )
    return ws.where(F.size("_w") >= 2).select(F.explode(pairs).alias("_p")).select("_p.first", "_p.second")


def word_pair_counts(sales: DataFrame) -> DataFrame:
    return word_pairs(sales).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
