"""What each filter removes, in every order in which the filters can be applied.

Failing-id relations. Every filter has one table with the ids of the rows that fail
it. All figures come from these tables, never from the texts again:

* a filter removes, after some others, those of its ids that a left-anti join with
  the others' ids leaves;
* what it fails but doesn't remove was removed before it, so it is redundant there;
* left-semi joins with the ids of good and of toxic documents tell which labelled
  documents are lost.

What is removed depends on which filters came before, not on their order. So n
filters need n * 2**(n - 1) counts, from which all n! orders are put together.
"""

from __future__ import annotations

import uuid
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import checkpoint_root
from decanter.sources.lines import materialize

COUNTS = ("removed", "good_lost", "toxic_lost")


def fail_conditions() -> dict[str, Column]:
    """Filters of ``text`` and its ``words``: too short, too repetitive, too many capitals, markup."""
    n_words, n_capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 50 * n_words.cast("long"),
        "C": 100 * n_capitals.cast("long") > 2 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def store_failing_ids(docs: DataFrame, conditions: dict[str, Column], repeats: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reads the texts once and writes one table of failing ids for each filter.

    ``repeats`` names one more filter: it fails texts that a smaller doc_id has
    too. Returns (rows, failing): every row's number with its part, and the failing
    numbers with filter, part and doc_id. Rows are numbered here, so null and
    repeated ids do no harm.
    """
    spark = docs.sparkSession
    fails = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in conditions.items()]))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = materialize(texts, "words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), ""))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part", digest.alias("digest"), fails.alias("fails")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # A hot text must not meet in one task, so rows look for their own id among the first ones.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    repeated = rows.where("doc_id is not null").join(firsts, ["digest", "doc_id"], "left_anti")
    ids = ("row", "doc_id", "part")
    failing = rows.select(*ids, F.explode("fails").alias("filter")).unionByName(repeated.select(*ids, F.lit(repeats).alias("filter")))
    failing.write.partitionBy("filter").parquet(f"{folder}/failing")
    return rows.select("row", "part"), spark.read.schema("row long, doc_id long, part string, filter string").parquet(f"{folder}/failing")


def removed_after(failing: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """(part, filter, before, removed, good_lost, toxic_lost) for each filter and each set of others before it.

    ``before`` has the letters of the set in order. Sets after which a filter
    removes nothing have no row.
    """
    kinds = {"removed": failing}
    for name, label in (("good_lost", "quality"), ("toxic_lost", "toxic")):
        kinds[name] = failing.join(labels.where(F.col(label) == 1).select("doc_id"), "doc_id", "left_semi").select(failing.columns)
    tagged = [ids.select("row", "part", "filter", F.lit(name).alias("kind")) for name, ids in kinds.items()]
    found = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).repartition("row")
    sets = F.lit(["".join(f for at, f in enumerate(filters) if chosen >> at & 1) for chosen in range(1 << len(filters))])
    attempts = found.withColumn("before", F.explode(F.filter(sets, lambda chosen: ~F.contains(chosen, F.col("filter")))))
    others = failing.select(F.col("row").alias("other_row"), F.col("filter").alias("other"))
    removed = attempts.join(others, (F.col("row") == F.col("other_row")) & F.contains("before", "other"), "left_anti")
    return removed.groupBy("part", "filter", "before").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: dict[str, Column] | None = None, repeats: str = "E") -> DataFrame:
    """One row per part, order of the filters and step.

    ``docs`` has doc_id, source (the part; null counts as an empty string) and text
    (null counts as empty); ``labels`` has doc_id, quality and toxic, and may lack or
    repeat documents. Filters are named by single letters; a null verdict doesn't
    fail. An empty table gives no rows. Columns: kept, removed, redundant (failing,
    but removed earlier), unique_fails (failing this filter only), good_lost,
    toxic_lost, and shapley, what the filter removes summed over all orders.
    """
    conditions = fail_conditions() if conditions is None else conditions
    filters = "".join(sorted({*conditions, repeats}))
    rows, failing = store_failing_ids(docs, conditions, repeats, f"{checkpoint_root(docs.sparkSession)}/filters-{uuid.uuid4()}")

    # One row for each part and filter, with the counts of every set before it.
    n = len(filters)
    weights = F.element_at(F.lit([factorial(before) * factorial(n - 1 - before) for before in range(n)]), F.length("before") + 1)
    by_set = removed_after(failing, labels, filters).groupBy("part", "filter").agg(
        F.map_from_entries(F.collect_list(F.struct("before", F.struct(*COUNTS)))).alias("after"), F.sum(F.col("removed") * weights).alias("shapley")
    )

    orders = F.explode(F.lit(["".join(order) for order in permutations(filters)])).alias("filter_order")
    steps = rows.groupBy("part").agg(F.count(F.lit(1)).alias("total")).select("part", "total", orders)
    steps = steps.select("*", F.posexplode(F.split("filter_order", "")).alias("place", "filter"))

    def letters(text: Column) -> Column:
        return F.array_join(F.array_sort(F.split(text, "")), "")

    def count(before: Column, name: str) -> Column:
        return F.coalesce(F.try_element_at("after", before)[name], F.lit(0))

    before, others = letters(F.substring(F.col("filter_order"), F.lit(1), F.col("place"))), F.replace(F.lit(filters), F.col("filter"), F.lit(""))
    counted = steps.join(by_set, ["part", "filter"], "left").select(
        "part",
        "filter_order",
        (F.col("place") + 1).alias("step"),
        "total",
        *[count(before, name).alias(name) for name in COUNTS],
        count(F.lit(""), "removed").alias("failing"),
        count(others, "removed").alias("unique_fails"),
        F.coalesce("shapley", F.lit(0)).alias("shapley"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    kept = F.col("total") - F.sum("removed").over(so_far)
    redundant = F.col("failing") - F.col("removed")
    return counted.select(
        "part", "filter_order", "step", kept.alias("kept"), "removed", redundant.alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
