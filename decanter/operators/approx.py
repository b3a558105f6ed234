"""Fixed-memory estimates and reproducible samples.

* distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
  a few kilobytes per group whatever the group's size;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``), whose
  rank error is at most N / accuracy;
* heavy hitters use the frequent-items summary (``freqItems``), which keeps
  at most 1/support counters per task, then recount only its candidates;
* samples hash each line's identity with a seed, so a line's membership does
  not depend on partitioning, retries or the order of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, key: str, item: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``item`` per ``key`` (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(item, rsd).alias("n_distinct"))


def approx_quantiles(
    df: DataFrame, key: str, value: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` as ``q0``, ``q1``, ... plus ``n``."""
    qs = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    grouped = df.groupBy(key).agg(qs.alias("_q"), F.count(F.lit(1)).alias("n"))
    return grouped.select(
        key, *[F.col("_q")[i].cast("double").alias(f"q{i}") for i in range(len(quantiles))], "n"
    )


def heavy_hitters(items: DataFrame, item: str, min_share: float = 0.01, slack: float = 0.1) -> DataFrame:
    """Items whose count is at least ``min_share`` of all occurrences, with counts.

    The frequent-items summary at support ``min_share * (1 - slack)``
    returns every item above that share (and possibly some below). It keeps
    at most ``1 / support`` candidates, so the recount probes a broadcast set
    of known, bounded size. All other items fall into one NULL group, which
    gives the total in the same pass; the final window runs over at most
    ``1 / support + 1`` rows.
    """
    support = min_share * (1.0 - slack)
    summary = items.stat.freqItems([item], support)
    candidates = summary.select(F.explode(F.col(f"{item}_freqItems")).alias(item), F.lit(True).alias("_cand"))
    tagged = items.select(item).join(F.broadcast(candidates), item, "left")
    grouped = tagged.groupBy(F.when(F.col("_cand"), F.col(item)).alias(item)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .where(F.col(item).isNotNull() & (F.col("n") >= F.col("_total") * F.lit(min_share)))
        .select(item, "n")
    )


def hash_fraction(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by ``key`` and ``seed``."""
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40))
    return bucket / F.lit(float(1 << 40))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key."""
    return df.where(hash_fraction(F.col(key), seed) < F.lit(fraction))
