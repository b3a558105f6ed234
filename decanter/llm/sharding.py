"""Shards of nearly equal size, cut at sampled splitters.

Rows are ordered by a hash of their text, then by id. A sample of keys weighted
by size is drawn: each row gets an exponential waiting time from a hash of its
key, divided by its weight, and times below a limit win, so the sample is the
same on every run and its size doesn't grow with the table. Its quantiles cut the order into many more ranges than
shards. Ranges that turn out overfull are sampled and cut again. The measured
ranges are packed into shards, largest first into the emptiest shard.

Equal texts stay in one shard unless together they exceed a shard's share. Only
ranges' totals and the sample reach the driver; both are bounded by the number
of ranges. Every range holds a bounded share of rows as well as of bytes, so
numbering the rows of a range is a task of bounded size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import checkpoint_root

RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 16

# A range is overfull beyond this many times its fair weight.
OVERFULL = 4

# Sorts before every id of its text.
FIRST = (0, 0)


def _key(text_hash: int, row_id: object) -> tuple:
    return text_hash, (0, 0) if row_id is None else (1, row_id)


def splitters(rows: DataFrame, ranges: int) -> list[tuple]:
    """Keys that cut ``rows`` into about ``ranges`` parts of equal weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64("text_hash", "doc_id", F.lit("sample")), 11) + F.lit(1)) / F.lit(float(1 << 53))
    # The times below this limit are expected to be as many as wanted, however many rows there are.
    weight = rows.agg(F.sum("weight")).first()[0] or 1
    drawn = rows.where(-F.log(uniform) / F.col("weight") < ranges * SAMPLES_PER_RANGE / weight).select("text_hash", "doc_id")
    sample = sorted(_key(r.text_hash, r.doc_id) for r in drawn.collect())
    step = max(1, -(-len(sample) // ranges))
    cuts = sample[step::step]
    heavy = {text for text, n in Counter(text for text, _ in cuts).items() if n > 1}
    whole = {(text, FIRST) for text, _ in cuts} | {(text + 1, FIRST) for text in heavy}
    return sorted(whole | {cut for cut in cuts if cut[0] in heavy})


def pack(ranges: list[tuple[int, int, int]], cuts: list[tuple], shards: int) -> dict[int, int]:
    """Shard of each (range, bytes, rows); ranges of one text go together if a shard can hold them."""
    share = sum(size for _, size, _ in ranges) / shards
    texts = defaultdict(list)
    for number, size, _ in ranges:
        texts[cuts[number - 1][0] if number else None].append((number, size))
    parts = []
    for together in texts.values():
        size = sum(s for _, s in together)
        parts += [(size, [n for n, _ in together])] if size <= share else [(s, [n]) for n, s in together]
    filled, shard_of = [0] * shards, {}
    for size, numbers in sorted(parts, key=lambda part: (-part[0], part[1])):
        shard = filled.index(min(filled))
        filled[shard] += size
        shard_of |= dict.fromkeys(numbers, shard)
    return shard_of


def balanced_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 bytes plus one, so a null or empty text has
    size one. ``slot`` numbers a shard's rows from 0 without gaps. Repeated rows
    each take a slot; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    total = keys.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(1)).alias("bytes")).first()
    weighted = keys.withColumn("weight", F.col("size") * (total.rows / total.bytes) + 1)
    wanted = max(shards * RANGES_PER_SHARD, total.rows // ROWS_PER_RANGE)
    limit = OVERFULL * 2 * total.rows / wanted

    def numbered(cuts: list[tuple]) -> DataFrame:
        @F.pandas_udf("int")
        def range_of(text_hashes: pd.Series, ids: pd.Series, known: pd.Series) -> pd.Series:
            found = (bisect_right(cuts, _key(h, i if k else None)) for h, i, k in zip(text_hashes, ids, known))
            return pd.Series(found, dtype="int32")

        some_id = F.coalesce("doc_id", F.lit(0).cast(keys.schema["doc_id"].dataType))
        return weighted.withColumn("range", range_of("text_hash", some_id, F.col("doc_id").isNotNull()))

    cuts = splitters(weighted, wanted)
    while True:
        rows = numbered(cuts)
        found = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight")).collect()
        overfull = [r.range for r in found if r.weight > limit and r.n > 1]
        finer = sorted({*cuts, *(splitters(rows.where(F.col("range").isin(overfull)), 2 * OVERFULL * len(overfull)) if overfull else [])})
        if finer == cuts:
            break
        cuts = finer
    shard_of = pack([(r.range, r.bytes, r.n) for r in found], cuts, shards)
    taken, places = [0] * shards, []
    for r in sorted(found, key=lambda r: r.range):
        places.append((r.range, shard_of[r.range], taken[shard_of[r.range]]))
        taken[shard_of[r.range]] += r.n
    placed = rows.join(F.broadcast(spark.createDataFrame(places, "range int, shard int, first long")), "range")
    order = Window.partitionBy("range").orderBy("text_hash", "doc_id")
    slot = (F.col("first") + F.row_number().over(order) - 1).alias("slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", slot)
