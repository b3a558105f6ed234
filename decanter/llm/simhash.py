"""Near-duplicate documents by SimHash, matched through Golay-code fuzzy hashing.

A document's fingerprint has a bit set if that bit is set in over half of the
hashes of its word shingles. Documents are linked when their fingerprints
differ in at most :data:`MAX_BITS` bits, and the connected groups are returned.

Finding the links. The 64 bits are cut into three segments. Two linked
fingerprints differ in at most two bits, so at least one segment is equal and
the next one differs in at most two bits. A segment is padded to 23 bits and
decoded with the perfect binary Golay code to every codeword at distance four
or less: one codeword for a segment within two bits of a codeword, otherwise
six. Two segments that differ in at most two bits always share one of these
codewords. The equal segment with a codeword of the next one is a join key of
33 bits, and a fingerprint has 3 to 18 such keys. Pairs with a common key are
verified by counting their differing bits.

Scale. Copies of a text share one fingerprint and take part once. A key with
more than :data:`MAX_BUCKET` fingerprints (a dense group of near copies) isn't
compared pair by pair: two fingerprints differ in at most two bits exactly when
some word is within one bit of both, so each one is listed under itself and
its 64 one-bit neighbours, and at most 65 fingerprints can meet under a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.operators.graph import connected_components, undirected_edges
from decanter.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Fingerprints compared pair by pair under one key; larger groups are linked
# through their one-bit neighbours.
MAX_BUCKET = 32

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b101011100011

SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Shingles hashed at a time, which bounds the memory of a very long text.
CHUNK = 1 << 18

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 without words.

    A-Z are lower-cased, and words end at ASCII white space. A text with fewer
    words than a shingle is hashed whole.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    stops = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : min(n, at + CHUNK)].tolist(), stops[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        for lane, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * lane : 8 * lane + 8] += np.bincount(column, minlength=256) @ _BYTE_BITS
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > n))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial: zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return words


def _nearby_errors() -> np.ndarray:
    """For each remainder, the error patterns of weight four or less; -1 fills up to six."""
    errors = np.array([sum(1 << i for i in c) for k in range(5) for c in combinations(range(23), k)])
    table = np.full((2048, 6), -1)
    filled = np.zeros(2048, np.int64)
    for error, remainder in zip(errors, _remainders(errors)):
        table[remainder, filled[remainder]] = error
        filled[remainder] += 1
    return table


def nearby_codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices of the codewords at distance four or less of each 23-bit word; -1 fills up to six."""
    found = errors[_remainders(words)]
    return np.where(found < 0, -1, (words[:, None] ^ found) >> 11)


def _key_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    errors = _nearby_errors()
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64)
        segments = [(prints >> start) & ((1 << width) - 1) for start, width in SEGMENTS]
        for i, equal in enumerate(segments):
            index = nearby_codewords(segments[(i + 1) % 3], errors)
            rows, columns = np.nonzero(index >= 0)
            keys = (i << 34) | (equal[rows] << 12) | index[rows, columns]
            yield pd.DataFrame({"key": keys, "print": prints[rows]})


def near_links(prints: DataFrame, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(first, second): links that connect every two ``print`` values differing in at most two bits.

    ``prints`` has one row per distinct value. Not every pair is listed, but
    every pair is connected through links.
    """
    keys = prints.mapInPandas(_key_batches, "key long, print long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keys.join(shared, "key").checkpoint()
    small = met.where(F.col("n") <= max_bucket)
    differing = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    pairs = (
        small.alias("a")
        .join(small.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.print") < F.col("b.print")) & (differing <= MAX_BITS))
        .select(F.col("a.print").alias("first"), F.col("b.print").alias("second"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    dense = met.where(F.col("n") > max_bucket).select("print").distinct()
    around = (
        dense.select("print", F.explode(flips).alias("flip"))
        .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.array_min("prints").alias("first"), F.explode("prints").alias("second"))
    )
    return pairs.unionByName(around).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the lowest
    id reachable over links, the row's own included. A null or wordless text
    has fingerprint zero and is linked like any other. Repeated rows stay, and
    a row with a null id gets the component of its fingerprint. An empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    rows = docs.select(F.col(id_column).alias("doc_id"), prints_of(F.col(text_column)).alias("print")).checkpoint()
    lowest = rows.groupBy("print").agg(F.min("doc_id").alias("lowest"))
    links = near_links(lowest.select("print")).checkpoint()
    edges = undirected_edges(links)
    groups = connected_components(edges.select(F.col("src").alias("node")), edges)
    merged = lowest.join(groups, F.col("print") == F.col("node")).select("print", "component", "lowest").checkpoint()
    least = merged.groupBy("component").agg(F.min("lowest").alias("component_id"))
    linked = merged.select("print", "component").join(least, "component").select("print", "component_id")
    single = lowest.join(linked, "print", "left_anti").select("print", F.col("lowest").alias("component_id"))
    found = linked.unionByName(single).checkpoint()
    return rows.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
