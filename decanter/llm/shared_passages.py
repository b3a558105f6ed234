"""Byte strings that occur more than once in a corpus, found by suffix sorting and removed.

A byte is removed if it lies in a string of :data:`LENGTH` bytes that also starts
anywhere else, in the same document or in another one.

Meeting places. The start of every such string is assigned to its anchor, the
32-byte sequence inside it with the lowest hash. Equal strings have equal
anchors, so only the surroundings of equal anchors are ever compared. The
strings with one anchor start next to each other; together they are a piece of
text of at most two lengths. Equal pieces are counted by their hashes, with
partial counts before the shuffle, and are removed whole.

Suffix sort. Different pieces with an equal anchor are sorted by the suffix that
starts at the anchor. Prefix polynomial hashes and a binary search give the
common extension of two suffixes, so a comparison in the merge sort takes
logarithmic time; the bytes themselves then confirm it. Neighbours in this order
are joined from the longest common extension down, each time looking up the
closest text to the left of the anchor, which finds all repeated strings without
comparing all pairs.

Crowded anchors. A passage that many documents share can have very many
surroundings. There, neighbouring strings are decided together, by 128-bit digests
that spread an anchor over all tasks: if the text that covers them all occurs twice,
all of them are repeated, and if the text that they have in common occurs once, none
is. Only where neither holds are they split into fewer strings, down to single ones.
So a piece needs a few dozen rows instead of one for each of its strings, and the
repeats found are the same.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect, insort
from collections.abc import Iterator
from functools import cmp_to_key, reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import checkpoint_root

LENGTH = 400
ANCHOR_BYTES = 32

# Pieces with one anchor that a single task may sort.
CROWD = 1_000

# Neighbouring strings at a crowded anchor that are decided together, step by step.
WIDTHS = (64, 8, 1)

# Digests with more rows are looked up where the rows are, as one task would get them all.
COMMON = 100_000

# Text positions handled at once; a position fits the low bits of a hash.
PLACE_BITS = 20
CHUNK = 1 << PLACE_BITS

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSE_POWERS = _powers(BASE, CHUNK), _powers(INVERSE, CHUNK)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of a byte array, the empty one first."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * POWERS[: len(text)], dtype=np.uint64)))


def pieces_of(text: bytes, length: int = LENGTH) -> np.ndarray:
    """Rows of (first start, anchor place, last start, anchor hash, content hash) that cover all strings of ``length``."""
    found = []
    for base in range(0, len(text) - length + 1, CHUNK - length + 1):
        part = np.frombuffer(text, np.uint8)[base : base + CHUNK]
        hashes = prefix_hashes(part)
        grams = _mixed((hashes[ANCHOR_BYTES:] - hashes[:-ANCHOR_BYTES]) * INVERSE_POWERS[: len(part) - ANCHOR_BYTES + 1])
        lowest = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
        width, span = length - ANCHOR_BYTES + 1, 1
        while 2 * span <= width:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
        if span < width:
            lowest = np.minimum(lowest[: span - width], lowest[width - span :])
        places = (lowest & np.uint64(CHUNK - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        last = np.append(first[1:], len(places)) - 1
        at = places[first]
        # Whole pieces are removed on equal digests, so these must be strong ones.
        digests = b"".join([blake2b(text[a : b + length], digest_size=8).digest() for a, b in zip((first + base).tolist(), (last + base).tolist())])
        content = np.frombuffer(digests, np.uint64) ^ _mixed(((at - first) << 32 | (last - first)).astype(np.uint64))
        found.append(np.stack([first + base, at + base, last + base, grams[at].view(np.int64), content.view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


class Side:
    """Texts that start at a common anchor, compared through their prefix hashes."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts
        self.hashes = [prefix_hashes(np.frombuffer(t, np.uint8)).tolist() for t in texts]

    def common(self, a: int, b: int) -> int:
        """Length of the longest common prefix of two texts."""
        one, other = self.hashes[a], self.hashes[b]
        low, high = 0, min(len(one), len(other)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if one[middle] == other[middle] else (low, middle - 1)
        while self.texts[a][:low] != self.texts[b][:low]:  # equal hashes of different texts
            low -= 1
        return low

    def sorted(self) -> list[int]:
        def compare(a: int, b: int) -> int:
            n = self.common(a, b)
            one, other = self.texts[a][n : n + 1], self.texts[b][n : n + 1]
            return (one > other) - (one < other)

        return sorted(range(len(self.texts)), key=cmp_to_key(compare))


def repeats_at_anchor(lefts: list[bytes], rights: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each piece, the stretches (bytes before the anchor, bytes after its start) that hold repeated strings.

    ``lefts`` are the reversed texts before the anchor, ``rights`` the texts from
    it on. Joining neighbours by falling common extension, a piece's closest
    partner to the left is next to it in the order of the left texts.
    """
    left, right = Side(lefts), Side(rights)
    rank = {piece: place for place, piece in enumerate(left.sorted())}
    by_rank = sorted(rank, key=rank.get)
    order = right.sorted()
    groups = {piece: [rank[piece]] for piece in order}
    top = {piece: piece for piece in order}

    def group_of(piece: int) -> int:
        while top[piece] != piece:
            top[piece] = top[top[piece]]
            piece = top[piece]
        return piece

    found: list[list[tuple[int, int]]] = [[] for _ in lefts]
    for after, a, b in sorted(((right.common(a, b), a, b) for a, b in zip(order, order[1:])), reverse=True):
        small, large = sorted((group_of(a), group_of(b)), key=lambda g: len(groups[g]))
        members = groups[large]
        for place in groups[small]:
            at = bisect(members, place)
            for near in members[max(0, at - 1) : at + 1]:
                before = left.common(by_rank[place], by_rank[near])
                if before + after >= length:
                    found[by_rank[place]].append((before, after))
                    found[by_rank[near]].append((before, after))
        for place in groups.pop(small):
            insort(members, place)
        top[small] = large
    return found


def _piece_batches(length: int):
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            pieces = [pieces_of((t or "").encode(), length) for t in part["text"]]
            sizes = [len(p) for p in pieces]
            frame = pd.DataFrame(np.concatenate(pieces), columns=["first", "at", "last", "anchor", "content"])
            yield frame.assign(key_a=np.repeat(part["key_a"].to_numpy(), sizes), key_b=np.repeat(part["key_b"].to_numpy(), sizes))

    return batches


def _cut_batches(length: int):
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for a, b, text, pieces in part.itertuples(index=False):
                data = text.encode()
                for p in pieces:
                    rows.append((p["anchor"], p["content"], a, b, p["at"], data[p["first"] : p["at"]][::-1], data[p["at"] : p["last"] + length]))
            yield pd.DataFrame(rows, columns=["anchor", "content", "key_a", "key_b", "at", "before", "after"])

    return batches


def _crowd_batches(length: int):
    """Each piece of the texts with its strings: those with ``low`` to ``high`` bytes before the anchor."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for a, b, text, pieces in part.itertuples(index=False):
                data = text.encode()
                rows += [(a, b, p["at"], p["at"] - p["last"], p["at"] - p["first"], data[p["first"] : p["last"] + length]) for p in pieces]
            yield pd.DataFrame(rows, columns=["key_a", "key_b", "at", "low", "high", "piece"])

    return batches


def _digest_batches(length: int, width: int, parent: int):
    """Two digests for every ``width`` neighbouring strings of a piece: of what they have in common and of all they cover.

    A piece that doesn't have all of these strings has no text that covers them.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for a, b, at, low, high, piece, undecided in part.itertuples(index=False):
                for group in (g for above in undecided for g in range(above * parent // width, (above + 1) * parent // width)):
                    least, most = group * width, min((group + 1) * width - 1, length - ANCHOR_BYTES)
                    if most < low or least > high or least > most:
                        continue
                    texts = [(False, piece[high - least : high - most + length])]
                    if low <= least and most <= high:
                        texts.append((True, piece[high - most : high - least + length]))
                    for whole, text in texts:
                        digest = blake2b(text, digest_size=16, salt=group.to_bytes(8, "big") + bytes([whole])).digest()
                        rows.append((a, b, at, group, whole, *np.frombuffer(digest, np.int64).tolist()))
            yield pd.DataFrame(rows, columns=["key_a", "key_b", "at", "group", "whole", "digest_a", "digest_b"])

    return batches


def _crowded_repeats(pieces: DataFrame, length: int, folder: str) -> DataFrame:
    """(key_a, key_b, start, stop) of all repeated strings among the pieces, neighbours together."""
    spark, piece = pieces.sparkSession, ["key_a", "key_b", "at"]
    parent = 1 << length.bit_length()  # all strings of an anchor
    undecided, found = pieces.withColumn("undecided", F.array(F.lit(0))), []
    for width in WIDTHS:
        path = f"{folder}/{width}"
        undecided.mapInPandas(
            _digest_batches(length, width, parent), "key_a long, key_b long, at int, group int, whole boolean, digest_a long, digest_b long"
        ).write.parquet(f"{path}-digests")
        digests = spark.read.parquet(f"{path}-digests")
        one = F.min(F.when(F.col("whole"), F.struct(*piece, "group"))).alias("one")
        digest = ["digest_a", "digest_b"]
        digests.groupBy(*digest).agg(F.count(F.lit(1)).alias("n"), one).where("n > 1").write.parquet(f"{path}-repeated")
        repeated = spark.read.parquet(f"{path}-repeated")
        common = F.broadcast(repeated.where(F.col("n") > COMMON).select(*digest))
        others = digests.join(common, digest, "left_anti").join(repeated.where(F.col("n") <= COMMON), digest, "left_semi")
        met = digests.join(common, digest, "left_semi").unionByName(others)
        met.groupBy(*piece, "group").agg(F.bool_or("whole").alias("decided")).write.parquet(f"{path}-met")
        met = spark.read.parquet(f"{path}-met")
        most = F.least((F.col("group") + 1) * width - 1, F.lit(length - ANCHOR_BYTES))
        found.append(met.where("decided").select("key_a", "key_b", (F.col("at") - most).alias("start"), (F.col("at") - F.col("group") * width + length).alias("stop")))
        # Undecided strings may equal decided ones, so one piece for each text found stays.
        left = met.where("not decided").select(*piece, "group").unionByName(repeated.where("one is not null").select("one.*"))
        left = left.groupBy(*piece).agg(F.collect_set("group").alias("undecided"))
        undecided, parent = pieces.join(left, piece), width
    return reduce(DataFrame.unionByName, found)


def _compared(length: int):
    """Compares the pieces of each anchor; rows come sorted by anchor."""

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, pieces = None, {}
        for part in parts:
            found = []
            for row in part.itertuples(index=False):
                if row.anchor != anchor:
                    found += _repeated(list(pieces.values()), length)
                    anchor, pieces = row.anchor, {}
                pieces[row.content] = row
            yield pd.DataFrame(found, columns=["key_a", "key_b", "start", "stop"])
        yield pd.DataFrame(_repeated(list(pieces.values()), length), columns=["key_a", "key_b", "start", "stop"])

    return compare


def _repeated(pieces: list, length: int) -> list[tuple[int, int, int, int]]:
    found = repeats_at_anchor([p.before for p in pieces], [p.after for p in pieces], length)
    return [(p.key_a, p.key_b, p.at - x, p.at + y) for p, spans in zip(pieces, found) for x, y in spans]


def _removed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = []
        for doc, text, spans in part.itertuples(index=False):
            data, kept, end, runs, at = (text or "").encode(), hashlib.sha256(), 0, 0, 0
            merged: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            for start, stop in merged:
                kept.update(data[at:start])
                at = stop
            kept.update(data[at:])
            rows.append((doc, len(data), sum(b - a for a, b in merged), len(merged), kept.hexdigest(), merged))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) for every row.

    ``spans`` are the removed runs as [start, stop] byte places. A null text is
    empty. Rows repeated with id and text count as copies of each other; an
    empty table gives an empty result. Anchors with more than ``crowd`` pieces are
    spread over all tasks.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    row_id = F.col(id_column).cast("string")
    # 128 bits tell rows apart even where ids repeat.
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(row_id, text).alias("key_a"), F.xxhash64(text, row_id, F.lit(1)).alias("key_b"))
    folder = f"{checkpoint_root(spark)}/pieces-{uuid.uuid4()}"
    piece_type = "first int, at int, last int, anchor long, content long, key_a long, key_b long"
    rows.select("key_a", "key_b", "text").where(F.octet_length("text") >= length).mapInPandas(_piece_batches(length), piece_type).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    place = F.struct("key_a", "key_b", "first", "at", "last")
    counted = pieces.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    met = pieces.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high"), F.count(F.lit(1)).alias("total")).where("total > 1")
    shared = counted.join(met, "anchor").select("anchor", "content", "n", "place", (F.col("low") != F.col("high")).alias("differing"), (F.col("total") > crowd).alias("crowded")).checkpoint()

    copies = shared.where("n > 1").select("anchor", "content")
    whole = pieces.join(copies, ["anchor", "content"]).select("key_a", "key_b", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    def cut(pieces: DataFrame) -> DataFrame:
        wanted = pieces.select("place.key_a", "place.key_b", F.struct("anchor", "content", "place.first", "place.at", "place.last").alias("piece"))
        lists = wanted.groupBy("key_a", "key_b").agg(F.collect_list("piece").alias("pieces"))
        return rows.join(lists, ["key_a", "key_b"]).select("key_a", "key_b", "text", "pieces")

    texts = cut(shared.where("differing and not crowded")).mapInPandas(_cut_batches(length), "anchor long, content long, key_a long, key_b long, at int, before binary, after binary")
    partly = texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compared(length), "key_a long, key_b long, start int, stop int")
    found = whole.unionByName(partly)
    crowded = shared.where("differing and crowded")
    if not crowded.isEmpty():
        cut(crowded).mapInPandas(_crowd_batches(length), "key_a long, key_b long, at int, low int, high int, piece binary").write.parquet(f"{folder}-crowded/pieces")
        found = found.unionByName(_crowded_repeats(spark.read.parquet(f"{folder}-crowded/pieces"), length, f"{folder}-crowded"))
    spans = found.groupBy("key_a", "key_b").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(spans, ["key_a", "key_b"], "left")
        .select("doc_id", "text", "spans")
        .mapInPandas(_removed, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<int>>")
    )
