"""Shard sizes, slots and checksums."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from decanter.llm.sharding import balanced_shards


@pytest.mark.parametrize("hot", [0.05, 0.4])
def test_shards(spark, hot):
    texts = [None, ""] * 50 + ["words é " * (i % 37 + 1) + str(i) for i in range(3000)] + ["one hot text " * 20] * int(3000 * hot)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string")).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        places[texts[r.doc_id] or ""].add(r.shard)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert {t[:7] for t, found in places.items() if len(found) > 1} == ({"one hot"} if hot > 0.2 else set())


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert balanced_shards(spark.createDataFrame([], schema)).count() == 0
    got = balanced_shards(spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, None)], schema)).collect()
    assert len(got) == 4 and len({(r.shard, r.slot) for r in got}) == 4
