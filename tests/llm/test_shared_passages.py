"""Removed bytes against a brute-force search of all repeated strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from decanter.llm import shared_passages as module
from decanter.llm.shared_passages import shared_passages


def brute(texts: list[bytes], length: int) -> list[tuple]:
    strings = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if strings[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return rows


def made_texts(rng: random.Random) -> list[str | None]:
    def prose(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [prose(n) for n in (45, 60, 90, 200)]
    texts = [None, "", "short", "a" * 300, prose(300) + "a" * 70]
    for _ in range(60):
        parts = [prose(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 10)
            parts += [passage[cut : len(passage) - rng.randint(0, 10)], prose(rng.randint(0, 40))]
        texts.append("".join(parts))
    return texts + texts[-3:]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    texts = made_texts(random.Random(seed))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = shared_passages(docs, length=50).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == brute([(t or "").encode() for t in texts], 50)
    assert all(sum(b - a for a, b in r.spans) == r.n_removed for r in got)


def test_crowded_anchors_are_spread_and_lose_nothing(spark):
    texts = made_texts(random.Random(3))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = shared_passages(docs, length=50, crowd=1).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == brute([(t or "").encode() for t in texts], 50)


def test_common_digests_are_looked_up_in_place_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "COMMON", 3)
    texts = made_texts(random.Random(4))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = shared_passages(docs, length=50, crowd=1).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == brute([(t or "").encode() for t in texts], 50)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert shared_passages(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "x" * 401), (1, "word " * 100), (1, "word " * 100), (1, None)]
    got = sorted(tuple(r)[1:4] for r in shared_passages(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0, 0), (401, 401, 1), (500, 500, 1), (500, 500, 1)]
