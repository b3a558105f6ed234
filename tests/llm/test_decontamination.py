"""Benchmark items in documents, against BM25 scores of every pair."""

from __future__ import annotations

import math
import random

import numpy as np

from decanter.llm import decontamination as d


def made_items(rng):
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60
    return [(i, [rng.choice(words) for _ in range(rng.randint(8, 40))]) for i in range(50)]


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(8)
    items = made_items(rng)
    frequency = {w: sum(w in words for _, words in items) for _, ws in items for w in ws}
    mean = sum(len(w) for _, w in items) / len(items)
    index = d.ItemIndex(items, frequency, len(items), mean)

    def weight(word, words):
        n = words.count(word)
        rare = math.log(1 + (len(items) - frequency[word] + 0.5) / (frequency[word] + 0.5))
        return rare * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))

    for _ in range(200):
        passage = {w for _, words in rng.sample(items, 4) for w in words if rng.random() < 0.7}
        scores = {i: sum(weight(w, ws) for w in set(ws) & passage) / sum(weight(w, ws) for w in set(ws)) for i, ws in items}
        words = np.array(sorted(index.numbers[w] for w in passage))
        got = {item: score for _, item, score in index.search(np.zeros(len(words), int), words)}
        assert {i: round(s, 9) for i, s in got.items()} == {i: round(s, 9) for i, s in scores.items() if s >= 0.6}


def test_table(spark):
    rng = random.Random(9)
    items = made_items(rng)
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in items] + [(90, None, "x"), (91, "zz yy", "x")], "item_id int, text string, doc_id string")

    def filler(n):
        return " ".join(rng.choice(items)[1][0] + rng.choice(["", "x"]) for _ in range(n))

    rows, expected = [(0, None), (1, ""), (2, "ZZ yy!"), (3, filler(5000))], {(2, 91)}
    for i, words in items:
        changed = list(words)
        if len(words) > 24:
            changed[8] = "changed"
        rows.append((10 + i, f"{filler(rng.randint(0, 300))} {', '.join(changed).upper()}!! {filler(rng.randint(0, 300))}"))
        expected.add((10 + i, i))
        rows.append((100 + i, f"{filler(50)} {' '.join(words[: len(words) // 2])} {filler(50)}"))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    got = d.benchmark_matches(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert d.benchmark_matches(docs, benchmark.limit(0)).count() == d.benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_short_and_unspaced_items(spark):
    # Made up for the test: "What is the highest mountain in the world?" in Chinese, and a Thai greeting.
    items = {1: "世界上最高的山是什么?", 2: "สวัสดีชาวโลก", 3: "capital of France", 4: "…"}
    texts = {10: "问题:世界上最高的山是什么?答案在下面。", 11: "世界上有很多山。", 12: "เขาพูดว่า สวัสดีชาวโลก", 13: "The CAPITAL of France is old.", 14: "France of capital"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in d.benchmark_matches(docs, benchmark).collect()} == {(10, 1), (12, 2), (13, 3)}
    assert {r.item_id for r in d.benchmark_matches(docs, benchmark, least_words=5).collect()} == {1, 2}
