"""Repetition rules against a brute-force search of repeated windows."""

from __future__ import annotations

import random
import re

import numpy as np

from decanter.llm import repetition


def brute_repeats(words: list[str]) -> list[int]:
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    return longest


def brute_window_words(words: list[str], size: int) -> int:
    windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
    return len(inside)


def made_texts() -> list[str | None]:
    rng = random.Random(6)
    texts: list[str | None] = [None, "", " \n ", "one", "a " * 60, "same line here\n" * 3 + "x\x1cy\xa0z #*\n\n"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 70))]
        at = rng.randrange(len(words))
        texts.append(" ".join(words + words[at : at + 20]) + rng.choice(["", "\n<b>|"]))
    return texts


def test_longest_repeats():
    split = [(t or "").split() for t in made_texts()]
    docs = np.repeat(np.arange(len(split)), [len(w) for w in split])
    numbers = {w: i for i, w in enumerate(sorted({w for s in split for w in s}))}
    words = np.array([numbers[w] for s in split for w in s])
    assert repetition.longest_repeats(docs, words).tolist() == [n for s in split for n in brute_repeats(s)]


def test_table(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, None, 1)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in repetition.judge(docs).collect()}
    assert repetition.judge(docs).count() == len(texts) + 1 and repetition.judge(docs.limit(0)).count() == 0
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = brute_window_words(words, 8)
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        longest = max(brute_repeats(words), default=0)
        spread = brute_window_words(words, 5)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), repeated, failed)
        assert tuple(got[i])[1:7] == expected
        assert (got[i].covered_words, got[i].longest_repeat) == (spread, longest)
        assert got[i].kept == (not failed and spread <= 0.3 * len(words) and longest <= 100)
