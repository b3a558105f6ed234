"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from decanter.llm import simhash

SCHEMA = "doc_id long, text string, component_id string, print string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    near = [(a, b) for a, b in combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("text", ["", None, " \n\t", "one", "One TWO", "É é a b c d", "a b c a b c a b c", "x " * 700_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_segments_within_two_bits_share_a_codeword():
    errors = simhash._nearby_errors()
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 3000)
    flips = np.bitwise_or(*(1 << rng.integers(0, 23, (2, 3000))))
    for a, b in zip(simhash.nearby_codewords(words, errors), simhash.nearby_codewords(words ^ flips, errors)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(60, 120))] for _ in range(12)]
    texts = [None, "", "a", "a", "A"]
    for words in base:
        for _ in range(9):
            copy = list(words)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rows = [(100 + i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    groups = brute_groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(set(groups.values())) < len(set(prints.values()))


@pytest.mark.parametrize("max_bucket", [1, 8, 1000])
def test_dense_groups_are_linked_whole(spark, max_bucket):
    rng = random.Random(4)
    prints = {0, (1 << 63) - 1}
    for centre in (0x0123456789ABCDE, 0x7000000000000F0F):
        word = centre
        for _ in range(60):
            word ^= 1 << rng.randrange(63)
            prints.add(word)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = simhash.near_links(frame, max_bucket).collect()
    assert all((r.first ^ r.second).bit_count() <= 2 for r in links)
    group = {p: p for p in prints}
    for _ in range(len(prints)):
        for r in links:
            group[r.first] = group[r.second] = min(group[r.first], group[r.second])
    assert group == brute_groups({p: p for p in prints})


def test_empty_table_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, "same text here", None, None)] * 2 + [(None, "same text here", None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 7), (7, 7), (7, 7)]
