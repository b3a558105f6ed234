"""Fingerprints that add up, against fingerprints of the whole changed text."""

from __future__ import annotations

import random

from decanter.llm import multiset_hash as M


def lines(rng: random.Random, n: int) -> list[str]:
    return [" ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(0, 12))) + ". And more." for _ in range(n)]


def test_changes_add_up_to_the_new_text():
    rng = random.Random(2)
    for n in (0, 1, 7, 90):
        old, new = lines(rng, n), lines(rng, 5)
        start = M.fingerprint_of("\n".join(["head", *old]))
        assert M.updated(start, removed=old, added=new) == M.fingerprint_of("\n".join(["head", *new]))
        assert M.updated(M.updated(start, added=new), removed=new) == start


def test_order_is_ignored_and_repeats_count():
    assert M.fingerprint_of("a\nb\nb") == M.fingerprint_of("b\na\nb") != M.fingerprint_of("a\na\nb")
    assert len({M.fingerprint_of(text) for text in ("", "\n", "a", "a\n", " a", "ab", "a\nb")}) == 7


def test_likeness_estimates_shared_sentences():
    rng = random.Random(4)
    for n, error in ((8, 0.15), (60, 0.2), (2_000, 0.35)):
        text = lines(rng, n)
        for share in (0, 0.25, 0.5, 1):
            common = text[: int(n * share)]
            other = common + lines(rng, n - len(common))
            # Every line ends in the same sentence, which both texts share.
            ours, theirs = (M.fingerprint_of("\n".join(t).replace(". And more", "")) for t in (text, other))
            assert abs(M.likeness_of(ours, theirs) - share) <= error


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "x" * 3_000_000), (2, "a. b.\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = M.fingerprint(docs, {"text": "print"}).select("text", "print", M.likeness("print", "print").alias("same")).collect()
    assert [r["print"] for r in got] == [M.fingerprint_of(text) for _, text in rows]
    assert {r.same for r in got} == {1.0}
    assert M.fingerprint(docs.limit(0), {"text": "print"}).count() == 0
    assert M.likeness_of(None, M.fingerprint_of("")) is None
