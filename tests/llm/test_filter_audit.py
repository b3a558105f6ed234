"""The filter audit against applying every order of the filters one after another."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from decanter.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, filter string, row long"
LABELS = "doc_id long, quality int, toxic int"


def failed(rows: list[tuple]) -> list[set[str]]:
    first: dict[str, int] = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    found = []
    for doc, text, *_ in rows:
        text = text or ""
        words = text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [word for word in words if word]
        capitals = sum("A" <= c <= "Z" for c in text)
        verdicts = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 2 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": doc is not None and first[text] < doc,
        }
        found.append({name for name, verdict in verdicts.items() if verdict})
    return found


def applied(rows: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    good, toxic = {d for d, q, _ in labels if d and q == 1}, {d for d, _, t in labels if d and t == 1}
    fails, result, shapley = failed(rows), {}, Counter()
    for part in {source or "" for _, _, source, *_ in rows}:
        mine = [(doc, fail) for (doc, _, source, *_), fail in zip(rows, fails) if (source or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [doc for doc, fail in left if name in fail]
                left = [(doc, fail) for doc, fail in left if name not in fail]
                shapley[part, name] += len(gone)
                all_failing = sum(name in fail for _, fail in mine)
                only = sum(fail == {name} for _, fail in mine)
                lost = (sum(doc in good for doc in gone), sum(doc in toxic for doc in gone))
                result[part, "".join(order), step] = (len(left), len(gone), all_failing - len(gone), only, *lost)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in result.items()}


def test_equals_filters_applied_in_every_order(spark):
    rng = random.Random(9)
    pool = [None, "", "x # y", "LOUD WORDS", "\t".join(f"w{i}" for i in range(250)), "one two " * 150, "wörd\v" * 300, " ".join(f"Ab{i}*" for i in range(220)), "z" * 2_000_000]
    rows = [(rng.choice([None, *range(60)]), rng.choice(pool), rng.choice([None, "", "s1", "s1", "s2"]), "clash", 1) for _ in range(90)]
    rows += [(100 + i, f"kept {i} " + " ".join(f"w{j}" for j in range(220)), "clean", None, None) for i in range(3)]
    labels = [(i, rng.choice([None, 0, 1]), rng.choice([None, 0, 1])) for i in range(2, 60, 2)] + [(4, 1, 1), (None, 1, 1)]
    got = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == applied(rows, labels)
    assert len(got) == 4 * 600


def test_empty_table_and_other_filters(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    docs = spark.createDataFrame([(1, "a", "s"), (2, "a", "s"), (3, "bb", "s")], "doc_id long, text string, source string")
    got = audit_filters(docs, labels, {"L": F.length("text") > 1}, repeats="R").orderBy("filter_order", "step").collect()
    assert [(r.filter_order, r.kept, r.removed, r.shapley) for r in got] == [("LR", 2, 1, 2), ("LR", 1, 1, 2), ("RL", 2, 1, 2), ("RL", 1, 1, 2)]
