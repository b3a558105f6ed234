"""Pseudonyms keep their formats, stay linked and never meet."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from decanter.llm.pseudonyms import DAY_SIDE, pseudonym, pseudonymise

# Made up for the test.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "4111111111111111": r"\d{16}",
    "+1 (743) 555-3824": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "+1 (017) 155-7713": r"\+1 \([01]{2}[2-9]\) [01][2-9]{2}-[2-9]{2}[01][2-9]",
    "743-555-3824": r"[2-9]\d\d-[2-9]\d\d-\d{4}",
    "jo.Doe19@mail5.example.com": r"[a-z]{2}\.[A-Z][a-z]{2}\d\d@mail5\.example\.com",
    "217.94.102.185": r"(\d{1,3}\.){3}\d{1,3}",
    "1987-02-28": r"(19|20)\d\d-\d\d-\d\d",
    "11acdfb36bb72224148e6160f674b4be45601bff": r"\d\d[a-f]{4}[a-f0-9]{34}",
    "11ACDFB36BB72224148E6160F674B4BE45601BFF": r"\d\d[A-F]{4}[A-F0-9]{34}",
}
UNTOUCHED = ["4111111111111112", "2001-02-30", "1.2.3", "300.1.1.1", "Version 2.0.", "at 12:30, 1999", "a@b", "", "é 漢 $1 \\1"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_texts(spark):
    texts = [None, *UNTOUCHED, *[f"{v}&& see {v}, {v}." for v in VALUES], " and ".join(VALUES)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, left string")
    got = [r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert got[: len(UNTOUCHED) + 1] == [None, *UNTOUCHED]
    new = {}
    for (value, pattern), text in zip(VALUES.items(), got[len(UNTOUCHED) + 1 :]):
        new[value] = text.split("&& ")[0]
        assert re.fullmatch(pattern, new[value]) and new[value] != value
        assert text == f"{new[value]}&& see {new[value]}, {new[value]}."
    assert got[-1] == " and ".join(new.values())
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"] and luhn(new["4111111111111111"])
    assert re.sub(r"\D", "", new["+1 (743) 555-3824"])[1:] == re.sub(r"\D", "", new["743-555-3824"])
    assert new["11ACDFB36BB72224148E6160F674B4BE45601BFF"].lower() == new["11acdfb36bb72224148e6160f674b4be45601bff"]
    assert dt.date.fromisoformat(new["1987-02-28"])
    other = pseudonymise(docs, "other key").orderBy(F.desc("doc_id")).first().text
    assert other != got[-1]
    assert pseudonymise(docs.limit(0), "key").columns == docs.columns


def test_neighbours_do_not_join_a_card(spark):
    # Made up for the test; values in brackets are to be replaced, each as if it stood alone.
    texts = [
        "[4111 1111 1111 1111] 123",
        "[4111 1111 1111 1111] 12/27",
        "[4111-1111-1111-1111] 1227 5",
        "2023 [4111 1111 1111 1111]",
        "123456 [4111 1111 1111 1111] 12",
        "12 [4111111111111111] 123",
        "[4111 1111 1111 1111] [5500 0000 0000 0004] 9",
        "[4111 1111 1111 1111] [2024-01-31]",
        "[4111 1111 1111 1111] [743-555-3824]",
        "123456 [2024-01-31]",
        "77 [3782 822463 10005] 1234",
        "[6304 0000 0000 0001 008]",
        "[411111 1111111111]",
        "[4222222222222]",
    ]
    values = sorted({v for t in texts for v in re.findall(r"\[(.*?)\]", t)})
    new = {r.v: r.p for r in spark.createDataFrame([(v,) for v in values], "v string").select("v", pseudonym(F.col("v"), "key").alias("p")).collect()}
    assert all(v[-6:] != p[-6:] for v, p in new.items())
    docs = spark.createDataFrame([(i, re.sub(r"[\[\]]", "", t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert got == [re.sub(r"\[(.*?)\]", lambda m: new[m[1]], t) for t in texts]


def test_every_date_has_its_own_pseudonym(spark):
    days = spark.range(DAY_SIDE**2).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("day"))
    new = days.select(pseudonym(F.col("day"), "key").alias("day"))
    assert new.distinct().count() == DAY_SIDE**2 and new.join(days, "day", "left_anti").count() == 0


def test_phone_numbers_stay_apart(spark):
    numbers = spark.range(20_000).select(F.format_string("555-234-%04d", F.col("id") % 10_000).alias("n"), pseudonym(F.format_string("555-234-%04d", F.col("id") % 10_000), "key").alias("p"))
    assert numbers.select("p").distinct().count() == numbers.distinct().count() == 10_000


def test_the_key_is_not_in_the_plan(spark, capsys):
    changed = pseudonymise(spark.createDataFrame([(1, "4111 1111 1111 1111")], "doc_id long, text string"), "a made-up key")
    changed.collect()
    changed.explain("extended")
    assert "made-up" not in capsys.readouterr().out
    assert "made-up" not in changed._jdf.queryExecution().toString()


def test_long_rows_of_numbers(spark):
    """Cards are found from left to right in any number of groups of four digits."""
    rng = random.Random(6)
    rows = []
    for n, last in ((9, ""), (40, " 123"), (60_000, "-7")):
        groups = [f"{rng.randint(0, 9999):04d}" for _ in range(n)]
        rows.append("".join(g + rng.choice(" -") for g in groups)[:-1] + last)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for old, new in zip(rows, (r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect())):
        assert re.sub(r"\d", "0", old) == re.sub(r"\d", "0", new)
        groups, at = re.split("[ -]", old), 0
        before, after = re.split("[ -]", old), re.split("[ -]", new)
        while at < len(groups):
            size = next((n for n in (4, 5) if at + n <= len(groups) and luhn("".join(groups[at : at + n])) and (len(groups[at + n - 1]) == 4 if n == 4 else at + n == len(groups) and len(groups[-1]) < 4)), 0)
            assert size == 0 or before[at : at + size] != after[at : at + size] and luhn("".join(after[at : at + size]))
            assert size or before[at] == after[at]
            at += size or 1
