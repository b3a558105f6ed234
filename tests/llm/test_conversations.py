"""Conversation repairs against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from decanter.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def searched(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cheapest edits of (role letter, fault) turns, found by trying them all in order of cost."""
    nexts = {"": "u", "s": "u", "u": "a", "a": "u"}
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        heapq.heappush(waiting, (cost + 3, edits + "I", at, nexts[last]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, last))
            if fault in (None, "truncated"):
                more = 3 if fault else 0
                if role == nexts[last] or (role == "s" and not last):
                    heapq.heappush(waiting, (cost + more, edits + "K", at + 1, role))
                heapq.heappush(waiting, (cost + more + 3, edits + "R", at + 1, nexts[last]))


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_block_tables_find_the_cheapest_repair(length):
    tables, rng = C.BlockTables(length), random.Random(length)
    for _ in range(1500):
        turns = [(rng.choice("suuaa?"), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 11))]
        symbols = bytes(C.MUST_GO if fault == "blank" else C.SYMBOL_OF[role, fault == "truncated"] for role, fault in turns)
        assert tables.repair(symbols) == searched(turns)


def plain(rows: list[tuple]) -> tuple:
    """The summary of one conversation, written down step by step."""
    rows = [(turn, role or " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, edits = searched([(role[0] if role[0] in "sua" else "?", fault) for (_, role, _), fault in zip(rows, faults)])
    left, lines, last = iter(rows), [], ""
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{text}")
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_summaries_equal_plain_repairs(spark):
    rng, made = random.Random(7), {}
    for conversation in [None, *range(80)]:
        made[conversation] = [
            (rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(["Yes.", "No!", "Why", "é?", " \t", "", None, "So it\n", "Is."]))
            for _ in range(rng.randint(1, 9))
        ]
    made[90] = [(turn, "user", f"{turn}.") for turn in range(3_000)]
    rows = [(conversation, *turn, "clash") for conversation, turns in made.items() for turn in turns]
    got = C.summarise_repairs(C.repair(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == {conversation: plain(turns) for conversation, turns in made.items()}


def test_long_texts_and_empty_tables(spark, monkeypatch):
    assert C.repair(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "word " * 400_000 + "."
    rows = [(1, 0, "user", text, None), (1, 1, "user", text + "?", None)]
    got = C.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.edit, r.role, r.text == "") for r in got] == [("K", "user", False), ("R", "assistant", False)]
