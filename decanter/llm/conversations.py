"""Repair of conversations whose turns are damaged, at the lowest cost.

A well-formed conversation is empty, or has one optional system turn and then user
and assistant turns by turns, ending with the assistant. :func:`repair` reaches
this form with the cheapest edits:

==== ========================================= ====
K    keep a turn                               0
R    give a turn the role user or assistant    3
D    delete a turn                             4
I    insert an empty user or assistant turn    3
==== ========================================= ====

Blank turns and exact repeats of an earlier turn must be deleted. A turn that
breaks off before its sentence ends costs 3 more unless it is deleted.

Block tables (the method of the Four Russians). The cheapest way on from each of
the four places in a conversation is a vector of four costs. Less its smallest
cost, only few such vectors exist, so what a block of :data:`BLOCK` turns does to
each of them is computed once and looked up from then on. Blocks are looked up
from the last to the first. Each is then expanded backward to the costs before
every turn, which tell at each step all edits that a cheapest repair can take;
the first in the alphabet is taken, so that ties always end alike.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

# Turns looked up at once.
BLOCK = 3

# Text of one conversation kept in memory; more waits in a temporary file of the task.
TEXT_IN_MEMORY = 32 << 20

# Rows handed on at once.
ROWS_AT_ONCE = 5_000

# Places in a conversation: at its start, after the system turn, after a user turn
# and after an assistant turn. The next turn must have this role.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
PLACE_AFTER = {"user": USER, "assistant": ASSISTANT}

# A turn as the tables see it: none (fills up a block), one that must go, or the
# first letter of its role and whether it breaks off.
NO_TURN, MUST_GO = 0, 1
SYMBOLS = [None, None, *product("sua?", (False, True))]
SYMBOL_OF = {turn: symbol for symbol, turn in enumerate(SYMBOLS) if turn}

LEGAL_STEPS = {"su", "ua", "au"}
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]")
SPACE = " \t\n\v\f\r"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs when turns may also be inserted at this point."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[PLACE_AFTER[EXPECTED[place]]]) for place, cost in enumerate(costs)]
    return tuple(costs)


# Costs after the last turn: a conversation may end at its start or after the assistant.
AT_END = _with_inserts([0, 99, 99, 0])


def _edits(symbol: int, place: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next place) of everything that can be done with a turn, in alphabetical order."""
    edits = [("D", DELETE, place)]
    if symbol != MUST_GO:
        initial, broken_off = SYMBOLS[symbol]
        more, role = broken_off * BROKEN_OFF, EXPECTED[place]
        if initial == role[0]:
            edits.append(("K", more, PLACE_AFTER[role]))
        elif initial == "s" and place == START:
            edits.append(("K", more, SYSTEM))
        edits.append(("R", REROLE + more, PLACE_AFTER[role]))
    return edits


def costs_before(symbol: int, after: Costs) -> Costs:
    """Cheapest ways on before a turn, from those after it."""
    if symbol == NO_TURN:
        return after
    return _with_inserts([min(cost + after[then] for _, cost, then in _edits(symbol, place)) for place in range(4)])


class BlockTables:
    """For each reduced cost vector and block of symbols: the vector before the block, and what was taken off it."""

    def __init__(self, length: int = BLOCK) -> None:
        self.length, self.vectors = length, [AT_END]
        steps: list[list[tuple[int, int]]] = []
        for vector in self.vectors:  # grows while new vectors turn up
            steps.append([])
            for symbol in range(len(SYMBOLS)):
                before = costs_before(symbol, vector)
                least = min(before)
                reduced = tuple(cost - least for cost in before)
                if reduced not in self.vectors:
                    self.vectors.append(reduced)
                steps[-1].append((self.vectors.index(reduced), least))
        one, taken = np.moveaxis(np.array(steps), 2, 0)
        self.before, self.taken = one, taken
        for _ in range(length - 1):  # put one more turn in front of every block
            self.taken = (taken[self.before] + self.taken[:, :, None]).transpose(0, 2, 1).reshape(len(steps), -1)
            self.before = one[self.before].transpose(0, 2, 1).reshape(len(steps), -1)

    def blocks(self, symbols: bytes) -> list[int]:
        """Numbers of a conversation's blocks, filled up in front."""
        symbols = bytes(-len(symbols) % self.length) + symbols
        numbers = np.frombuffer(symbols, np.uint8).reshape(-1, self.length) @ (len(SYMBOLS) ** np.arange(self.length)[::-1])
        return numbers.tolist()

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """(cost, edits) of the cheapest repair of a conversation."""
        blocks, vector, cost, ends = self.blocks(symbols), 0, 0, []
        for block in reversed(blocks):
            ends.append(vector)
            cost += int(self.taken[vector, block])
            vector = int(self.before[vector, block])
        cost += self.vectors[vector][START]
        edits, place = [], START
        for block, vector in zip(blocks, reversed(ends)):
            some, place = self.trace(block, vector, place)
            edits.append(some)
        return cost, "".join(edits) + {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[place]

    @lru_cache(maxsize=1 << 16)
    def trace(self, block: int, vector: int, place: int) -> tuple[str, int]:
        """Edits of a block entered at ``place`` and the place after it, given the costs after the block."""
        symbols = []
        for _ in range(self.length):
            block, symbol = divmod(block, len(SYMBOLS))
            symbols.append(symbol)
        costs = [self.vectors[vector]]
        for symbol in symbols:
            costs.append(costs_before(symbol, costs[-1]))
        edits = ""
        for at in range(self.length, 0, -1):
            symbol, before, after = symbols[at - 1], costs[at], costs[at - 1]
            while symbol != NO_TURN:
                options = [(edit, then, cost + after[then]) for edit, cost, then in _edits(symbol, place)]
                inserted = PLACE_AFTER[EXPECTED[place]]
                options.append(("I", inserted, INSERT + before[inserted]))
                edit, place = min((edit, then) for edit, then, cost in options if cost == before[place])
                edits += edit
                if edit != "I":
                    break
        return edits, place


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; adds the turn to those seen."""
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    if not NOT_SPACE.search(text):
        return "blank"
    if repeated:
        return "duplicate"
    return None if text.rstrip(SPACE)[-1] in ".!?" else "truncated"


class _Conversation:
    """The turns of one conversation as they arrive: a byte each for the tables, and the texts for writing."""

    def __init__(self, conversation) -> None:
        self.id, self.symbols, self.seen = conversation, bytearray(), set()
        self.turns = tempfile.SpooledTemporaryFile(max_size=TEXT_IN_MEMORY)

    def add(self, turn, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        fault = fault_of(role, text, self.seen)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
        self.symbols.append(MUST_GO if fault in ("blank", "duplicate") else SYMBOL_OF[initial, fault == "truncated"])
        pickle.dump((turn, role, text, fault), self.turns)

    def rows(self) -> Iterator[tuple]:
        self.turns.seek(0)
        cost, edits = block_tables().repair(bytes(self.symbols))
        place, before = START, None
        for number, edit in enumerate(edits):
            turn, old_role, text, fault = (None, None, "", None) if edit == "I" else pickle.load(self.turns)
            legal = None
            if edit != "I":
                legal, before = before is None or before[:1] + old_role[:1] in LEGAL_STEPS, old_role
            role = old_role if edit in "KD" else EXPECTED[place]
            if edit != "D":
                place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield self.id, number, edit, turn, old_role, role, text, fault, legal, cost if number == 0 else 0
        self.turns.close()


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        current = None
        for conversation, turn, role, text in _values(batches):
            if current is None or current.id != conversation:
                if current:
                    yield from current.rows()
                current = _Conversation(conversation)
            current.add(turn, role, text)
        if current:
            yield from current.rows()

    types = [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string())]
    types += [("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("legal", pa.bool_()), ("cost", pa.int64())]
    return _batched(rows(), pa.schema(types))


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. One row comes back for each turn and each inserted one: its place in
    the conversation, the edit (K, R, D or I), the role before and after it, the
    text, the turn's fault (blank, duplicate or truncated) and whether its old role
    may follow that of the turn before. The conversation's whole cost stands in its
    first row. Rows without edit D are the repaired conversation.

    Turns are taken in order of their number, those without one first, and equal
    numbers by role and text. A missing role or text counts as one space, so such a
    text is blank. Any role that doesn't begin with s, u or a must change. Rows
    without conv_id are one conversation. An empty table gives none.

    One task reads a conversation as a stream; its texts wait in a temporary file
    if they are long. The rows of a conversation leave together and in order.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    spaced = [F.coalesce(column, F.lit(" ")) for column in ("role", "text")]
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", *spaced)
    schema = "conv_id long, place long, edit string, turn long, old_role string, role string, text string, fault string, legal boolean, cost long"
    return ordered.mapInArrow(_repaired, schema)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def finished(conversation, counts: dict, turns: list, audit: list, digest) -> tuple:
        low, high, distinct, _ = turns
        counts["gaps"] = high - low + 1 - distinct if distinct else 0
        return conversation, *(counts[name] for name in names), "".join(audit), digest.hexdigest()

    def rows() -> Iterator[tuple]:
        state = None
        for conversation, place, edit, turn, _, role, text, fault, legal, cost in _values(batches):
            if place == 0:
                if state:
                    yield finished(*state)
                state = conversation, dict.fromkeys(names, 0), [0, 0, 0, None], [], hashlib.sha256()
                written = False
            _, counts, turns, audit, digest = state
            audit.append(edit)
            if turn is not None and turn != turns[3]:  # turns come in ascending order
                turns[:] = turn if turns[3] is None else turns[0], turn, turns[2] + 1, turn
            counts["cost"] += cost
            counts["illegal"] += legal is False
            if fault:
                counts[fault] += 1
            if edit != "D":
                digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written = True
        if state:
            yield finished(*state)

    types = [("conv_id", pa.int64()), *((name, pa.int64()) for name in names), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    return _batched(rows(), pa.schema(types))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation from what :func:`repair` returns, read in its order.

    gaps are the turn numbers missing between the lowest and the highest; blank,
    duplicate and truncated count the turns with that fault, illegal the neighbours
    whose roles can't follow each other, all before the repair. audit has the edits
    in order, repaired_sha256 the digest of the repaired ``role:text`` lines.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return repaired.mapInArrow(_summaries, schema)
