"""Quality rules on text that a document repeats within itself.

The words of a document are ordered by a suffix array. The longest common prefix
of neighbouring suffixes gives, for every word, the longest repeated substring
that starts there; the spans of the maximal ones are united. A document is
rejected when too large a share of its words lies in repeated spans, or when one
repeat is too long. Simple counts of a document's words, symbols and lines come
with the verdict.

Many documents are ordered at once: a word's key also holds its document, so no
repeat crosses from one document to another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_WINDOW_PERCENT = 30

# A repeated span has at least this many words; shorter phrases are ordinary language.
REPEAT_WORDS = 5
MAX_COVERED = 0.3
MAX_REPEAT = 100

# Words ordered at once; a longer document is ordered alone, and whole.
WORDS_AT_ONCE = 1_000_000


def longest_repeats(docs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated substring that starts there.

    ``docs`` numbers each word's document, in order; ``words`` numbers the words.
    Suffixes are ordered by doubling: each round ranks them by twice as many
    words, and only those whose rank is still shared take part.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(docs, docs, side="right")
    order, rank = _ranked(np.arange(n), docs * (int(words.max()) + 1) + words, 0)
    rounds, length = [(1, rank)], 1
    suffixes = np.empty(n, np.int64)
    suffixes[:] = order
    places = np.flatnonzero(_shared(rank[order]))
    while len(places):
        active = suffixes[places]
        after = active + length
        following = np.where(after < ends[active], rank[np.minimum(after, n - 1)] + 1, 0)
        sorted_places = np.lexsort((following, rank[active]))
        active, following = active[sorted_places], following[sorted_places]
        group = rank[active]
        starts = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        rank = rank.copy()
        rank[active] = places[np.maximum.accumulate(np.where(starts, np.arange(len(active)), 0))]
        suffixes[places] = active
        length *= 2
        rounds.append((length, rank))
        places = places[_shared(rank[active])]
    common = np.zeros(max(0, n - 1), np.int64)
    before, behind = suffixes[:-1], suffixes[1:]
    for length, rank in reversed(rounds):
        a, b = before + common, behind + common
        inside = (a + length <= ends[before]) & (b + length <= ends[behind])
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        common += np.where(same, length, 0)
    repeats = np.empty(n, np.int64)
    repeats[suffixes] = np.maximum(np.concatenate(([0], common)), np.concatenate((common, [0])))
    return repeats


def _ranked(places: np.ndarray, keys: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and for each key the place where its equals start."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, places, base))
    return order, rank


def _shared(ranks: np.ndarray) -> np.ndarray:
    """Which entries of a sorted array have an equal neighbour."""
    same = ranks[1:] == ranks[:-1]
    return np.concatenate(([False], same)) | np.concatenate((same, [False]))


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated span of ``least`` words or more.

    Only maximal repeats are laid down: one that starts a word later inside a
    longer repeat adds nothing.
    """
    starts = np.flatnonzero((repeats >= least) & (np.concatenate(([0], repeats[:-1])) != repeats + 1))
    edges = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + repeats[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[str | None]) -> pd.DataFrame:
    """Word, line and repetition counts of each text; a null text is empty."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for doc in split for w in doc), np.int64, sizes.sum())
    docs = np.repeat(np.arange(len(texts)), sizes)
    repeats = longest_repeats(docs, words)

    def total(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(docs[chosen], minlength=len(texts)).astype(np.int64)

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, docs, repeats)
    lines = [[line for line in (t or "").split("\n") if line.strip(WHITE_SPACE)] for t in texts]
    return pd.DataFrame(
        {
            "n_words": sizes,
            "n_dup_lines": [len(found) - len(set(found)) for found in lines],
            "n_repeat_words": total(covered(repeats, WINDOW_WORDS)),
            "covered_words": total(covered(repeats, REPEAT_WORDS)),
            "longest_repeat": longest,
        }
    )


def _groups(texts: pd.Series) -> np.ndarray:
    """Numbers the texts by groups that are measured together."""
    # A word and its space take two characters at least, and about six in prose.
    return (texts.str.len().fillna(0).cumsum() // (6 * WORDS_AT_ONCE)).to_numpy()


def _measured(texts: pd.Series) -> pd.DataFrame:
    parts = [measure(some.tolist()) for _, some in texts.groupby(_groups(texts))]
    return pd.concat(parts, ignore_index=True) if parts else measure([])


def _batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for _, rows in part.groupby(_groups(part["text"])):
            found = measure(rows["text"].tolist())
            yield pd.concat([rows[["doc_id", "word_chars", "n_symbols"]].reset_index(drop=True), found], axis=1)


def _verdicts(max_covered: float, max_repeat: int, source: str = "") -> tuple[Column, Column]:
    """Whether a row fails the base rules, and whether it repeats itself too much."""
    n_words, n_repeat_words, covered_words, longest = (F.col(source + name) for name in ("n_words", "n_repeat_words", "covered_words", "longest_repeat"))
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_WINDOW_PERCENT * n_words)
    return failed, (covered_words > max_covered * n_words) | (longest > max_repeat)


def passing(docs: DataFrame, text_column: str = "text", max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """The rows that :func:`judge` keeps, with all their columns.

    Each row is judged where it is, so nothing is shuffled, and null or repeated ids
    do no harm.
    """
    name = f"counts {uuid.uuid4().hex}"
    counts = F.pandas_udf(_measured, "n_words long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long")
    failed, repetitive = _verdicts(max_covered, max_repeat, f"`{name}`.")
    return docs.withColumn(name, counts(F.coalesce(F.col(text_column), F.lit("")))).where(~failed & ~repetitive).drop(name)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Counts and the verdict ``kept`` for every row.

    A null or empty text has no words and fails. Repeated rows stay, each with
    the same verdict; an empty table gives an empty result. Columns: doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, covered_words, longest_repeat.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def length_without(letters: str) -> Column:
        return F.length(F.translate(text, letters, "")).cast("long")

    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        length_without(WHITE_SPACE).alias("word_chars"),
        (F.length(text) - length_without(SYMBOLS)).alias("n_symbols"),
    )
    counts = "word_chars long, n_symbols long, n_words long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"
    measured = rows.mapInPandas(_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}")
    failed, repetitive = _verdicts(max_covered, max_repeat)
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~repetitive).alias("kept"),
        "covered_words",
        "longest_repeat",
    )
