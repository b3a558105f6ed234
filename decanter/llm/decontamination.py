"""Training documents that contain test items of a benchmark.

The items are indexed by their words with BM25 weights, each divided by the
item's total, so a passage that holds all of an item's words scores one. Every
passage of every document is a query, and all items above a threshold are found,
not a top few. Upper bounds rule out most work: first the words' highest weights
anywhere in the index, then their highest weights in each block of items; only
blocks that could still reach the threshold are scored.

A found item is verified on the words in order. Its last quarter counts as the
answer and the rest as the question; both must largely consist of five-word
sequences that the passage has too.

The index is broadcast in parts of :data:`ITEMS_PER_PART` items, so its size is
bounded however large the benchmark is; word statistics always cover all items.
Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEMS_PER_PART = 100_000
ITEMS_PER_BLOCK = 4

# Passages of one document searched together.
PASSAGES_AT_ONCE = 256

SHINGLE_WORDS = 5
LEAST_SCORE = 0.6
LEAST_QUESTION = 0.8
LEAST_ANSWER = 0.5

# BM25's usual saturation and length weights.
K1, B = 1.2, 0.75

_WORD = regex.compile(r"[\p{L}\p{N}]+")

# Scripts that are written without spaces between words.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_HOLDS_UNSPACED = regex.compile(f"[{_UNSPACED}]")
_WORD_OR_CHARACTER = regex.compile(rf"[{_UNSPACED}]|(?:(?![{_UNSPACED}])[\p{{L}}\p{{N}}])+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words and numbers; marks between them don't count.

    In scripts without spaces between words, every character counts as a word.
    """
    text = (text or "").lower()
    return (_WORD_OR_CHARACTER if _HOLDS_UNSPACED.search(text) else _WORD).findall(text)


class ItemIndex:
    """Postings of items by word, with the highest weight of each word per block and overall."""

    def __init__(self, items: list[tuple[object, list[str]]], frequency: dict[str, int], total: int, mean_words: float) -> None:
        self.items = items
        self.numbers: dict[str, int] = {}
        rows = []
        for item, (_, words) in enumerate(items):
            weights = {}
            for word in set(words):
                count, rare = words.count(word), np.log(1 + (total - frequency[word] + 0.5) / (frequency[word] + 0.5))
                weights[word] = rare * count * (K1 + 1) / (count + K1 * (1 - B + B * len(words) / mean_words))
            whole = sum(weights.values())
            rows += [(self.numbers.setdefault(word, len(self.numbers)), item, w / whole) for word, w in weights.items()]
        word, item, weight = (np.array(column) for column in zip(*sorted(rows)))
        self.item, self.weight = item, weight
        self.first = np.searchsorted(word, np.arange(len(self.numbers) + 1))
        blocks = item // ITEMS_PER_BLOCK
        starts = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (blocks[1:] != blocks[:-1]))))
        self.block, self.block_weight = blocks[starts], np.maximum.reduceat(weight, starts)
        self.block_first = np.searchsorted(word[starts], np.arange(len(self.numbers) + 1))
        # The last entry stands for words outside the index.
        self.highest = np.append(np.maximum.reduceat(weight, self.first[:-1]), 0.0)
        self.longest = max(len(words) for _, words in items)

    def search(self, passages: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) for every score that reaches the threshold.

        ``passages`` numbers the passages from 0 and ``words`` holds the distinct
        word numbers of each.
        """
        n_blocks, n_items = len(self.items) // ITEMS_PER_BLOCK + 1, len(self.items)
        within, owner = _ranges(self.block_first[words], self.block_first[words + 1])
        bounds = np.bincount(passages[owner] * n_blocks + self.block[within], self.block_weight[within])
        possible = np.append(bounds, np.zeros((int(passages.max()) + 1) * n_blocks - len(bounds))) >= LEAST_SCORE
        left = possible.reshape(-1, n_blocks).any(axis=1)[passages]
        passages, words = passages[left], words[left]
        postings, owner = _ranges(self.first[words], self.first[words + 1])
        scored = possible[passages[owner] * n_blocks + self.item[postings] // ITEMS_PER_BLOCK]
        pairs, place = np.unique(passages[owner[scored]] * n_items + self.item[postings[scored]], return_inverse=True)
        scores = np.bincount(place, self.weight[postings[scored]], minlength=len(pairs))
        for pair, score in zip(pairs[scores >= LEAST_SCORE].tolist(), scores[scores >= LEAST_SCORE].tolist()):
            yield pair // n_items, pair % n_items, score

    def matches(self, words: list[str]) -> Iterator[tuple[object, float, float, float]]:
        """(item_id, score, question_overlap, answer_overlap) of the items that a document contains.

        Passages are twice as long as the longest item and start one such length
        apart, so every item lies whole in one of them.
        """
        outside, step = len(self.numbers), self.longest
        numbers = np.fromiter(map(self.numbers.get, words, repeat(outside)), np.int64, len(words))
        best: dict[int, tuple[float, float, float]] = {}
        for at in range(0, max(1, len(words) - step), step * PASSAGES_AT_ONCE):
            here = numbers[at : at + step * (PASSAGES_AT_ONCE + 1)]
            part = np.arange(len(here)) // step
            # Each stretch of words belongs to the passage that starts with it and to the one before.
            last = max(0, min(PASSAGES_AT_ONCE, -(-len(here) // step) - 1) - 1)
            owners = np.concatenate((np.minimum(part, last), np.maximum(part - 1, 0)))
            keys = np.unique(owners * (outside + 1) + np.concatenate((here, here)))
            known = keys % (outside + 1) < outside
            passages, distinct = keys[known] // (outside + 1), keys[known] % (outside + 1)
            bounds = np.bincount(passages, self.highest[distinct], minlength=1) >= LEAST_SCORE
            if not bounds.any():
                continue
            left = bounds[passages]
            for passage, item, score in self.search(passages[left], distinct[left]):
                start = at + passage * step
                question, answer = overlaps(self.items[item][1], words[start : start + 2 * step])
                if question >= LEAST_QUESTION and answer >= LEAST_ANSWER:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        for item, found in best.items():
            yield self.items[item][0], *found


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to before its stop, and which range each comes from."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)


def overlaps(item: list[str], passage: list[str]) -> tuple[float, float]:
    """Shares of the question's and of the answer's words that lie in sequences shared with the passage.

    An item that is shorter than a sequence counts as one sequence.
    """
    size = min(SHINGLE_WORDS, len(item))
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    shared = np.zeros(len(item), bool)
    for i in range(len(item) - size + 1):
        if tuple(item[i : i + size]) in there:
            shared[i : i + size] = True
    cut = len(item) - max(1, len(item) // 4)
    return float(shared[:cut].mean()) if cut else 1.0, float(shared[cut:].mean())


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_words: int = 1,
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each item found in a document.

    Documents without any item have no row, and neither have null texts. An item
    of fewer than five words is found where all its words follow each other. That
    is true of much ordinary text if it has one or two words, so benchmarks with such
    items may need a higher ``least_words``. Items without a word are left out. Repeated documents and items each give their own rows; an empty table
    on either side gives an empty result.
    """
    id_type, item_type = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = [_search(rows, index, schema) for index in item_indexes(items, least_words)]
    return reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame([], schema))


def without_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", least_words: int = 1) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark`` (item_id, text), with all their columns.

    Finds what :func:`benchmark_matches` finds, but judges each row where it is:
    nothing is shuffled, the documents are read once, and null or repeated ids do no harm.
    """
    for index in item_indexes(benchmark.select("item_id", "text"), least_words):
        docs = docs.where(~_holds_item(docs, index)(F.col(text_column)))
    return docs


def _holds_item(docs: DataFrame, index: ItemIndex) -> Callable[[Column], Column]:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([next(shared.value.matches(words_of(text)), None) is not None for text in texts], dtype=bool)

    return F.pandas_udf(holds, "boolean")


def item_indexes(items: DataFrame, least_words: int = 1) -> Iterator[ItemIndex]:
    """Indexes of at most about :data:`ITEMS_PER_PART` items each, from (item_id, text)."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    items = items.select("item_id", split("text").alias("words")).where(F.size("words") >= max(1, least_words))
    total, mean_words = items.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    frequency = items.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    parts = -(-total // ITEMS_PER_PART)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part)
        words = own.select(F.explode("words").alias("word")).distinct()
        counts = {r.word: r["count"] for r in frequency.join(words, "word", "left_semi").collect()}
        if found := [(r.item_id, r.words) for r in own.collect()]:
            yield ItemIndex(found, counts, total, mean_words)


def _search(docs: DataFrame, index: ItemIndex, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        for batch in batches:
            rows = [(doc, *match) for doc, text in zip(batch["doc_id"], batch["text"]) for match in shared.value.matches(words_of(text))]
            yield pd.DataFrame(rows, columns=columns)

    return docs.mapInPandas(search, schema)
