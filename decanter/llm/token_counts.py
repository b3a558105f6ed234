"""Exact token counts at every prefix of a text, by dynamic programming.

The last token of a prefix's byte-pair encoding is the one token that ends the
prefix, starts where a shorter prefix ends, and stays apart from that shorter
prefix's last token when the two are encoded together. Its count is one more
than the shorter prefix's. A word's counts are therefore filled from left to
right in time linear in its length, and are kept for words that come again.
Summed over a text's words they give the count at each prefix, so the total,
the place to truncate and any budget question need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.vocabulary import PerWorker, Vocabulary, read_json, words_of

# Words whose counts a worker keeps; at the limit it starts anew.
KEPT_WORDS = 1_000_000


class PrefixCounter:
    """Token counts at the byte prefixes of words, for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids = vocabulary.ids
        self.merges = vocabulary.merges
        self.longest = max(map(len, self.ids))
        self.apart = lru_cache(KEPT_WORDS)(self._apart)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.specials))) if vocabulary.specials else None
        self.totals: dict[str, int] = {}

    def merge(self, word: bytes) -> list[bytes]:
        """Tokens of a short byte string, merging the first pair of lowest order again and again."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            order, at = min((self.merges.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if order == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _apart(self, before: bytes, token: bytes) -> bool:
        """Whether the two stay separate tokens when encoded together."""
        return self.merge(before + token) == ([before, token] if before else [token])

    def last_tokens(self, word: bytes) -> tuple[list[bytes], list[int]]:
        """For each prefix length of ``word``: the encoding's last token, and its token count."""
        last, counts = [b""], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in self.ids and self.apart(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return last, counts

    def encode(self, word: bytes) -> list[int]:
        """Token ids of a word of any length."""
        last, _ = self.last_tokens(word)
        end, found = len(word), []
        while end:
            found.append(self.ids[last[end]])
            end -= len(last[end])
        return found[::-1]

    def total(self, word: str) -> int:
        """Token count of a whole word."""
        count = self.totals.get(word)
        if count is None:
            if len(self.totals) >= KEPT_WORDS:
                self.totals.clear()
            count = self.totals[word] = self.last_tokens(word.encode())[1][-1]
        return count

    def pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text's words; the flag marks special strings, which are one token each."""
        at = 0
        for match in self.special.finditer(text) if self.special else ():
            yield from ((word, False) for word in words_of(text[at : match.start()]))
            yield match[0], True
            at = match.end()
        yield from ((word, False) for word in words_of(text[at:] if at else text))

    def count(self, text: str) -> int:
        """Token count of a whole text."""
        if self.special and self.special.search(text):
            return sum(1 if special else self.total(word) for word, special in self.pieces(text))
        return sum(map(self.total, words_of(text)))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of ``text[:i]`` for every i from 0 to the length.

        A cut inside a word leaves that word's prefix, with three exceptions: a
        cut after white space joins the white space before the last one, a cut
        contraction such as ``'l`` falls apart into two words, and a cut special
        string is ordinary text that can join the word before it.
        """
        counts, before, blank, previous = [0], 0, "", ""
        for word, special in self.pieces(text):
            if special:
                apart = before - (self.total(previous) if previous else 0)
                counts += [apart + sum(map(self.total, words_of(previous + word[:i]))) for i in range(1, len(word))] + [before + 1]
                before, blank, previous = before + 1, "", ""
                continue
            previous = word
            _, own = self.last_tokens(word.encode())
            ends = np.cumsum([len(c.encode()) for c in word]).tolist()
            here = [before + own[end] for end in ends]
            if blank and word[0].isspace():
                here[0] = before - self.total(blank) + self.total(blank + word[0])
            if word in ("'re", "'ve", "'ll"):
                here[1] = before + self.total(word[0]) + self.total(word[1])
            counts += here
            before += own[-1]
            blank = word if word.isspace() else ""
        return np.array(counts)

    def fitting_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row.

    Counts equal those of the ``tokenizers`` library without begin or end
    tokens; special strings inside a text are one token. A null text is empty
    and has no tokens. Repeated rows stay; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PerWorker(PrefixCounter, read_json(vocabulary_path)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared.value.get()
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    text = F.col(text_column)
    counted = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
