"""Byte-level byte-pair encoding and decoding with recursive DuckDB queries.

Each Spark task runs its own in-process DuckDB on the words of its rows. One row
per token position joins the merge table; every round contracts each word's
leftmost pair of lowest rank, until no pair of any word merges. Decoding joins
the token positions with the vocabulary and aggregates their bytes in order.
Nothing moves between tasks, and a word that comes again is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.token_counts import PrefixCounter
from decanter.llm.vocabulary import PerWorker, Vocabulary, read_ranks, words_of

# Words merged in one query, and token positions decoded in one query.
WORDS_AT_ONCE = 20_000
TOKENS_AT_ONCE = 500_000

# Text bytes encoded at once. A batch of rows can hold many times more, and its
# words, numbers and tokens together take several times the memory of its text.
BYTES_AT_ONCE = 4 << 20

# Longer words take too many rounds over too many rows; they are encoded from
# left to right instead, with the same result.
LONGEST_WORD = 256

# Words whose tokens a worker keeps before it sets them aside. Those set aside last
# are still looked up, so words that keep coming are not encoded again.
KEPT_WORDS = 200_000

# Every row carries its right neighbour's token. A pair's rank and position are one
# number, so that the smallest is the leftmost pair of lowest rank. A word without
# a pair to merge passes one last time, marked as final.
MERGE_WORDS = f"""
WITH RECURSIVE step AS (
  SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next, false AS final FROM positions
  UNION ALL
  SELECT word, pos,
    CASE WHEN pos = lowest % {LONGEST_WORD} THEN lowest // {LONGEST_WORD} ELSE token END,
    CASE WHEN pos = lowest % {LONGEST_WORD} THEN second_next
         WHEN after = lowest % {LONGEST_WORD} THEN lowest // {LONGEST_WORD} ELSE next END,
    lowest IS NULL
  FROM (
    SELECT word, pos, token, next,
      lag(pos) OVER neighbours AS before, lead(pos) OVER neighbours AS after, lead(next) OVER neighbours AS second_next,
      min(merged * {LONGEST_WORD} + pos) OVER (neighbours ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lowest
    FROM step LEFT JOIN merges ON first = token AND second = next
    WHERE NOT final
    WINDOW neighbours AS (PARTITION BY word ORDER BY pos)
  )
  WHERE lowest IS NULL OR before IS DISTINCT FROM lowest % {LONGEST_WORD}
)
SELECT word, token FROM step WHERE final ORDER BY word, pos
"""

DECODE_TOKENS = """
SELECT text, string_agg(digits, '' ORDER BY pos) AS digits
FROM positions JOIN vocabulary USING (token)
GROUP BY text
"""


class TokenTables:
    """A DuckDB database of one worker process, with a table made from the vocabulary."""

    def __init__(self) -> None:
        self.database = duckdb.connect(config={"threads": 1})

    def load(self, name: str, **columns: list) -> None:
        types = {"digits": pa.string()}
        self.database.register("loading", pa.table({k: pa.array(v, types.get(k, pa.int32())) for k, v in columns.items()}))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM loading")
        self.database.unregister("loading")

    def query(self, sql: str, **columns: np.ndarray) -> pa.Table:
        self.database.register("positions", pa.table(columns))
        try:
            return self.database.sql(sql).to_arrow_table()
        finally:
            self.database.unregister("positions")


class WordEncoder(TokenTables):
    """Merges the bytes of words into tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.long_words = PrefixCounter(vocabulary)
        self.tokens: dict[str, bytes] = {}
        self.set_aside: dict[str, bytes] = {}
        ids, merges = vocabulary.ids, vocabulary.merges
        self.byte_tokens = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.load("merges", first=[ids[a] for a, _ in merges], second=[ids[b] for _, b in merges], merged=list(merges.values()))

    def learn(self, words: list[str]) -> None:
        """Encodes words; their tokens are kept as packed 32-bit integers."""
        short = []
        for word in words:
            data = word.encode()
            if len(data) > LONGEST_WORD:
                self.tokens[word] = np.array(self.long_words.encode(data), np.int32).tobytes()
            else:
                short.append((word, data))
        # The longest word sets the number of rounds, so words of like length go together.
        short.sort(key=lambda pair: len(pair[1]))
        for at in range(0, len(short), WORDS_AT_ONCE):
            names, part = zip(*short[at : at + WORDS_AT_ONCE])
            lengths = np.fromiter(map(len, part), np.int32, len(part))
            starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
            tokens = self.byte_tokens[np.frombuffer(b"".join(part), np.uint8)]
            merged = self.query(
                MERGE_WORDS,
                word=np.repeat(np.arange(len(part), dtype=np.int32), lengths),
                pos=(np.arange(len(tokens)) - starts).astype(np.int32),
                token=tokens,
            )
            packed = merged["token"].to_numpy().astype(np.int32).tobytes()
            ends = np.concatenate(([0], 4 * np.cumsum(np.bincount(merged["word"].to_numpy(), minlength=len(part)))))
            for name, a, b in zip(names, ends[:-1].tolist(), ends[1:].tolist()):
                self.tokens[name] = packed[a:b]

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text."""
        if len(self.tokens) > KEPT_WORDS:
            self.tokens, self.set_aside = {}, self.tokens
        split = [words_of(t or "") for t in texts]
        missing = [word for word in set().union(*split) if word not in self.tokens]
        self.tokens.update((word, self.set_aside[word]) for word in missing if word in self.set_aside)
        self.learn([word for word in missing if word not in self.set_aside])
        packed = [b"".join(map(self.tokens.__getitem__, words)) for words in split]
        return _lists(np.frombuffer(b"".join(packed), np.int32), [len(p) // 4 for p in packed])


class TokenDecoder(TokenTables):
    """Joins tokens with their bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.load("vocabulary", token=list(vocabulary.ids.values()), digits=[token.hex() for token in vocabulary.ids])

    def decode(self, ids: pa.Array) -> list[bytes]:
        """Bytes of each list of token ids; a null list is empty."""
        lengths = np.fromiter((len(x) if x.is_valid else 0 for x in ids), np.int64, len(ids))
        tokens, texts = ids.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lengths)
        found: list[list[bytes]] = [[] for _ in range(len(ids))]
        for at in range(0, len(tokens), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            decoded = self.query(DECODE_TOKENS, text=texts[part], pos=np.arange(len(tokens[part])), token=tokens[part])
            for text, digits in zip(decoded["text"].to_pylist(), decoded["digits"].to_pylist()):
                found[text].append(bytes.fromhex(digits))
        return [b"".join(parts) for parts in found]


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths, dtype=np.int32))), pa.int32()), pa.array(values))


def _slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of less than ``most`` in all, not counting a slice's first row; a null size is 0."""
    reached = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // most
    starts = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(batch)]
    for start, stop in zip(starts, starts[1:]):
        yield batch.slice(start, stop - start)


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every row's whole text, without special tokens.

    A null text has no tokens. Repeated rows stay; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PerWorker(WordEncoder, read_ranks(ranks_path)))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in parts for s in _slices(batch, pc.binary_length(batch.column(1)), BYTES_AT_ONCE)):
            ids = shared.value.get().encode(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the token ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(PerWorker(TokenDecoder, Vocabulary(read_ranks(ranks_path).ids, {})))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in parts for s in _slices(batch, pc.list_value_length(batch.column(1)), TOKENS_AT_ONCE)):
            decoded = pa.array(shared.value.get().decode(part.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), decoded], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
