"""Byte-pair tokens against tiktoken, and the exact round trip."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from decanter.llm import byte_pairs
from decanter.llm.vocabulary import SPLIT_PATTERN, read_ranks, tokenizer_path

TEXTS = [None, "", " ", "same text", "same text", "x" * 3000, "don't <|endoftext|> 漢字 \x00\n\n  end  ", "naïve 12345 ---- ''ll"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path).ids, special_tokens={})


def test_random_words(path, library):
    rng = random.Random(2)
    texts = ["".join(rng.choice("aabbcdetion  \n'é漢1!") for _ in range(rng.randint(0, 80))) for _ in range(400)]
    encoder, decoder = byte_pairs.WordEncoder(read_ranks(path)), byte_pairs.TokenDecoder(read_ranks(path))
    ids = encoder.encode(texts)
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert decoder.decode(ids) == [t.encode() for t in texts]


def test_table(spark, path, library):
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    got = byte_pairs.decode(byte_pairs.encode(docs, path), path).collect()
    expected = [(i // 2, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)]
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in got) == sorted(expected)
    assert byte_pairs.encode(docs.limit(0), path).count() == 0


def test_large_batches_are_handled_in_slices():
    batch = pa.RecordBatch.from_pydict({"size": pa.array([4, None, 5, 30, 1, 1, 9], pa.int32())})
    slices = [part.column(0).to_pylist() for part in byte_pairs._slices(batch, batch.column(0), 10)]
    assert slices == [[4, None, 5], [30], [1, 1], [9]]
    assert [len(part) for part in byte_pairs._slices(batch.slice(0, 0), batch.column(0).slice(0, 0), 10)] == [0]


def test_few_words_are_kept(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_WORDS", 50)
    encoder = byte_pairs.WordEncoder(read_ranks(path))
    for start in (0, 40, 80, 120, 0):
        texts = [f"again w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(start, start + 40)]
        assert encoder.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]
        assert len(encoder.tokens) + len(encoder.set_aside) <= 2 * (50 + 41)
