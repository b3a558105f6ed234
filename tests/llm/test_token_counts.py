"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from decanter.llm.token_counts import PrefixCounter, count_tokens
from decanter.llm.vocabulary import read_json, tokenizer_path

PARTS = ["a", "b", " ", "  ", "\n", "'ll", "'s", "'", "12", "é", "漢", "!", "<|endoftext|>", "<|endo", "The", " the", " ", "\x1c", "𝔘", "aaaa", "\t"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(read_json(path))


def test_every_prefix(counter, library):
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14)))
        expected = [library(text[:i]) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected, text
        assert counter.count(text) == expected[-1]
        budget = rng.randint(0, 8)
        assert counter.fitting_prefix(text, budget) == max(i for i, n in enumerate(expected) if n <= budget)


def test_long_word(counter, library):
    text = "ab" * 5000 + "z" * 5000
    assert counter.count(text) == library(text)


def test_table(spark, path, library):
    texts = [None, "", "word " * 1025, "<|endoftext|> in a text", "same", "same", "Ünïcode 漢字"]
    rows = [(i // 2, t, i) for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), path).collect()
    expected = [(i, len((t or "").encode()), library(t or ""), library(t or "") > 1024) for i, t, _ in rows]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_folder_is_an_argument():
    assert tokenizer_path("x.json", "/models") == os.path.join("/models", "x.json")
