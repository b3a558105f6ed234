"""The whole pipeline on documents of which each should fall to one stage."""

from __future__ import annotations

import random

import tiktoken

from corpus_pipeline import run
from decanter.llm.vocabulary import SPLIT_PATTERN, read_ranks, tokenizer_path


def test_run(spark, scratch_dir):
    rng = random.Random(11)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))

    clean, item = [prose(200) for _ in range(6)], prose(30)
    # The phone number is made up for the test.
    texts = [*clean, None, "again and again " * 40, clean[0], f"{clean[1]}", f"{prose(100)} {item} {prose(50)}", f"{prose(90)} +1 (743) 555-3824"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = {r.doc_id: r.ids for r in run(spark, scratch_dir).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 11]
    ranks = read_ranks(tokenizer_path("byte_bpe_50k.tiktoken")).ids
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(library.decode(got[i]) == t for i, t in enumerate(clean))
    assert library.decode(got[11]).startswith(texts[11][:-17]) and "743) 555-3824" not in library.decode(got[11])


def test_odd_tables(spark, scratch_dir):
    """Null and repeated ids, a very long text, an added column and an empty table."""
    rng = random.Random(12)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(n)) for n in (80, 90, 100, 120_000)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[2]), (8, None), (None, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    spark.createDataFrame([(5, "an item of five words", "x")], "item_id long, text string, row string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, made in (("odd", rows), ("empty", [])):
        folder = f"{scratch_dir}/{name}"
        spark.createDataFrame([(*row, None, None, None, "kept") for row in made], schema).write.parquet(f"{folder}/documents.parquet")
        spark.read.parquet(f"{scratch_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
        assert sorted((r.doc_id or 0) for r in run(spark, folder).collect()) == ([0, 0, 7, 7] if made else [])
