"""Turns the raw documents into token ids for training.

Each stage applies one operator to what the stage before it kept, and its result
is written before the next one starts. ``docs`` has the columns of documents;
all stages but the last return these same columns.

Every row is judged by its own text, so null and repeated ids do no harm. Of rows
with equal or nearly equal texts one stays. Null and empty texts fail the quality
rules. An empty table passes through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm import byte_pairs, decontamination, pseudonyms, repetition, simhash
from decanter.llm.queries import EXAMPLE_KEY
from decanter.llm.vocabulary import tokenizer_path
from decanter.session import checkpoint_root

# Numbers the rows of a stage; no column of a table is called so.
ROW = "row number within the stage"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass the repetition rules."""
    return repetition.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the first in the stored table."""
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    groups = simhash.near_duplicates(numbered, ROW)
    return numbered.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that contain no item of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, EXAMPLE_KEY).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document left."""
    return byte_pairs.encode(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark items", benchmark_items),
    ("personal values", personal_values),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
