"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes (spark, tables_dir) and returns a DataFrame over the whole
table it names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm import archives, byte_pairs, decontamination, filter_audit, licences, pseudonyms, repetition, sharding, simhash
from decanter.llm import shared_passages as passages
from decanter.llm.token_counts import count_tokens
from decanter.llm.vocabulary import tokenizer_path
from decanter.session import checkpoint_root

# Stands in for the secret key that production runs pass to the operator.
EXAMPLE_KEY = "example key"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    return digests(byte_pairs.decode(byte_pairs.encode(_table(spark, tables_dir, "documents"), path), path))


def digests(decoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of decoded token lists."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return repetition.judge(_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from archives written to a new shared folder."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4()}"
    archives.write_archives(_table(spark, tables_dir, "pages"), folder)
    return archives.read_archives(spark, folder, payloads=False).drop("payload")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced."""
    return pseudonyms.pseudonymise(_table(spark, tables_dir, "documents").select("doc_id", "text"), EXAMPLE_KEY)


def licence_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence."""
    return licences.licence_paragraphs(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    return passages.shared_passages(_table(spark, tables_dir, "documents")).drop("spans")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters of the documents remove in each of their 120 orders, by source."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
