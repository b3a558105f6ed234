"""Keyed tables that keep the latest delivered version of each key.

A keyed table is split into buckets by a hash of the key. A merge takes the lines
of files that the table hasn't absorbed yet, joins them with the rows of the buckets
they fall into, keeps the latest version of every key and writes those buckets
anew. All other buckets stay as they are, so a small delivery costs little however
large the table is.

A merge takes effect with its last step, a small file that names the folder of every
bucket and the list of absorbed files. Readers therefore see a merge whole or not at
all, and one that died can simply be run again. The file's name is the next number,
and only one merge can create it: if two run at once, the later one fails with
:class:`MergeConflict` and changes nothing. Since absorbed files are skipped, merging
the same files again changes nothing, and merging arrival-ordered batches gives the
same table as one merge of everything.

::

    table/_states/00000002          {"buckets": 64, "rows": {"17": "merge-..."}, "files": "merge-..."}
    table/merge-.../rows/bucket=17/ the bucket's rows
    table/merge-.../files/          names of all files absorbed so far
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets of a new table. One task writes a bucket, so large tables need more.
BUCKETS = 64


class MergeConflict(RuntimeError):
    """Raised when another merge into the same table finished first."""


def latest_by_key(rows: DataFrame, key: str, payload: list[str], count_name: str) -> DataFrame:
    """One row per key: the payload of the latest version and the number of versions.

    ``rows`` holds ``arrived_at``, ``line_id`` and a per-row weight
    ``_versions`` (1 for a new line, the stored count for a kept row).
    The latest version has the greatest ``arrived_at``, then ``line_id``.
    """
    latest = F.max_by(F.struct(*payload), F.struct("arrived_at", "line_id"))
    return rows.groupBy(key).agg(latest.alias("_cur"), F.sum("_versions").alias(count_name)).select(
        key, "_cur.*", count_name
    )


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, which may be any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _current_state(spark: SparkSession, table_path: str) -> tuple[int, dict | None]:
    """Number and content of the table's latest state; (0, None) for a new table."""
    folder, fs = _hadoop_path(spark, os.path.join(table_path, "_states"))
    numbers = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [name for name in numbers if name.isdigit()]
    if not numbers:
        return 0, None
    text = spark.read.text(os.path.join(table_path, "_states", max(numbers)), wholetext=True).first()[0]
    return int(max(numbers)), json.loads(text)


def _commit(spark: SparkSession, table_path: str, number: int, state: dict) -> None:
    """Make ``state`` the table's state ``number``, unless that one exists.

    The file is written under another name and renamed without overwriting, so it
    is never seen half-written.
    """
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    path, fs = _hadoop_path(spark, os.path.join(table_path, "_states", f"{number:08d}"))
    draft, _ = _hadoop_path(spark, os.path.join(table_path, "_states", f".{uuid.uuid4().hex}"))
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        hadoop.FileContext.getFileContext(path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(draft, path, options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if fs.exists(path):
            raise MergeConflict(f"another merge into {table_path} finished first; run this one again") from error
        raise


def _bucket_rows(spark: SparkSession, table_path: str, state: dict, buckets: list[int] | None = None) -> DataFrame | None:
    """Rows of some or all buckets, or None if there are none."""
    wanted = state["rows"] if buckets is None else {str(b): state["rows"][str(b)] for b in buckets if str(b) in state["rows"]}
    paths = [os.path.join(table_path, folder, "rows", f"bucket={bucket}") for bucket, folder in wanted.items()]
    return spark.read.parquet(*paths) if paths else None


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table's current rows, or None for a new table."""
    _, state = _current_state(spark, table_path)
    return _bucket_rows(spark, table_path, state) if state else None


def merge_into(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    key: str,
    payload: list[str],
    count_name: str,
    buckets: int = BUCKETS,
) -> int:
    """Merge ``batch`` (lines with ``file_name``, ``arrived_at``, ``line_id``) into the table.

    Files already absorbed are skipped, and without new lines nothing is written.
    ``buckets`` counts only for a new table. Returns the number of the state that is
    current afterwards. Rows of buckets that were written anew stay on disk for
    readers that still use them; deleting old merges is left to the table's owner.
    """
    number, state = _current_state(spark, table_path)
    buckets = state["buckets"] if state else buckets
    merge = f"merge-{uuid.uuid4().hex}"
    target = os.path.join(table_path, merge)
    seen = spark.read.parquet(os.path.join(table_path, state["files"], "files")) if state else None
    new_lines = batch.join(seen, "file_name", "left_anti") if state else batch

    # The new lines are parsed once and written; all later steps read them from there.
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    new_lines.select(key, *payload, "file_name", bucket.alias("bucket")).write.parquet(os.path.join(target, "new"))
    new = spark.read.parquet(os.path.join(target, "new"))
    touched = sorted(row.bucket for row in new.select("bucket").distinct().collect())
    if not touched:
        return number

    candidates = new.select(key, *payload, F.lit(1).cast("bigint").alias("_versions"))
    stored = _bucket_rows(spark, table_path, state, touched) if state else None
    if stored is not None:
        candidates = stored.select(key, *payload, F.col(count_name).alias("_versions")).unionByName(candidates)
    merged = latest_by_key(candidates, key, payload, count_name).withColumn("bucket", bucket)
    merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(os.path.join(target, "rows"))
    files = new.select("file_name").distinct()
    (seen.unionByName(files) if state else files).coalesce(1).write.parquet(os.path.join(target, "files"))

    rows = {**(state["rows"] if state else {}), **{str(b): merge for b in touched}}
    _commit(spark, table_path, number + 1, {"buckets": buckets, "rows": rows, "files": merge})
    return number + 1
