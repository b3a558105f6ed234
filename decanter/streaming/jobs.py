"""Streaming versions of the sales jobs.

Delivered files land in a folder as line tables (the same columns as the
stored feeds). The file source reads them oldest modification time first and
records in the checkpoint which files it has taken, so a stopped job resumes
exactly where it left off: no line is lost or read twice. A micro-batch takes
files up to ``BATCH_BYTES``, so a backlog of many small files needs few
micro-batches; ``max_files`` limits the number of files instead.

Every ``start_*`` function starts one streaming query and returns its handle.
By default the query processes everything available and stops
(``availableNow``); pass ``trigger={"processingTime": "1 minute"}`` to keep
it running. The ``current_*`` functions read a job's result table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decanter.functions import values as V
from decanter.operators import aggregate as agg
from decanter.operators import classify, facts, headers, validate, words
from decanter.operators.quality import data_lines
from decanter.sources import lines as L
from decanter.streaming import tables as T

AVAILABLE_NOW = {"availableNow": True}

# Files are read however much older they are than the newest file seen. Spark's
# own limit is a week, after which a file delivered late would be passed over.
MAX_FILE_AGE = "36500d"

# Landed bytes that one micro-batch takes. Every micro-batch commits all state
# partitions whatever it reads, which takes seconds, so its size must not depend
# on how many files the lines came in.
BATCH_BYTES = 256 << 20

# State with a row per invoice outgrows the executors' heap, so it is kept on disk.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # One store for each partition of a join instead of four, and no further
    # micro-batches that only clear old state: the next one with lines does it too.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


# Lines kept for two writes only: compressing them costs more time than it saves.
PLAIN_CACHE = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


# Partitions for state of a few thousand rows. In every micro-batch each partition
# commits its own files and reports on all the others, which takes longer than the
# counting. A job that began with more partitions keeps them.
SMALL_STATE_PARTITIONS = 16


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    landing: str
    output: str
    checkpoint: str

    def part(self, name: str) -> StreamPaths:
        """Paths for a second query or table of the same job."""
        return StreamPaths(self.landing, os.path.join(self.output, name), os.path.join(self.checkpoint, name))


def line_stream(spark: SparkSession, landing: str, schema: str = L.SALE_LINE_SCHEMA, max_files: int | None = None) -> DataFrame:
    """Stream of delivered line files, oldest first."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
    )


def _start(df: DataFrame, paths: StreamPaths, mode: str, sink, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", paths.checkpoint)
    writer = sink(writer)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Queries started within keep these settings; the session's own stay as they were."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _disk_state(spark: SparkSession):
    """Queries started within keep their state on disk."""
    return _settings(spark, DISK_STATE)


def _small_state(spark: SparkSession):
    """Queries started within spread their state over few partitions."""
    partitions = min(SMALL_STATE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _settings(spark, {"spark.sql.shuffle.partitions": str(partitions)})


def _changelog(df: DataFrame, paths: StreamPaths, trigger, name: str) -> StreamingQuery:
    return _start(
        df, paths, "update",
        lambda w: w.foreachBatch(lambda b, i: T.write_batch_partition(b, paths.output, i)),
        trigger, name,
    )


def _append_files(df: DataFrame, paths: StreamPaths, trigger, name: str) -> StreamingQuery:
    return _start(df, paths, "append", lambda w: w.format("parquet").option("path", paths.output), trigger, name)


# --- counts ----------------------------------------------------------------


def _family_lines(lines: DataFrame) -> DataFrame:
    kept = headers.drop_headers_by_name(lines)
    return classify.with_family(classify.with_category(L.with_sale_fields(kept)))


def start_family_counts(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Family counts kept current as files arrive (header dropped by name)."""
    counts = classify.count_by_family(_family_lines(line_stream(spark, paths.landing, max_files=max_files)))
    with _small_state(spark):
        return _changelog(counts, paths, trigger, "family_counts")


def current_family_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return T.read_current(spark, paths.output, ["family"]).select("family", "n")


def start_word_counts(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> StreamingQuery:
    sales = L.sale_lines(line_stream(spark, paths.landing, max_files=max_files))
    with _small_state(spark):
        return _changelog(words.word_counts(sales), paths, trigger, "word_counts")


def current_word_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return T.read_current(spark, paths.output, ["word"]).select("word", "n")


def start_top_words(spark: SparkSession, paths: StreamPaths, k: int = 20, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Top k words, kept exact from the running counts as files arrive.

    Counts only grow, so a word outside the previous top k that received no
    new occurrences cannot enter it. Each micro-batch therefore ranks just
    the previous top k together with the words whose counts it changed: the
    work per batch is the batch's own words plus k rows, however long the
    job has run. Updated counts go to ``output/counts`` as a changelog and
    each batch's top k to ``output/top``.
    """
    counts_path = os.path.join(paths.output, "counts")
    top_path = os.path.join(paths.output, "top")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        T.write_batch_partition(batch, counts_path, batch_id)
        updated = session.read.parquet(counts_path).where(F.col(T.BATCH_COLUMN) == batch_id).select("word", "n")
        candidates = updated
        if T.table_exists(session, top_path):
            before = T.read_batches(session, top_path).where(F.col(T.BATCH_COLUMN) < batch_id)
            last = before.agg(F.max(T.BATCH_COLUMN).alias("_b"))
            previous = before.join(F.broadcast(last), before[T.BATCH_COLUMN] == last["_b"]).select("word", "n")
            candidates = updated.unionByName(previous.join(updated.select("word"), "word", "left_anti"))
        T.write_batch_partition(words.top_k(candidates, k), top_path, batch_id)

    sales = L.sale_lines(line_stream(spark, paths.landing, max_files=max_files))
    with _small_state(spark):
        return _start(words.word_counts(sales), paths, "update", lambda w: w.foreachBatch(publish), trigger, "top_words")


def current_top_words(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return T.read_latest_batch(spark, os.path.join(paths.output, "top")).select("rank", "word", "n")


def start_hourly_family_counts(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Lines per family in one-hour windows of arrival time.

    There is no watermark, so files read out of arrival order count too. The
    state is at most one row per family and hour.
    """
    lines = line_stream(spark, paths.landing, max_files=max_files)
    fam = _family_lines(lines)
    counts = fam.groupBy(F.window("arrived_at", "1 hour").alias("_w"), "family").agg(F.count(F.lit(1)).alias("n"))
    with _small_state(spark):
        return _changelog(counts.select(F.col("_w.start").alias("window_start"), "family", "n"), paths, trigger, "hourly_family_counts")


def current_hourly_family_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return T.read_current(spark, paths.output, ["window_start", "family"]).select("window_start", "family", "n")


# --- summary ---------------------------------------------------------------


def start_city_month_summary(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> list[StreamingQuery]:
    """City and month summary kept current, plus a quarantine of unusable lines.

    Two queries share the landing folder: the stateful summary (changelog in
    ``output/summary``) and a stateless quarantine (``output/quarantine``).
    """
    summary_paths = paths.part("summary")
    quarantine_paths = paths.part("quarantine")
    sales = L.sale_lines(line_stream(spark, paths.landing, max_files=max_files))
    labelled = classify.with_label(facts.valid_sales(sales))
    with _small_state(spark):
        summary = _changelog(agg.summarise(labelled), summary_paths, trigger, "city_month_summary")
    bad = validate.with_summary_validity(L.sale_lines(line_stream(spark, paths.landing, max_files=max_files)))
    quarantine = _append_files(
        bad.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "value", "reason"),
        quarantine_paths, trigger, "city_month_quarantine",
    )
    return [summary, quarantine]


def current_city_month_summary(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cols = ["month", "city", "longitude", "latitude", "top_label", "total_sales"]
    return T.read_current(spark, os.path.join(paths.output, "summary"), ["month", "city"]).select(*cols)


# --- ingestion, routing and deduplication ----------------------------------


def start_sales_ingest(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Parsed sale table appended exactly once per line by the file sink."""
    parsed = L.read_sales(line_stream(spark, paths.landing, max_files=max_files))
    return _append_files(parsed, paths, trigger, "sales_ingest")


def current_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output)


def start_validation(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Route each line to ``output/quarantine`` (with its reason) or ``output/good``."""
    quarantine_path = os.path.join(paths.output, "quarantine")
    good_path = os.path.join(paths.output, "good")

    def route(batch: DataFrame, batch_id: int) -> None:
        # Only the quarantine needs the raw text.
        routed = batch.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
        with _settings(batch.sparkSession, PLAIN_CACHE):
            routed.persist()
            T.write_batch_partition(
                routed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "value", "reason"),
                quarantine_path, batch_id,
            )
            T.write_batch_partition(
                routed.where(F.col("reason").isNull()).drop("reason", "value"), good_path, batch_id
            )
            routed.unpersist()

    checked = validate.with_reason(L.sale_lines(line_stream(spark, paths.landing, max_files=max_files)))
    return _start(checked, paths, "append", lambda w: w.foreachBatch(route), trigger, "validation")


def current_validation(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    bad = T.read_batches(spark, os.path.join(paths.output, "quarantine"), "line_id bigint, reason string").select("line_id", "reason")
    good = T.read_batches(spark, os.path.join(paths.output, "good"), "line_id bigint").select(
        "line_id", F.lit(None).cast("string").alias("reason")
    )
    return bad.unionByName(good)


def start_invoice_dedupe(spark: SparkSession, paths: StreamPaths, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Pass on the first delivered line of each invoice.

    A stateful aggregation keeps, per invoice, the line with the earliest
    arrival (then the lowest line id) in the state store; each micro-batch
    touches only the invoices it holds. Updated invoices go to a changelog,
    so a later copy with the same first line rewrites the same value, and an
    equal-arrival line with a lower id in a later micro-batch still wins.
    """
    lines = data_lines(line_stream(spark, paths.landing, max_files=max_files))
    first = F.min_by(F.struct("line_id", "arrived_at", "value"), F.struct("arrived_at", "line_id"))
    firsts = lines.groupBy("invoice").agg(first.alias("_f")).select("invoice", "_f.line_id", "_f.arrived_at", "_f.value")
    with _disk_state(spark):
        return _changelog(firsts, paths, trigger, "invoice_dedupe")


def current_first_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return T.read_current(spark, paths.output, ["invoice"]).select("invoice", "line_id", "arrived_at", "value")


# --- event time ------------------------------------------------------------


def start_label_join(
    spark: SparkSession,
    sale_paths: StreamPaths,
    label_landing: str,
    within: str = "7 days",
    trigger=None,
    max_files: int | None = None,
    late: str = "90 days",
) -> StreamingQuery:
    """Pair sale and label lines of the same invoice arriving within ``within``.

    Files may land out of order, as in a backfill: a line still finds its pairs if
    the lines landed so far, in the slower of both streams, arrived at most ``late``
    after it. Lines that land later than that can lose pairs, so load longer
    backfills with the batch job. State is kept for ``within`` plus ``late``.
    """
    sales = facts.usable_sales(L.sale_lines(line_stream(spark, sale_paths.landing, max_files=max_files)))
    s = sales.select("invoice", F.col("line_id").alias("sale_line_id"), F.col("arrived_at").alias("sale_at")).withWatermark("sale_at", late)
    lab = L.label_lines(line_stream(spark, label_landing, L.LABEL_LINE_SCHEMA, max_files=max_files)).select(
        F.col("invoice").alias("label_invoice"), F.col("line_id").alias("label_line_id"), "label", F.col("arrived_at").alias("label_at")
    ).withWatermark("label_at", late)
    cond = (
        (F.col("invoice") == F.col("label_invoice"))
        & (F.col("label_at") >= F.col("sale_at") - F.expr(f"INTERVAL {within}"))
        & (F.col("label_at") <= F.col("sale_at") + F.expr(f"INTERVAL {within}"))
    )
    pairs = s.join(lab, cond, "inner").select("invoice", "sale_line_id", "label_line_id", "label")
    with _disk_state(spark):
        return _append_files(pairs, sale_paths, trigger, "label_join")


def current_label_pairs(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output)


def start_late_daily_totals(spark: SparkSession, paths: StreamPaths, late_days: int = 30, trigger=None, max_files: int | None = None) -> StreamingQuery:
    """Sales per sale day, without the lines that arrive after the day has closed.

    A day closes ``late_days`` days after it ends (UTC). Whether a line is late
    depends on its own arrival only, so neither the size of the micro-batches nor
    a wrong date on another line changes a total. The state is one row per sale
    day; a row without a day keeps the latest arrival of all other lines.
    """
    lines = L.with_sale_fields(line_stream(spark, paths.landing, max_files=max_files))
    amount, day = V.exact_amount(F.col("sale_amount")), V.calendar_date(F.col("sale_date"))
    usable = ~L.is_header_by_prefix(F.col("value")) & (F.col("n_fields") >= L.FULL_SALE_FIELDS) & V.is_plain_decimal(F.col("sale_amount"))
    on_time = F.unix_micros("arrived_at") <= _closing(day, late_days)
    counted = lines.withColumn("sale_date", F.when(usable & on_time, day)).withColumn("amount", F.when(F.col("sale_date").isNotNull(), amount))
    totals = counted.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_lines"), agg.total_sales_expr().alias("total_sales"), F.max(F.unix_micros("arrived_at")).alias("latest")
    )
    with _small_state(spark):
        return _changelog(totals, paths, trigger, "late_daily_totals")


def _closing(day: Column, late_days: int) -> Column:
    """Microseconds since 1970 (UTC) at which a sale day closes."""
    return (F.unix_date(day).cast("long") + 1 + late_days) * 86_400_000_000


def current_daily_totals(spark: SparkSession, paths: StreamPaths, late_days: int = 30) -> DataFrame:
    """Totals per sale day; ``closed`` tells whether any line has arrived after the day closed."""
    totals = T.read_current(spark, paths.output, ["sale_date"])
    newest = totals.agg(F.max("latest").alias("newest"))
    closed = F.col("newest") > _closing(F.col("sale_date"), late_days)
    return totals.where(F.col("sale_date").isNotNull()).join(F.broadcast(newest)).select("sale_date", "n_lines", "total_sales", closed.alias("closed"))


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for queries started with the default trigger to finish, raising their errors."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
