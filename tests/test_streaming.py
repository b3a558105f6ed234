"""Streaming jobs on small invented deliveries, with stops between arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from decanter.plans import batch
from decanter.streaming import jobs
from tests.compare import spark_rows

UTC = dt.timezone.utc


def _line(invoice: str, day: str, city: str, category: str, amount: str, point: str = "") -> str:
    fields = [""] * 24
    fields[0], fields[1], fields[5], fields[7], fields[11], fields[22] = invoice, day, city, point, category, amount
    return ",".join(fields)


# Invented deliveries: (arrival, lines). The third file re-sends INV-2 and
# corrects INV-3; the fourth holds a header, a short line and a quoted comma.
DELIVERIES = [
    (dt.datetime(2020, 1, 3, 9, tzinfo=UTC), [_line("INV-1", "01/01/2020", "Alden", "IMPORTED VODKA", "10.00", "POINT (-93.5 41.5)"),
                                              _line("INV-2", "01/02/2020", "Alden", "SPICED RUM", "5.50")]),
    (dt.datetime(2020, 1, 10, 9, tzinfo=UTC), [_line("INV-3", "01/08/2020", "Brook", "CANADIAN WHISKIES", "7.25")]),
    (dt.datetime(2020, 2, 20, 9, tzinfo=UTC), [_line("INV-2", "01/02/2020", "Alden", "SPICED RUM", "5.50"),
                                               _line("INV-3", "01/08/2020", "Brook", "CANADIAN WHISKIES", "9.25"),
                                               _line("INV-4", "02/18/2020", "Alden", "WHISKEY LIQUEUR", "-2.00")]),
    (dt.datetime(2020, 2, 27, 9, tzinfo=UTC), ["Invoice/Item Number,Sale Date", "INV-5,02/25", 'INV-6,02/26/2020,,"a, b",,Brook' + "," * 18 + "1.00"]),
]


def _land(landing: str, deliveries, first_id: int = 0, first_file: int = 0) -> int:
    os.makedirs(landing, exist_ok=True)
    line_id = first_id
    for n, (arrived, values) in enumerate(deliveries, start=first_file):
        rows = {
            "line_id": list(range(line_id, line_id + len(values))),
            "file_name": [f"drop/{n:03d}.csv"] * len(values),
            "line_no": list(range(1, len(values) + 1)),
            "arrived_at": [arrived.replace(tzinfo=None)] * len(values),
            "value": values,
        }
        line_id += len(values)
        path = os.path.join(landing, f"delivery-{n:04d}.parquet")
        pq.write_table(pa.table(rows, schema=pa.schema([
            ("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int64()),
            ("arrived_at", pa.timestamp("us")), ("value", pa.string())])), path)
        os.utime(path, (arrived.timestamp(), arrived.timestamp()))
    return line_id


@pytest.fixture()
def paths(scratch_dir):
    return jobs.StreamPaths(*(os.path.join(scratch_dir, p) for p in ("landing", "out", "ck")))


def _all_lines_dir(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.read.parquet(os.path.join(scratch_dir, "landing")).write.parquet(os.path.join(folder, "liquor_csv.parquet"))
    return folder


@pytest.mark.parametrize(
    "start, current, batch_job",
    [
        (jobs.start_family_counts, jobs.current_family_counts, batch.family_counts),
        (jobs.start_word_counts, jobs.current_word_counts, batch.word_counts),
        (jobs.start_top_words, jobs.current_top_words, batch.top_words),
        (jobs.start_city_month_summary, jobs.current_city_month_summary, batch.city_month_summary),
        (jobs.start_sales_ingest, jobs.current_sales, batch.read_sales),
    ],
)
def test_restart_between_deliveries_equals_batch(spark, paths, scratch_dir, start, current, batch_job):
    next_id = _land(paths.landing, DELIVERIES[:2])
    jobs.run_to_end(start(spark, paths, max_files=1))
    _land(paths.landing, DELIVERIES[2:], first_id=next_id, first_file=2)
    jobs.run_to_end(start(spark, paths, max_files=1))
    jobs.run_to_end(start(spark, paths, max_files=1))
    expected = batch_job(spark, _all_lines_dir(spark, scratch_dir))
    assert spark_rows(current(spark, paths).select(*expected.columns)) == spark_rows(expected)


def test_dedupe_passes_first_delivery_only(spark, paths):
    _land(paths.landing, DELIVERIES)
    jobs.run_to_end(jobs.start_invoice_dedupe(spark, paths, max_files=1))
    got = {r.invoice: r.line_id for r in jobs.current_first_lines(spark, paths).collect()}
    assert got == {"INV-1": 0, "INV-2": 1, "INV-3": 2, "INV-4": 5, "INV-5": 7, "INV-6": 8}


@pytest.mark.parametrize("zone, max_files", [("UTC", 1), ("America/Chicago", 1), ("UTC", 50)])
def test_late_line_is_dropped_after_its_day_closed(spark, paths, zone, max_files):
    arrivals = [
        (dt.datetime(2020, 3, 2, tzinfo=UTC), [_line("A", "03/01/2020", "X", "RUM", "1.00"), _line("F", "01/01/2099", "X", "RUM", "3.00")]),
        (dt.datetime(2020, 4, 1, tzinfo=UTC), [_line("B", "03/01/2020", "X", "RUM", "2.00")]),
        (dt.datetime(2020, 4, 2, tzinfo=UTC), [_line("C", "04/01/2020", "X", "RUM", "4.00"), _line("D", "03/01/2020", "X", "RUM", "16.00")]),
    ]
    _land(paths.landing, arrivals)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        jobs.run_to_end(jobs.start_late_daily_totals(spark, paths, max_files=max_files))
        got = {str(r.sale_date): (r.total_sales, r.n_lines, r.closed) for r in jobs.current_daily_totals(spark, paths).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2020-03-01": (3.0, 2, True), "2020-04-01": (4.0, 1, False), "2099-01-01": (3.0, 1, False)}


def test_files_out_of_arrival_order_count(spark, paths):
    _land(paths.landing, DELIVERIES[2:3])
    jobs.run_to_end(jobs.start_hourly_family_counts(spark, paths))
    _land(paths.landing, DELIVERIES[:2], first_file=5)
    jobs.run_to_end(jobs.start_hourly_family_counts(spark, paths))
    assert jobs.current_hourly_family_counts(spark, paths).agg({"n": "sum"}).first()[0] == 6


def test_validation_of_a_clean_feed(spark, paths):
    _land(paths.landing, DELIVERIES[:1])
    jobs.run_to_end(jobs.start_validation(spark, paths))
    assert sorted(map(tuple, jobs.current_validation(spark, paths).collect())) == [(0, None), (1, None)]


def test_dedupe_state_on_disk_store(spark, paths):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        _land(paths.landing, DELIVERIES)
        jobs.run_to_end(jobs.start_invoice_dedupe(spark, paths, max_files=2))
    finally:
        spark.conf.set(key, before)
    got = {r.invoice: r.line_id for r in jobs.current_first_lines(spark, paths).collect()}
    assert got == {"INV-1": 0, "INV-2": 1, "INV-3": 2, "INV-4": 5, "INV-5": 7, "INV-6": 8}


@pytest.mark.parametrize(
    "start, current, batch_job",
    [(jobs.start_family_counts, jobs.current_family_counts, batch.family_counts), (jobs.start_top_words, jobs.current_top_words, batch.top_words)],
)
def test_a_batch_killed_after_its_write_counts_once(spark, paths, scratch_dir, monkeypatch, start, current, batch_job):
    """The write of the second micro-batch is done, but the job ends before Spark records it."""
    _land(paths.landing, DELIVERIES)
    write = jobs.T.write_batch_partition

    def killed(df, path, batch_id):
        write(df, path, batch_id)
        if batch_id == 1:
            raise RuntimeError("killed after the write")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.T, "write_batch_partition", killed)
        with pytest.raises(Exception, match="killed"):
            jobs.run_to_end(start(spark, paths, max_files=1))
    jobs.run_to_end(start(spark, paths, max_files=1))
    assert spark_rows(current(spark, paths)) == spark_rows(batch_job(spark, _all_lines_dir(spark, scratch_dir)))


def test_backfilled_files_keep_their_label_pairs(spark, paths, scratch_dir):
    labels = os.path.join(scratch_dir, "labels")
    day = lambda n: dt.datetime(2020, 5, 1, tzinfo=UTC) + dt.timedelta(days=n)
    _land(paths.landing, [(day(n), [_line(f"S{n}", "05/01/2020", "X", "RUM", "1.00")]) for n in (0, 20, 40)])
    _land(labels, [(day(n), [f"S{n}\tRum", f"L{n}\tRum"]) for n in (1, 21, 41)] + [(day(2), ["S0\tRum"])])
    jobs.run_to_end(jobs.start_label_join(spark, paths, labels, max_files=1))
    # Sales of the labels L1 and L21 land weeks after later files.
    _land(paths.landing, [(day(n), [_line(f"L{n}", "05/01/2020", "X", "RUM", "1.00")]) for n in (1, 21)], first_id=100, first_file=9)
    _land(labels, [(day(1), ["S0\tVodka"])], first_id=100, first_file=9)
    jobs.run_to_end(jobs.start_label_join(spark, paths, labels, max_files=1))
    pairs = sorted((r.invoice, r.label) for r in jobs.current_label_pairs(spark, paths).collect())
    assert pairs == [("L1", "Rum"), ("L21", "Rum"), ("S0", "Rum"), ("S0", "Vodka")]


def test_a_backlog_of_small_files_is_one_micro_batch(spark, paths):
    _land(paths.landing, DELIVERIES[:1] * 60)
    jobs.run_to_end(jobs.start_family_counts(spark, paths))
    assert {r.family: r.n for r in jobs.current_family_counts(spark, paths).collect()} == {"VODKA": 60, "RUM": 60}
    assert [r.batch_id for r in jobs.T.read_batches(spark, paths.output).select("batch_id").distinct().collect()] == [0]


def test_dedupe_keeps_its_state_on_disk_and_the_session_as_it_was(spark, paths):
    before = {key: spark.conf.get(key, None) for key in jobs.DISK_STATE}
    _land(paths.landing, DELIVERIES)
    jobs.run_to_end(jobs.start_invoice_dedupe(spark, paths))
    assert {key: spark.conf.get(key, None) for key in jobs.DISK_STATE} == before
    files = [name for _, _, names in os.walk(os.path.join(paths.checkpoint, "state")) for name in names]
    assert any(name.endswith(".changelog") for name in files)


@pytest.mark.parametrize(
    "start, state",
    [
        (jobs.start_family_counts, "state/0"),
        (jobs.start_top_words, "state/0"),
        (jobs.start_hourly_family_counts, "state/0"),
        (jobs.start_city_month_summary, "summary/state/0"),
        (jobs.start_word_counts, "state/0"),
        (jobs.start_late_daily_totals, "state/0"),
    ],
)
def test_small_state_has_few_partitions(spark, paths, start, state):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    _land(paths.landing, DELIVERIES[:1])
    try:
        spark.conf.set(key, "40")
        jobs.run_to_end(start(spark, paths))
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    partitions = [name for name in os.listdir(os.path.join(paths.checkpoint, state)) if name.isdigit()]
    assert len(partitions) == jobs.SMALL_STATE_PARTITIONS


@pytest.mark.parametrize("start", [jobs.start_validation, jobs.start_sales_ingest])
def test_a_backlog_without_state_is_one_micro_batch(spark, paths, start):
    _land(paths.landing, DELIVERIES[:1] * 60)
    jobs.run_to_end(start(spark, paths))
    assert [name for name in os.listdir(os.path.join(paths.checkpoint, "commits")) if name.isdigit()] == ["0"]
