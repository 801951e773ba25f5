"""Streaming: per-batch outputs, late trades, copies, restart and the application."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tradewind.schemas import RECORD
from tradewind.sinks.report_store import ParquetReportStore
from tradewind.sinks.topic import TopicTarget
from tradewind.sources.archive import read_archive
from tradewind.sources.topic import record_files_stream
from tradewind.streaming import jobs
from tradewind.streaming.app import TradeApp
from tradewind.streaming.stats import dedupe_records

# Made-up trades for the test, one list per micro-batch: (time, stock, price, volume).
BATCHES = [
    [("15:35:45", "AAA", "10", "100"), ("15:35:45", "BBB", "8", "10")],
    [("20:00:00", "AAA", "15", "80")],
    [("20:30:00", "AAA", "16", "5")],
    [("15:50:45", "BBB", "2", "400")],
]


def _records(batch_no: int, offset0: int):
    rows = []
    publish = dt.datetime(2017, 8, 16 + batch_no, 23, 0)
    for i, (t, stock, price, volume) in enumerate(BATCHES[batch_no]):
        line = f"{offset0 + i},2017-08-16 {t},{stock},s,b,{price},{volume}"
        rows.append((None, line.encode(), "trades", 0, offset0 + i, publish, 0))
    return rows


def _land(spark, landing: str, batches: list[int], copies: bool = True) -> None:
    """Write each batch as one Parquet file, with rising modification times."""
    for b in batches:
        rows = _records(b, 10 * b)
        if b == 0 and copies:
            rows.append(rows[0])  # a record stored twice
            rows.append((None, b"not a trade", "trades", 0, 9, rows[0][5], 0))
        target = os.path.join(landing, f"day={b}")
        spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(target)
        stamp = time.time() - 100 + b
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (stamp, stamp))


@pytest.fixture()
def landing(spark, work_dir):
    path = os.path.join(work_dir, "landing")
    _land(spark, path, [0, 1, 2, 3])
    return path


def _once(spark, landing):
    """The landed records as a stream, without the copy in them."""
    return dedupe_records(record_files_stream(spark, landing, 1), "1 day")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_update_output_per_batch(spark, landing, work_dir):
    out = jobs.incremental_updates(_once(spark, landing), os.path.join(work_dir, "u"))
    got = _rows(out.select("batch_id", "stock", F.hour("window_start").alias("h"), "min_price",
                           "max_price", "volume"), ["batch_id", "stock", "h", "min_price", "max_price", "volume"])
    assert got == [
        (0, "AAA", 15, 10.0, 10.0, 100), (0, "BBB", 15, 8.0, 8.0, 10),
        (1, "AAA", 20, 15.0, 15.0, 80),
        (2, "AAA", 20, 15.0, 16.0, 85),
        (3, "BBB", 15, 2.0, 8.0, 410),
    ]


def test_complete_output_per_batch(spark, landing, work_dir):
    out = jobs.complete_snapshots(_once(spark, landing), os.path.join(work_dir, "c"))
    counts = dict(_rows(out.groupBy("batch_id").count(), ["batch_id", "count"]))
    assert [counts[b] for b in range(4)] == [2, 3, 3, 3]


def test_late_revisions(spark, landing, work_dir):
    out = jobs.late_trade_revision(_once(spark, landing), os.path.join(work_dir, "l"))
    got = _rows(out, ["batch_id", "stock", "prev_volume", "volume", "late_trades"])
    assert got == [(2, "AAA", 80, 85, 1), (3, "BBB", 10, 410, 1)]


def _app(spark, landing, work_dir, mode="kafka", store=None):
    return TradeApp(
        output_mode=mode,
        archive_path=os.path.join(work_dir, "archive"),
        checkpoint_root=os.path.join(work_dir, "checkpoints"),
        records=record_files_stream(spark, landing, 1),
        topic=TopicTarget(path=os.path.join(work_dir, "topic")),
        report_store=store,
        quarantine_path=os.path.join(work_dir, "quarantine"),
        dedupe_within="1 day",
    )


def test_app_restart_equals_unbroken_run(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    _land(spark, landing, [0, 1])
    jobs.run_app(_app(spark, landing, work_dir))
    _land(spark, landing, [2, 3])
    jobs.run_app(_app(spark, landing, work_dir))
    final = _rows(jobs.app_changelog(spark, os.path.join(work_dir, "topic")), ["key", "value"])
    assert final == [
        ("AAA 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|AAA|10.0|10.0|100"),
        ("AAA 2017-08-16 20:00:00.0 2017-08-16 21:00:00.0", "20|AAA|15.0|16.0|85"),
        ("BBB 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|BBB|2.0|8.0|410"),
    ]
    archive = read_archive(spark, os.path.join(work_dir, "archive"))
    assert archive.count() == 5
    archived = {r["stock"]: r["v"] for r in archive.where("ts IS NOT NULL").groupBy("stock")
                .agg(F.sum("volume").alias("v")).collect()}
    published = {}
    for _, value in final:
        _, stock, _, _, volume = value.split("|")
        published[stock] = published.get(stock, 0) + int(volume)
    assert archived == published
    assert sorted(os.listdir(os.path.join(work_dir, "archive"))) == ["_spark_metadata", "stock=AAA", "stock=BBB"]
    quarantine = spark.read.parquet(os.path.join(work_dir, "quarantine"))
    assert _rows(quarantine, ["offset", "reason"]) == [(9, "too_few_fields")]


def test_archive_takes_its_own_larger_batches(spark, landing, work_dir):
    app = _app(spark, landing, work_dir)
    app.archive_input = record_files_stream(spark, landing, max_bytes_per_trigger=1 << 30)
    jobs.run_app(app)
    archive = read_archive(spark, os.path.join(work_dir, "archive"))
    assert len(archive.inputFiles()) == archive.select("stock").distinct().count() == 2
    assert archive.count() == 5
    assert len([d for d in os.listdir(os.path.join(work_dir, "topic")) if d.startswith("batch_id=")]) >= 4
    assert spark.read.parquet(os.path.join(work_dir, "quarantine")).count() == 1


def test_app_report_mode(spark, landing, work_dir):
    path = os.path.join(work_dir, "report")
    from decimal import Decimal

    rows = spark.createDataFrame([(15, "AAA", Decimal(0), Decimal(0), 1), (3, "OLD", Decimal(1), None, None)],
                                 "Hour tinyint, Stock string, Min decimal(10,6), Max decimal(10,6), Volume int")
    store = ParquetReportStore.create(spark, path, rows)
    jobs.run_app(_app(spark, landing, work_dir, "JDBC", store))
    got = _rows(store.read(), ["Hour", "Stock", "Volume"])
    assert got == [(3, "OLD", None), (15, "AAA", 100), (15, "BBB", 410), (20, "AAA", 85)]


def test_unknown_mode_starts_nothing(spark, landing, work_dir):
    app = _app(spark, landing, work_dir, "console")
    with pytest.raises(ValueError, match="unknown output mode"):
        app.run()
    assert not os.path.exists(os.path.join(work_dir, "checkpoints"))
    assert spark.streams.active == []


def test_report_mode_restart_equals_unbroken_run(spark, work_dir):
    from decimal import Decimal

    def run(folder, parts):
        landing = os.path.join(folder, "landing")
        rows = spark.createDataFrame([(15, "AAA", Decimal(0), Decimal(0), 1)],
                                     "Hour tinyint, Stock string, Min decimal(10,6), Max decimal(10,6), Volume int")
        store = ParquetReportStore.create(spark, os.path.join(folder, "report"), rows)
        for part in parts:
            _land(spark, landing, part)
            jobs.run_app(_app(spark, landing, folder, "jdbc", store))
        return _rows(store.read(), ["Hour", "Stock", "Min", "Max", "Volume"])

    unbroken = run(os.path.join(work_dir, "a"), [[0, 1, 2, 3]])
    restarted = run(os.path.join(work_dir, "b"), [[0, 1], [2, 3]])
    assert restarted == unbroken


def test_continuous_run_serves_until_stopped(spark, landing, work_dir):
    import threading

    app = _app(spark, landing, work_dir)
    app.processing_time = "1 second"
    runner = threading.Thread(target=app.run, kwargs={"drain_input": False})
    runner.start()
    deadline = time.time() + 120
    while len(app.queries) < 3 and time.time() < deadline:
        time.sleep(0.5)
    app.process_all_available()
    app.stop()
    runner.join(timeout=60)
    assert not runner.is_alive()
    final = _rows(jobs.app_changelog(spark, os.path.join(work_dir, "topic")), ["key", "value"])
    assert ("BBB 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|BBB|2.0|8.0|410") in final


class _FailingStore:
    """A report store whose writes fail, to show a failed sink stops the application."""

    def upsert(self, incoming, guard=True):
        raise RuntimeError("report write failed")


def test_failed_sink_stops_every_query(spark, landing, work_dir):
    app = _app(spark, landing, work_dir, "jdbc", _FailingStore())
    with pytest.raises(Exception, match="report write failed"):
        app.run()
    assert all(not q.isActive for q in app.queries)


def test_lateness_bound_drops_late_trades(spark, work_dir):
    landing = os.path.join(work_dir, "live")
    _land(spark, landing, [0, 1, 2, 3], copies=False)
    out = jobs.incremental_updates(record_files_stream(spark, landing, 1), os.path.join(work_dir, "w"),
                                   lateness="1 hour")
    got = _rows(out.select("batch_id", "stock", "volume"), ["batch_id", "stock", "volume"])
    # The 15:50 BBB trade arrives after trades of 20:30 were seen: too late by more than an hour.
    assert got == [(0, "AAA", 100), (0, "BBB", 10), (1, "AAA", 80), (2, "AAA", 85)]


def test_lateness_with_dump_dedupe_is_rejected(spark, landing, work_dir):
    app = _app(spark, landing, work_dir)
    app.lateness = "1 hour"
    with pytest.raises(ValueError, match="one watermark"):
        app.run()


@pytest.fixture()
def late_landing(spark, work_dir):
    """A made-up feed: a malformed record, and a trade published ten days before the newest one, in an old file that lands last."""
    path = os.path.join(work_dir, "late")
    newest = dt.datetime(2017, 8, 26, 23, 0)
    files = [
        (b"1,2017-08-26 15:00:00,AAA,s,b,10,100", newest, 0),
        (b"not a trade", newest, 0),
        (b"2,2017-08-16 15:00:00,AAA,s,b,9,7", newest - dt.timedelta(days=10), 20 * 86400),
    ]

    def land(numbers):
        for i in numbers:
            line, published, age = files[i]
            target = os.path.join(path, f"day={i}")
            spark.createDataFrame([(None, line, "trades", 0, i, published, 0)], RECORD).coalesce(1).write.parquet(target)
            for f in os.listdir(target):
                os.utime(os.path.join(target, f), (time.time() - age,) * 2)

    land([0, 1])
    return path, lambda: land([2])


def test_trades_published_late_are_kept_everywhere(spark, late_landing, work_dir):
    path, land_old_file = late_landing
    for part in range(2):
        if part:
            land_old_file()
        stream = lambda: record_files_stream(spark, path, 1)
        archive = jobs.archive_trade_stream(stream(), os.path.join(work_dir, "a"))
        messages = jobs.changelog_trade_stream(stream(), os.path.join(work_dir, "c"))
        updates = jobs.report_trade_stream(stream(), _Collected(), os.path.join(work_dir, "r"))
    assert _rows(archive, ["trans_id"]) == [(1,), (2,)]
    assert _rows(messages, ["value"]) == [("15|AAA|10.0|10.0|100",), ("15|AAA|9.0|9.0|7",)]
    assert updates == [7]
    for job in "acr":
        quarantine = spark.read.parquet(os.path.join(work_dir, job, "quarantine"))
        assert _rows(quarantine, ["offset", "reason"]) == [(1, "too_few_fields")]


class _Collected:
    """A report store that only remembers the volumes it is given."""

    def __init__(self):
        self.volumes = []

    def upsert(self, incoming, guard=True):
        self.volumes += [r["Volume"] for r in incoming.collect()]

    def read(self):
        return self.volumes


def test_app_needs_a_quarantine(spark, landing, work_dir):
    app = _app(spark, landing, work_dir)
    app.quarantine_path = None
    with pytest.raises(ValueError, match="quarantine path"):
        app.run()
