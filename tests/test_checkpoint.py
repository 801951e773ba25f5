"""Statistics read from a checkpoint, and revisions found while the stream runs."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tests.compare import spark_rows
from tradewind.schemas import RECORD
from tradewind.sources.topic import record_files_stream
from tradewind.streaming import jobs, saved_stats
from tradewind.streaming.stats import capture_batches, drain, stats_stream, trades_stream

# Made-up trades for the test: (time, stock, price, volume), one list per micro-batch.
BATCHES = [
    [("09:10:00", "A", 5, 10), ("09:20:00", "", 7, 1)],
    [("09:30:00", "A", 4, 3), ("10:00:00", "A", 9, 2)],
    [("09:59:59", "A", 6, -5), ("10:10:00", "", 1, 1), ("09:00:00", "", 8, 1)],
]


def _land(spark, landing: str, batches: list[int]) -> None:
    for b in batches:
        lines = [f"{10 * b + i},2026-03-02 {at},{stock},s,b,{price},{volume}" for i, (at, stock, price, volume) in enumerate(BATCHES[b])]
        rows = [(None, line.encode(), "t", 0, 10 * b + i, dt.datetime(2026, 3, 2, 12), 0) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{landing}/day={b}")
        for name in os.listdir(f"{landing}/day={b}"):
            os.utime(f"{landing}/day={b}/{name}", (time.time() - 100 + b,) * 2)


def _contents(folder: str) -> dict[str, bytes]:
    paths = [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names]
    return {path: open(path, "rb").read() for path in paths}


@pytest.mark.parametrize("store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"])
def test_saved_totals_equal_each_batch_and_change_nothing(spark, work_dir, store):
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, f"org.apache.spark.sql.execution.streaming.state.{store}")
    try:
        _land(spark, f"{work_dir}/landing", [0, 1])
        snapshots = jobs.complete_snapshots(record_files_stream(spark, f"{work_dir}/landing", 1), work_dir)
        before = _contents(f"{work_dir}/checkpoint")
        for batch in (0, 1):
            expected = snapshots.where(f"batch_id = {batch}").drop("batch_id")
            assert spark_rows(saved_stats(spark, f"{work_dir}/checkpoint", batch).drop("trades")) == spark_rows(expected)
        assert saved_stats(spark, f"{work_dir}/checkpoint").count() == 3
        assert _contents(f"{work_dir}/checkpoint") == before

        # The query goes on from its checkpoint as if nothing had read it.
        _land(spark, f"{work_dir}/landing", [2])
        snapshots = jobs.complete_snapshots(record_files_stream(spark, f"{work_dir}/landing", 1), work_dir)
        last = saved_stats(spark, f"{work_dir}/checkpoint").drop("trades")
        assert spark_rows(last) == spark_rows(snapshots.where("batch_id = 2").drop("batch_id"))
        assert {tuple(r)[3:] for r in last.where("stock = 'A'").collect()} == {(4.0, 6.0, 8), (9.0, 9.0, 2)}
    finally:
        spark.conf.unset(key)


def test_totals_of_a_query_with_a_lateness_bound(spark, work_dir):
    _land(spark, f"{work_dir}/landing", [0, 1])
    trades = trades_stream(record_files_stream(spark, f"{work_dir}/landing", 1))
    drain([capture_batches(stats_stream(trades, lateness="6 hours"), f"{work_dir}/out", f"{work_dir}/checkpoint", "update")])
    found = saved_stats(spark, f"{work_dir}/checkpoint").where("stock = 'A'").orderBy("window_start").collect()
    assert [(r["window_start"].hour, r["window_end"].hour, r["volume"]) for r in found] == [(9, 10, 13), (10, 11, 2)]


def test_a_checkpoint_without_an_aggregate_is_refused(spark, work_dir):
    _land(spark, f"{work_dir}/landing", [0])
    jobs.ingest_records(record_files_stream(spark, f"{work_dir}/landing", 1), work_dir)
    with pytest.raises(Exception):
        saved_stats(spark, f"{work_dir}/checkpoint")


def test_each_batch_writes_the_windows_it_revises(spark, work_dir):
    _land(spark, f"{work_dir}/landing", [0, 1, 2])
    revised = jobs.late_trade_revision(record_files_stream(spark, f"{work_dir}/landing", 1), work_dir)
    nine = dt.datetime(2026, 3, 2, 9)
    columns = ["batch_id", "stock", "window_start", "prev_min_price", "prev_max_price", "prev_volume",
               "min_price", "max_price", "volume", "late_trades"]
    assert {tuple(r) for r in revised.select(*columns).collect()} == {
        (1, "A", nine, 5.0, 5.0, 10, 4.0, 5.0, 13, 1),
        (2, "A", nine, 4.0, 5.0, 13, 4.0, 6.0, 8, 1),
        (2, "", nine, 7.0, 7.0, 1, 7.0, 8.0, 2, 1),
    }


def test_running_statistics_save_only_what_a_batch_changed(spark, work_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    assert spark.conf.get(key, None) is None
    _land(spark, f"{work_dir}/landing", [0, 1, 2])
    records = record_files_stream(spark, f"{work_dir}/landing", 1)
    revised = jobs.late_trade_revision(records, f"{work_dir}/revision")
    updates = jobs.incremental_updates(records, f"{work_dir}/update")
    assert (revised.count(), updates.count()) == (3, 7)
    for run in ("revision", "update"):
        saved = {os.path.splitext(path)[1] for path in _contents(f"{work_dir}/{run}/checkpoint/state/0/0")}
        assert ".changelog" in saved and ".delta" not in saved
    assert spark.conf.get(key, None) is None
