"""Archive layout: one directory per stock, few files, every row kept."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tradewind.schemas import TRADE
from tradewind.sinks.archive import archive_stream, hot_stocks, stream_files, write_archive
from tradewind.sources.archive import read_archive, read_archive_stock
from tradewind.streaming.stats import drain


def _rows():
    ts = dt.datetime(2026, 1, 5, 10)
    rows = [(i, ts, "HOT", "s", "b", 1.0, 1) for i in range(50)]
    rows += [(100, ts, "0417", "s", "b", 2.0, 2), (101, None, "abc", "s", "b", 3.0, 3),
             (102, ts, "ABC ", "s", "b", 4.0, 4), (103, ts, "ABC", "s", "b", 5.0, 5),
             (104, ts, None, "s", "b", 6.0, 6), (104, ts, None, "s", "b", 6.0, 6),
             (105, ts, "ABC.B", "s", "b", -1.0, -7)]
    return rows


def _files(path: str, stock_dir: str) -> list[str]:
    d = os.path.join(path, stock_dir)
    return [f for f in os.listdir(d) if f.endswith(".parquet")]


def test_archive_round_trip_and_layout(spark, work_dir):
    df = spark.createDataFrame(_rows(), TRADE)
    path = os.path.join(work_dir, "archive")
    write_archive(df, path, rows_per_file=20)
    back = read_archive(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # 50 rows of one stock at 20 rows per file: spread over up to three tasks
    # and files, not all in one.
    assert 2 <= len(_files(path, "stock=HOT")) <= 3
    assert len(_files(path, "stock=0417")) == 1
    assert back.where("stock = '0417'").count() == 1
    assert back.where("stock IS NULL").count() == 2


def test_one_stock_read(spark, work_dir):
    df = spark.createDataFrame(_rows(), TRADE)
    path = os.path.join(work_dir, "archive")
    write_archive(df, path)
    codes = [r["stock"] for r in df.select("stock").distinct().collect() if r["stock"] is not None]
    total = sum(read_archive_stock(spark, path, c).count() for c in codes)
    assert total + read_archive(spark, path).where("stock IS NULL").count() == df.count()
    assert read_archive_stock(spark, path, "ABC ").count() == 1
    assert read_archive_stock(spark, path, "abc").collect()[0]["ts"] is None


def _market(spark):
    """A third of all trades in one stock, the rest in many small ones."""
    ts = dt.datetime(2026, 1, 5, 10)
    rows = [(i, ts, "HOT" if i % 3 == 0 else f"S{i % 50}", "s", "b", 1.0, i) for i in range(3_000)]
    return spark.createDataFrame(rows + [(9_000, ts, None, "s", "b", 1.0, 1)], TRADE)


def test_the_sketch_finds_the_stocks_that_need_more_files(spark):
    market = _market(spark)
    assert [tuple(r) for r in hot_stocks(market, 300).collect()] == [("HOT", 4)]
    assert hot_stocks(market, 5_000).count() == 0 and hot_stocks(market.limit(0), 10).count() == 0
    nameless = market.withColumn("stock", F.when(F.col("volume") % 2 == 0, F.lit(""))).select(*market.columns)
    assert [tuple(r) for r in hot_stocks(nameless, 1_000).collect()] == [("", 4)]


def test_a_hot_stock_is_split_and_small_ones_keep_one_file(spark, work_dir):
    market = _market(spark)
    write_archive(market, os.path.join(work_dir, "batch"), rows_per_file=300)
    market.coalesce(1).write.parquet(os.path.join(work_dir, "landing"))
    stream = spark.readStream.schema(TRADE).parquet(os.path.join(work_dir, "landing"))
    files = stream_files(market, tasks=8)
    assert files == {"HOT": 3}
    drain([archive_stream(stream, os.path.join(work_dir, "stream"), os.path.join(work_dir, "ck"), {"availableNow": True}, files_per_stock=files)])
    for name, most in (("batch", 4), ("stream", 3)):
        path = os.path.join(work_dir, name)
        assert 2 <= len(_files(path, "stock=HOT")) <= most
        assert {len(_files(path, d)) for d in os.listdir(path) if d.startswith("stock=S")} == {1}
        back = read_archive(spark, path)
        assert back.exceptAll(market).count() == 0 and back.count() == market.count()
