"""Statistics, change-log messages and report rows on small made-up trades."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradewind.operators.changelog import changelog_messages, latest_per_key, messages_to_stats
from tradewind.operators.parse import parse_lines, well_formed
from tradewind.operators.report import report_rows
from tradewind.operators.stats import hourly_stats, merge_stats, window_stats

GOLDEN = [
    "100,2017-08-16 15:35:45,AAA,BUYER,SELLER,10,100",
    "102,2017-08-16 15:35:45,BBB,BUYER,SELLER,8,10",
    "103,2017-08-16 15:45:45,AAA,BUYER,SELLER,15,80",
    "104,2017-08-16 15:50:45,BBB,BUYER,SELLER,2,400",
]


def _trades(spark, lines, mode="standard"):
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    return well_formed(parse_lines(df, "line", mode))


def _messages(spark, lines, mode):
    msgs = changelog_messages(hourly_stats(_trades(spark, lines, mode)))
    return sorted((r["key"], r["value"]) for r in msgs.collect())


def test_golden_messages_standard(spark):
    assert _messages(spark, GOLDEN, "standard") == [
        ("AAA 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|AAA|10.0|15.0|180"),
        ("BBB 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|BBB|2.0|8.0|410"),
    ]


def test_golden_messages_legacy(spark):
    assert _messages(spark, GOLDEN, "legacy") == [
        ("AAA 2017-01-16 15:00:00.0 2017-01-16 16:00:00.0", "15|AAA|10.0|15.0|180"),
        ("BBB 2017-01-16 15:00:00.0 2017-01-16 16:00:00.0", "15|BBB|2.0|8.0|410"),
    ]


def test_price_text(spark):
    lines = [
        "1,2017-08-16 01:00:00,X,s,b,12.34,1",
        "2,2017-08-16 02:00:00,X,s,b,10000000,1",
        "3,2017-08-16 03:00:00,X,s,b,0.0001,1",
        "4,2017-08-16 04:00:00,,s,b,0.001,1",
    ]
    values = sorted(v for _, v in _messages(spark, lines, "standard"))
    assert values == ["1|X|12.34|12.34|1", "2|X|1.0E7|1.0E7|1", "3|X|1.0E-4|1.0E-4|1", "4||0.001|0.001|1"]


def test_window_boundaries_and_null_time(spark):
    lines = [
        "1,2017-08-16 20:00:00,A,s,b,1,1",
        "2,2017-08-16 19:59:59,A,s,b,2,2",
        "3,junk,A,s,b,3,4",
    ]
    rows = sorted(
        (r["window_start"].hour, r["volume"]) for r in hourly_stats(_trades(spark, lines)).collect()
    )
    assert rows == [(19, 2), (20, 1)]


def test_codes_compare_exactly(spark):
    lines = [f"{i},2017-08-16 10:00:00,{code},s,b,1,1" for i, code in enumerate(["abc", "ABC ", "ABC", "ABC"])]
    rows = {r["stock"]: r["volume"] for r in hourly_stats(_trades(spark, lines)).collect()}
    assert rows == {"abc": 1, "ABC ": 1, "ABC": 2}


def test_finer_windows_roll_up(spark, sf_small):
    from tradewind.plans import jobs

    fine = jobs.stock_stats_by_duration(spark, sf_small, 900)
    coarse = jobs.stock_stats_by_duration(spark, sf_small, 3600)
    rolled = fine.withColumn("window_start", F.date_trunc("hour", "window_start")).groupBy(
        "stock", "window_start").agg(F.min("min_price").alias("a"), F.max("max_price").alias("b"),
                                     F.sum("volume").alias("c"))
    expect = coarse.select("stock", "window_start", F.col("min_price").alias("a"),
                           F.col("max_price").alias("b"), F.col("volume").alias("c"))
    assert rolled.exceptAll(expect).count() == 0 and expect.exceptAll(rolled).count() == 0
    hourly = jobs.hourly_stock_stats(spark, sf_small)
    assert coarse.exceptAll(hourly).count() == 0 and hourly.exceptAll(coarse).count() == 0


def test_merge_equals_union(spark):
    a = _trades(spark, GOLDEN[:2])
    b = _trades(spark, GOLDEN[2:])
    merged = merge_stats(hourly_stats(a), hourly_stats(b))
    whole = hourly_stats(a.unionByName(b))
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_report_latest_window_wins(spark):
    lines = [
        "1,2017-08-16 15:10:00,AAA,s,b,10,100",
        "2,2017-08-17 15:10:00,AAA,s,b,7,7",
        "3,2017-08-15 15:10:00,AAA,s,b,1,1000",
        "4,2017-08-16 16:10:00,AAA,s,b,2.0000005,3",
    ]
    rows = sorted(tuple(r) for r in report_rows(hourly_stats(_trades(spark, lines))).collect())
    assert rows == [
        (15, "AAA", Decimal("7.000000"), Decimal("7.000000"), 7),
        (16, "AAA", Decimal("2.000001"), Decimal("2.000001"), 3),
    ]


def test_report_overflow_fails(spark):
    lines = ["1,2017-08-16 15:10:00,AAA,s,b,12345.5,1"]
    with pytest.raises(Exception, match="decimal"):
        report_rows(hourly_stats(_trades(spark, lines))).collect()
    lines = ["1,2017-08-16 15:10:00,AAA,s,b,1,3000000000"]
    with pytest.raises(Exception, match="int"):
        report_rows(hourly_stats(_trades(spark, lines))).collect()


def test_messages_round_trip(spark, sf_small):
    from tradewind.plans import jobs

    msgs = jobs.changelog_messages(spark, sf_small)
    back = changelog_messages(messages_to_stats(msgs))
    assert msgs.exceptAll(back).count() == 0 and back.exceptAll(msgs).count() == 0


def test_latest_per_key_takes_greatest_offset(spark):
    df = spark.createDataFrame(
        [("k", "v1", 1), ("k", "v3", 3), ("k", "v2", 2), ("j", "w", 9), ("j", "w", 9)],
        "key string, value string, offset long",
    )
    assert sorted(tuple(r) for r in latest_per_key(df).collect()) == [("j", "w"), ("k", "v3")]


def test_messages_to_stats_rejects_bad_values(spark):
    good = ("AAA 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|AAA|10.0|15.0|180")
    df = spark.createDataFrame([
        good,
        ("BBB 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "14|BBB|1.0|2.0|3"),
        ("CCC 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|CCX|1.0|2.0|3"),
        ("DDD 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|DDD|x|2.0|3"),
        ("EEE 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|EEE|1.0|2.0"),
        ("LUK  2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|LUK |1.0|2.0|3"),
    ], "key string, value string")
    rows = sorted(r["stock"] for r in messages_to_stats(df).collect())
    assert rows == ["AAA", "LUK "]


def test_counted_stats(spark):
    rows = window_stats(_trades(spark, GOLDEN), 3600, with_count=True).collect()
    assert sorted((r["stock"], r["trades"]) for r in rows) == [("AAA", 2), ("BBB", 2)]


def test_legacy_merges_months(spark):
    lines = ["1,2026-02-16 15:10:00,A,s,b,1,1", "2,2026-03-16 15:20:00,A,s,b,2,2",
             "3,2026-03-16 12:20:00,A,s,b,3,4"]
    rows = sorted((r["window_start"], r["volume"]) for r in hourly_stats(_trades(spark, lines, "legacy")).collect())
    assert rows == [(dt.datetime(2026, 1, 16, 0, 0), 4), (dt.datetime(2026, 1, 16, 15, 0), 3)]


def test_messages_render_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _messages(spark, GOLDEN, "standard")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == ("AAA 2017-08-16 15:00:00.0 2017-08-16 16:00:00.0", "15|AAA|10.0|15.0|180")


def test_legacy_volume_law(spark, sf_small):
    from tradewind.operators.parse import parse_records
    from tradewind.plans import jobs, tables
    from tradewind.sources.topic import distinct_records

    records = distinct_records(tables.trade_messages(spark, sf_small), ["value"])
    ids = ["topic", "partition", "offset"]
    std = parse_records(records, "standard").where("reason IS NULL").select(*ids, F.col("ts").alias("s"), "volume")
    leg = parse_records(records, "legacy").where("reason IS NULL").select(*ids, F.col("ts").alias("l"))
    both = std.join(leg, ids)
    only_legacy = both.where("l IS NOT NULL AND s IS NULL").agg(F.sum("volume")).first()[0] or 0
    only_standard = both.where("s IS NOT NULL AND l IS NULL").agg(F.sum("volume")).first()[0] or 0
    standard_total = jobs.hourly_stock_stats(spark, sf_small).agg(F.sum("volume")).first()[0]
    legacy_total = jobs.hourly_stock_stats_legacy(spark, sf_small).agg(F.sum("volume")).first()[0]
    assert legacy_total == standard_total + only_legacy - only_standard
    legacy = jobs.hourly_stock_stats_legacy(spark, sf_small)
    assert legacy.where(F.month("window_start") != 1).count() == 0
    assert legacy.where(F.hour("window_start") == 12).count() == 0


def test_message_times_are_utc_where_the_session_zone_skips_an_hour(spark):
    from pyspark.sql import functions as F

    from tradewind.functions import utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2026-03-08 02:00 UTC; that clock time does not exist in New York.
        row = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(1772935200))).alias("text")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["text"] == "2026-03-08 02:00:00"
