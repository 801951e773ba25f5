"""Parsing trade lines: the golden case, time reading and the quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewind.functions.clock import plain_time, standard_trade_time
from tradewind.operators.parse import parse_lines, well_formed

UTC = dt.timezone.utc


def _lines(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")


def _ts(spark, fields, mode):
    lines = [f"1,{f},AAA,s,b,1,1" for f in fields]
    rows = parse_lines(_lines(spark, lines), "line", mode).orderBy("id").select(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("t")
    ).collect()
    return [r["t"] for r in rows]


# Time fields and the expected UTC times in standard and legacy reading.
TIME_CASES = [
    ("2017-08-16 12:05:00", "2017-08-16 12:05:00", "2017-01-16 00:05:00"),
    ("2017-08-16 00:05:00", "2017-08-16 00:05:00", "2017-01-16 00:05:00"),
    ("2017-08-16 15:35:45.123", "2017-08-16 15:35:45", "2017-01-16 15:35:45"),
    ("2017-8-6 5:03:04", "2017-08-06 05:03:04", "2017-01-06 05:03:04"),
    ("2017-02-30 10:00:00", None, "2017-01-30 10:00:00"),
    ("junk", None, None),
    ("2026-03-16 12:05:09", "2026-03-16 12:05:09", "2026-01-16 00:05:09"),
    ("2026-3-2 15:04:05.5", "2026-03-02 15:04:05", "2026-01-02 15:04:05"),
    ("2026-02-23 19:36:30Z", "2026-02-23 19:36:30", "2026-01-23 19:36:30"),
    ("  2026-02-23 01:02:03", "2026-02-23 01:02:03", "2026-01-23 01:02:03"),
    ("2026-02-23 24:00:00", None, "2026-01-24 00:00:00"),
    ("2026-02-23 10:00:60", None, "2026-01-23 10:01:00"),
    ("0000-01-01 00:00:00", None, None),
    ("N/A", None, None),
]


def test_standard_time(spark):
    got = _ts(spark, [c[0] for c in TIME_CASES], "standard")
    assert got == [c[1] for c in TIME_CASES]


def test_plain_times_are_read_by_a_cast_as_by_their_numbers(spark):
    plain = ["2026-03-29 02:30:00", "0001-01-01 00:00:00", "9999-12-31 23:59:59", "1582-10-10 12:00:00"]
    # Made up for the test: text of the same length that a cast alone would read as a time.
    other = ["+2026-3-12 09:00:00", "12026-3-12 09:00:00", "0000-01-01 00:00:00", "2026-03-02T09:00:00", "2026-3-2 9:00:00.12"]
    rows = spark.createDataFrame([(v,) for v in plain + other], "v string")
    read = rows.select("v", plain_time(F.col("v")).alias("cast"), standard_trade_time(F.col("v")).alias("numbers"))
    assert {r["v"] for r in read.where("cast IS NOT NULL").select("v").collect()} == set(plain)
    assert read.where("cast IS NOT NULL AND NOT cast <=> numbers").count() == 0


def test_legacy_time(spark):
    got = _ts(spark, [c[0] for c in TIME_CASES], "legacy")
    assert got == [c[2] for c in TIME_CASES]


def test_golden_lines(spark):
    lines = [
        "100,2017-08-16 15:35:45,AAA,BUYER,SELLER,10,100",
        "102,2017-08-16 15:35:45,BBB,BUYER,SELLER,8,10",
    ]
    rows = well_formed(parse_lines(_lines(spark, lines))).orderBy("trans_id").collect()
    assert rows[0].asDict() == {
        "trans_id": 100, "ts": dt.datetime(2017, 8, 16, 15, 35, 45), "stock": "AAA",
        "seller": "BUYER", "buyer": "SELLER", "price": 10.0, "volume": 100,
    }
    assert rows[1]["stock"] == "BBB" and rows[1]["price"] == 8.0


# Whole lines and the expected reason (None: well formed), with the stock kept.
LINE_CASES = [
    ("7,2017-08-16 15:35:45,A[A]A,s,b,1,1,extra", None, "AAA"),
    ("8,2017-08-16 15:35:45,,s,b,1,1", None, ""),
    ("9,2017-08-16 15:35:45,AAA", "too_few_fields", None),
    ("10,2017-08-16 15:35:45,AAA,s,b,abc,1", "bad_price", None),
    ("11,2017-08-16 15:35:45,AAA,s,b,1,5.0", "bad_volume", None),
    ('12,2017-08-16 15:35:45,AAA,"s,t",b,1,1', "bad_price", None),
    (None, "null_value", None),
    ("14,2017-08-16 15:35:45,AAA,s,b,1, 5", None, "AAA"),
    ("TX15,2017-08-16 15:35:45,AAA,s,b,1,1", "bad_trans_id", None),
    ("16,2017-08-16 15:35:45,AAA,s,b,NaN,1", "bad_price", None),
    ("17,2017-08-16 15:35:45,AAA,s,b,$5,1", "bad_price", None),
    ("18,2017-08-16 15:35:45,AAA,s,b,1.2.3,1", "bad_price", None),
    ("19,2017-08-16 15:35:45,AAA,s,b,1.234E+02,-3", None, "AAA"),
    ("[20,2017-08-16 15:35:45,AAA,s,b,-7.5,2]", None, "AAA"),
    ("", "too_few_fields", None),
    ("trans_id,time,stock,seller,buyer,price,volume", "bad_trans_id", None),
    ("21,N/A,LUK ,s,b,1,1", None, "LUK "),
    ("99999999999999999999,2017-08-16 15:35:45,AAA,s,b,1,1", "bad_trans_id", None),
    ("22,2017-08-16 15:35:45,AAA,s,b,1,", "bad_volume", None),
]


def test_line_reasons(spark):
    df = parse_lines(_lines(spark, [c[0] for c in LINE_CASES])).orderBy("id")
    rows = df.select("reason", "stock").collect()
    for (line, reason, stock), row in zip(LINE_CASES, rows):
        assert row["reason"] == reason, line
        if reason is None:
            assert row["stock"] == stock, line


def test_numbers_parse(spark):
    df = well_formed(parse_lines(_lines(spark, [
        "19,2017-08-16 15:35:45,AAA,s,b,1.234E+02,-3",
        " 23 ,2017-08-16 15:35:45,AAA,s,b, 4.5 , 548 ",
    ]))).orderBy("trans_id")
    rows = [(r["trans_id"], r["price"], r["volume"]) for r in df.collect()]
    assert rows == [(19, 123.4, -3), (23, 4.5, 548)]


def test_strict_fails_naming_the_line(spark):
    df = parse_lines(_lines(spark, ["1,2017-08-16 15:35:45,AAA,s,b,1,1", "bad line"]))
    with pytest.raises(Exception, match="bad line"):
        well_formed(df, strict=True).count()


def test_session_zone_does_not_move_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = parse_lines(_lines(spark, ["1,2017-08-16 15:35:45,AAA,s,b,1,1"]))
        seconds = df.select(F.unix_seconds("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == int(dt.datetime(2017, 8, 16, 15, 35, 45, tzinfo=UTC).timestamp())


def test_strict_job_names_the_record(spark, sf_small):
    from tradewind.plans import jobs

    with pytest.raises(Exception, match="malformed trade"):
        jobs.parse_trades(spark, sf_small, strict=True).count()
