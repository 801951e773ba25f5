"""Upserts into the stored report: replace wholly, never add, newest window wins."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tradewind.schemas import REPORT
from tradewind.sinks.report_store import ParquetReportStore, jdbc_upsert_sql


def _incoming(spark, ws, volume, stock="AAA", hour=15):
    return spark.createDataFrame(
        [(hour, stock, Decimal("1.000000"), Decimal("2.000000"), volume, ws)],
        "Hour tinyint, Stock string, Min decimal(10,6), Max decimal(10,6), Volume int, WindowStart timestamp",
    )


def _store(spark, work_dir, rows=()):
    path = os.path.join(work_dir, "report")
    return ParquetReportStore.create(spark, path, spark.createDataFrame(list(rows), REPORT))


def _volume(store, stock="AAA", hour=15):
    rows = store.read().where(f"Stock = '{stock}' AND Hour = {hour}").collect()
    assert len(rows) == 1
    return rows[0]["Volume"]


def test_key_collision_keeps_newest_day(spark, work_dir):
    store = _store(spark, work_dir)
    day16 = dt.datetime(2017, 8, 16, 15)
    day17 = dt.datetime(2017, 8, 17, 15)
    for ws, staged, stored in [(day16, 100, 100), (day16, 180, 180), (day17, 7, 7), (day16, 181, 7)]:
        for _ in range(2):
            store.upsert(_incoming(spark, ws, staged))
            assert _volume(store) == stored


def test_last_write_wins_without_guard(spark, work_dir):
    store = _store(spark, work_dir)
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 17, 15), 7), guard=False)
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 181), guard=False)
    assert _volume(store) == 181


def test_stored_rows_kept_and_replaced_wholly(spark, work_dir):
    store = _store(spark, work_dir, [
        (15, "AAA", Decimal("5.000000"), None, None),
        (3, "keep ", Decimal("1.500000"), None, 99),
        (3, "KEEP", Decimal("1.500000"), Decimal("1.600000"), 98),
    ])
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 10))
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 4), 11, stock="NEW", hour=4))
    rows = sorted(tuple(r) for r in store.read().collect())
    assert rows == [
        (3, "KEEP", Decimal("1.500000"), Decimal("1.600000"), 98),
        (3, "keep ", Decimal("1.500000"), None, 99),
        (4, "NEW", Decimal("1.000000"), Decimal("2.000000"), 11),
        (15, "AAA", Decimal("1.000000"), Decimal("2.000000"), 10),
    ]


def test_merge_sql_text():
    ansi = jdbc_upsert_sql("sales.report", "sales.report_staging")
    assert ansi.startswith('MERGE INTO "sales"."report" t USING "sales"."report_staging" s ON t."Stock" = s."Stock"')
    assert 'WHEN MATCHED AND (t."WindowStart" IS NULL OR s."WindowStart" >= t."WindowStart") THEN' in ansi
    assert "WindowStart" not in jdbc_upsert_sql("report", "report_staging", guard=False)


def test_mysql_upsert_names_only_tables_that_exist():
    plain = jdbc_upsert_sql("report", "report_staging", "mysql", guard=False)
    assert plain == (
        "INSERT INTO `report` (`Hour`, `Stock`, `Min`, `Max`, `Volume`) "
        "SELECT s.`Hour`, s.`Stock`, s.`Min`, s.`Max`, s.`Volume` FROM `report_staging` s "
        "ON DUPLICATE KEY UPDATE `Min` = s.`Min`, `Max` = s.`Max`, `Volume` = s.`Volume`"
    )
    guarded = jdbc_upsert_sql("report", "report_staging", "mysql")
    newer = "`report`.`WindowStart` IS NULL OR s.`WindowStart` >= `report`.`WindowStart`"
    assert f"`Min` = IF({newer}, s.`Min`, `report`.`Min`)" in guarded
    assert guarded.endswith(f"`WindowStart` = IF({newer}, s.`WindowStart`, `report`.`WindowStart`)")
    assert " t." not in guarded


def test_versions_and_failed_write(spark, work_dir):
    store = _store(spark, work_dir, [(1, "X", Decimal("1.000000"), None, 5)])
    for v in range(4):
        store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 10 + v))
    names = sorted(os.listdir(store.path))
    # Readers may still hold replaced versions, so all stay for now.
    assert names == [f"v{n:08d}" for n in range(5)]
    os.makedirs(os.path.join(store.path, "v00000005"))  # an uncommitted version
    assert _volume(store) == 13
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 20))
    assert _volume(store) == 20 and "v00000006" in os.listdir(store.path)


def test_failed_upsert_keeps_current_version(spark, work_dir):
    store = _store(spark, work_dir, [(15, "AAA", Decimal("1.000000"), None, 5)])
    bad = spark.createDataFrame([(15, "AAA", 99999.0, 1.0, 1)], "Hour tinyint, Stock string, Min double, Max double, Volume int") \
        .selectExpr("Hour", "Stock", "CAST(raise_error('write failed') AS decimal(10,6)) AS Min",
                    "CAST(Max AS decimal(10,6)) AS Max", "Volume")
    with pytest.raises(Exception, match="write failed"):
        store.upsert(bad)
    assert sorted(os.listdir(store.path)) == ["v00000000"]
    assert _volume(store) == 5


def test_a_reader_outlives_later_upserts(spark, work_dir):
    rows = spark.createDataFrame([(3, "AAA", Decimal("1.5"), Decimal("2.5"), 10)], REPORT)
    store = ParquetReportStore.create(spark, os.path.join(work_dir, "held"), rows)
    held = store.read()
    for _ in range(4):
        store.upsert(rows)
    assert held.count() == 1
    store.keep_seconds = 0
    store.upsert(rows)
    assert len(store._versions()) == 1 and store.read().count() == 1


def test_an_upsert_writes_only_the_hours_it_touches(spark, work_dir):
    store = _store(spark, work_dir, [(hour, "AAA", Decimal("1.5"), None, hour) for hour in range(24)])
    files = lambda version: sorted(f for f in os.listdir(os.path.join(store.path, version)) if f.startswith("part="))
    assert len(files("v00000000")) == 24
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 100))
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 3), 7, stock="NEW", hour=3))
    assert files("v00000001") == ["part=15"] and files("v00000002") == ["part=3"]
    assert store.read().count() == 25 and _volume(store) == 100 and _volume(store, "NEW", 3) == 7 and _volume(store, hour=3) == 3
    again = ParquetReportStore(spark, store.path)  # another process finds the same report
    assert again.read().exceptAll(store.read()).count() == 0 and again.read().count() == 25
    store.upsert(_incoming(spark, None, 1).limit(0))
    assert len(os.listdir(store.path)) == 3


def test_replaced_parts_go_and_parts_in_use_stay(spark, work_dir):
    store = _store(spark, work_dir, [(3, "AAA", Decimal("1.5"), None, 3), (15, "AAA", Decimal("1.5"), None, 15)])
    store.keep_seconds = 0
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 100))
    assert [f for f in os.listdir(os.path.join(store.path, "v00000000")) if f.startswith("part=")] == ["part=3"]
    assert _volume(store, hour=3) == 3
    other = ParquetReportStore(spark, store.path, keep_seconds=0)
    other.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 3), 8, hour=3))
    assert os.path.isdir(os.path.join(store.path, "v00000000", "part=3"))  # not written by this object
    assert _volume(store, hour=3) == 8


def test_a_version_without_its_list_does_not_count(spark, work_dir):
    store = _store(spark, work_dir, [(15, "AAA", Decimal("1.5"), None, 15)])
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 100))
    os.remove(os.path.join(store.path, "v00000001", "_parts.json"))  # as after a stop just before the commit
    assert _volume(store) == 15
    store.upsert(_incoming(spark, dt.datetime(2017, 8, 16, 15), 101))
    assert _volume(store) == 101
