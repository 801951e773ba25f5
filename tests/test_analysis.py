"""Jobs on members, prices, lateness and the change log equal their reference SQL and keep their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck_rows, duckdb_views, spark_rows
from tradewind.operators import changelog, lateness, members, prices, stats
from tradewind.plans import analysis, jobs
from tradewind.schemas import TRADE

PAIRS = [
    ("changelog_revisions", analysis.CHANGELOG_REVISIONS_SQL),
    ("daily_closing_prices", analysis.DAILY_CLOSING_PRICES_SQL),
    ("lateness_bound_losses", analysis.LATENESS_BOUND_LOSSES_SQL),
    ("member_daily_trading", analysis.MEMBER_DAILY_TRADING_SQL),
    ("round_trip_trades", analysis.ROUND_TRIP_TRADES_SQL),
    ("trade_history", analysis.TRADE_HISTORY_SQL),
    ("second_feed_price_check", analysis.SECOND_FEED_PRICE_CHECK_SQL),
    ("volume_against_usual", analysis.VOLUME_AGAINST_USUAL_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[name for name, _ in PAIRS])
def test_job_equals_reference_sql(spark, tables_dir, name, sql):
    got = spark_rows(getattr(analysis, name)(spark, tables_dir), digits=11)
    want = duck_rows(duckdb_views(tables_dir), sql, digits=11)
    assert got == want, diff(got, want)


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def _trades(spark, *rows):
    """Trades of (trans_id, ts, stock, seller, buyer, price, volume)."""
    return spark.createDataFrame(list(rows), TRADE)


def test_revisions_of_a_resent_key(spark):
    values = "aaabbaacca"
    log = [("k", value, offset, _at(1, minute=offset)) for offset, value in enumerate(values)] + [("other", "a", 3, _at(2))]
    messages = spark.createDataFrame(log, "key string, value string, offset long, timestamp timestamp")
    want = [("k", 1, "a", 0), ("k", 2, "b", 3), ("k", 3, "a", 5), ("k", 4, "c", 7), ("k", 5, "a", 9)]
    for stretch in (1, 2, 3, 1_000):  # however the offsets are cut, the revisions are the same
        found = changelog.message_revisions(messages, stretch).where("key = 'k'").orderBy("revision").collect()
        assert [tuple(r) for r in found] == [(k, n, v, _at(1, minute=m)) for k, n, v, m in want]

    resent = spark.createDataFrame([("k", "a", 50, _at(9)), ("other", "a", 51, _at(9))], messages.schema)
    assert changelog.message_revisions(messages.unionByName(resent)).count() == 6
    assert changelog.message_revisions(messages.limit(0)).count() == 0


def test_last_revision_is_the_current_message(spark, sf_small):
    revisions = analysis.changelog_revisions(spark, sf_small)
    last = revisions.groupBy("key").agg(F.max_by("value", "revision").alias("value"))
    assert spark_rows(last) == spark_rows(jobs.changelog_latest_per_key(spark, sf_small))


def test_closing_prices_skip_days_without_trades(spark):
    rows = [
        (1, _at(1, 9), "A", "s", "b", 1.0, 1), (2, _at(1, 9), "A", "s", "b", 2.0, 1), (2, _at(1, 9), "A", "s", "b", 1.5, 1),
        (3, _at(5, 9), "A", "s", "b", 3.0, 1), (4, _at(6, 9), "A", "s", "b", 0.0, 1), (5, _at(7, 9), "A", "s", "b", 5.0, 1),
        (6, _at(1, 9), None, "s", "b", -4.0, 1), (7, None, "A", "s", "b", 9.0, 1),
    ]
    once = prices.closing_prices(_trades(spark, *rows))
    day = lambda d: dt.date(2026, 3, d)
    assert {tuple(r) for r in once.collect()} == {
        ("A", day(1), 2.0, None, None), ("A", day(5), 3.0, 2.0, 0.5), ("A", day(6), 0.0, 3.0, -1.0),
        ("A", day(7), 5.0, 0.0, None), (None, day(1), -4.0, None, None),
    }
    assert spark_rows(prices.closing_prices(_trades(spark, *rows, *rows))) == spark_rows(once)


def test_main_price_is_found_hours_and_days_back(spark):
    main = _trades(
        spark, (1, _at(1, 9, 10), "A", "s", "b", 1.0, 1), (2, _at(1, 9, 20), "A", "s", "b", 2.0, 1),
        (2, _at(1, 9, 20), "A", "s", "b", 4.0, 1), (3, _at(3, 8, 0), "A", "s", "b", 5.0, 1), (4, _at(1, 1), "B", "s", "b", 0.0, 1),
    )
    own = _trades(spark, *[
        (i, at, stock, "s", "b", 6.0, 1)
        for i, (at, stock) in enumerate([(_at(1, 9, 9), "A"), (_at(1, 9, 20), "A"), (_at(1, 10), "A"), (_at(3, 7), "A"), (_at(3, 8), "A"), (_at(9), "B"), (_at(9), "C"), (None, "A")])
    ])
    found = prices.with_main_price(own.unionByName(own), main)
    want = {0: (None, None, None), 1: (_at(1, 9, 20), 4.0, 0.5), 2: (_at(1, 9, 20), 4.0, 0.5), 3: (_at(1, 9, 20), 4.0, 0.5),
            4: (_at(3, 8), 5.0, 0.2), 5: (_at(1, 1), 0.0, None), 6: (None, None, None)}
    assert found.count() == 14
    assert {r["trans_id"]: (r["main_ts"], r["main_price"], r["deviation"] and round(r["deviation"], 9)) for r in found.collect()} == want
    again = prices.with_main_price(own.unionByName(own), main.unionByName(main))
    assert spark_rows(again) == spark_rows(found)


def test_waits_start_at_the_end_of_the_window(spark):
    trades = spark.createDataFrame(
        [(_at(1, 9, 30), 10, _at(1, 9, 31)), (_at(1, 9, 30), 20, _at(1, 10)), (_at(1, 9), 30, _at(1, 10, 59)), (_at(1, 9), -5, _at(1, 11)), (None, 9, _at(1))],
        "ts timestamp, volume long, timestamp timestamp",
    )
    found = lateness.lateness_losses(trades).orderBy("wait_hours").collect()
    assert [tuple(r) for r in found] == [(0, 1, 10, 3, 45), (1, 2, 50, 1, -5), (2, 1, -5, 0, 0)]
    assert lateness.lateness_losses(trades.limit(0)).count() == 0


def test_lateness_law(spark, sf_small):
    rows = analysis.lateness_bound_losses(spark, sf_small).orderBy("wait_hours").collect()
    timed, so_far = jobs.parse_trades(spark, sf_small).where("ts IS NOT NULL").count(), 0
    for row in rows:
        so_far += row["trades"]
        assert row["lost_trades"] + so_far == timed


def test_net_volumes_of_a_stock_and_day_cancel_out(spark, tables_dir):
    trading = analysis.member_daily_trading(spark, tables_dir)
    assert trading.groupBy("trade_day", "stock").agg(F.sum("net_volume").alias("net")).where("net <> 0").count() == 0


def test_round_trips_have_mirror_rows(spark):
    rows = [
        (1, _at(1), "A", "x", "y", 2.0, 10), (2, _at(1), "A", "y", "x", 3.0, 4), (2, _at(1), "A", "y", "x", 3.0, 4),  # a copy
        (3, _at(1), "A", "z", "z", 1.0, 5), (4, _at(2), "A", "x", "y", 1.0, 1), (5, _at(1), None, "y", "x", 1.0, 1),
        (6, _at(1), None, "x", "y", 1.0, -2), (7, None, "A", "q", "q", 1.0, 1),
    ]
    found = members.round_trips(members.distinct_trades(_trades(spark, *rows)))
    day = dt.date(2026, 3, 1)
    assert {tuple(r) for r in found.collect()} == {
        (day, "A", "x", "y", 10, 20.0, 4, 12.0), (day, "A", "y", "x", 4, 12.0, 10, 20.0), (day, "A", "z", "z", 5, 5.0, 5, 5.0),
        (day, None, "x", "y", -2, -2.0, 1, 1.0), (day, None, "y", "x", 1, 1.0, -2, -2.0),
    }


def test_history_counts_every_input_row(spark, tables_dir):
    history = analysis.trade_history(spark, tables_dir)
    inputs = [jobs.tables.trade_archive(spark, tables_dir), jobs.parse_trades(spark, tables_dir), jobs.parse_drop_lines(spark, tables_dir)]
    assert history.agg(F.sum("copies")).first()[0] == sum(rows.count() for rows in inputs)


def test_usual_volume_takes_the_same_hour_of_any_day(spark):
    hourly = lambda *rows: stats.hourly_stats(_trades(spark, *[(i, at, stock, "s", "b", 1.0, volume) for i, (at, stock, volume) in enumerate(rows)]))
    live = hourly((_at(9, 14), "A", 30), (_at(9, 15), "A", 5), (_at(9, 14), "B", 1))
    past = hourly((_at(1, 14), "A", 10), (_at(2, 14), "A", 20), (_at(2, 16), "A", 99), (_at(1, 14), "B", 0), (_at(1, 14), None, 7))
    found = {(r["stock"], r["window_start"].hour): tuple(r)[3:] for r in stats.against_usual(live, past).collect()}
    assert found == {("A", 14): (2, 15.0, 2.0), ("A", 15): (0, None, None), ("B", 14): (1, 0.0, None)}
