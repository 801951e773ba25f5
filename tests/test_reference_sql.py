"""Every batch job equals its reference SQL (DuckDB) on the small and odd data."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck_rows, duckdb_views, spark_rows
from tradewind.plans import jobs
from tradewind.sinks.report_store import ParquetReportStore

PAIRS = [
    ("read_trade_topic", jobs.READ_TRADE_TOPIC_SQL),
    ("decode_payloads", jobs.DECODED_PAYLOADS_SQL),
    ("parse_trades", jobs.PARSED_TRADES_SQL),
    ("parse_trades_legacy", jobs.PARSED_TRADES_LEGACY_SQL),
    ("malformed_trade_records", jobs.MALFORMED_TRADE_RECORDS_SQL),
    ("tumbling_window", jobs.TUMBLING_WINDOW_SQL),
    ("hourly_stock_stats", jobs.HOURLY_STOCK_STATS_SQL),
    ("hourly_stock_stats_legacy", jobs.HOURLY_STOCK_STATS_LEGACY_SQL),
    ("stock_stats_by_duration", jobs.STOCK_STATS_BY_QUARTER_HOUR_SQL),
    ("hourly_stats_from_archive", jobs.HOURLY_STATS_FROM_ARCHIVE_SQL),
    ("hourly_stats_backfill_and_live", jobs.HOURLY_STATS_BACKFILL_AND_LIVE_SQL),
    ("changelog_messages", jobs.CHANGELOG_MESSAGES_SQL),
    ("changelog_messages_legacy", jobs.CHANGELOG_MESSAGES_LEGACY_SQL),
    ("changelog_latest_per_key", jobs.CHANGELOG_LATEST_PER_KEY_SQL),
    ("changelog_to_stats", jobs.CHANGELOG_TO_STATS_SQL),
    ("changelog_to_report", jobs.CHANGELOG_TO_REPORT_SQL),
    ("report_rows", jobs.REPORT_ROWS_SQL),
    ("report_rows_legacy", jobs.REPORT_ROWS_LEGACY_SQL),
    ("report_reconciliation", jobs.REPORT_RECONCILIATION_SQL),
    ("changelog_archive_reconciliation", jobs.CHANGELOG_ARCHIVE_RECONCILIATION_SQL),
    ("read_trade_file_drops", jobs.READ_TRADE_FILE_DROPS_SQL),
    ("parse_drop_lines", jobs.PARSED_DROP_LINES_SQL),
    ("malformed_drop_lines", jobs.MALFORMED_DROP_LINES_SQL),
    ("hourly_stats_from_drops", jobs.HOURLY_STATS_FROM_DROPS_SQL),
    ("quarantine_reason_counts", jobs.QUARANTINE_REASON_COUNTS_SQL),
    ("republished_trades", jobs.REPUBLISHED_TRADES_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_equals_reference_sql(spark, tables_dir, name, sql):
    con = duckdb_views(tables_dir)
    got = spark_rows(getattr(jobs, name)(spark, tables_dir))
    want = duck_rows(con, sql)
    assert got == want, diff(got, want)


def test_upsert_jobs_equal_reference_sql(spark, sf_small, work_dir):
    con = duckdb_views(sf_small)
    for name, sql in [
        ("report_upsert", jobs.REPORT_UPSERT_SQL),
        ("changelog_report_upsert", jobs.CHANGELOG_REPORT_UPSERT_SQL),
        ("rebuild_report_from_archive", jobs.REBUILT_REPORT_FROM_ARCHIVE_SQL),
    ]:
        store = os.path.join(work_dir, name)
        ParquetReportStore.create(spark, store, jobs.tables.hour_report(spark, sf_small))
        got = spark_rows(getattr(jobs, name)(spark, sf_small, store))
        want = duck_rows(con, sql)
        assert got == want, name + "\n" + diff(got, want)
        again = spark_rows(getattr(jobs, name)(spark, sf_small, store))
        assert again == got, f"{name} is not idempotent"


def test_topic_ranges_partition_the_topic(spark, sf_small):
    whole = jobs.read_trade_topic(spark, sf_small)
    bounds = {r["partition"]: r["m"] for r in whole.groupBy("partition").agg(
        ((jobs.F.min("offset") + jobs.F.max("offset")) / 2).cast("long").alias("m")).collect()}
    first = jobs.read_trade_topic(spark, sf_small, "earliest", bounds)
    second = jobs.read_trade_topic(spark, sf_small, bounds, "latest")
    assert first.count() + second.count() == whole.count()
    assert first.unionByName(second).exceptAll(whole).count() == 0
    assert jobs.read_trade_topic(spark, sf_small, "latest").count() == 0
    only_one = jobs.read_trade_topic(spark, sf_small, {0: bounds[0]})
    assert only_one.count() == whole.count() - first.where("partition = 0").count()
