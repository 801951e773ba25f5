"""Plan checks: no Python in the plans, the expected shuffles, pruning at the scan."""

from __future__ import annotations

import os

from tradewind.plans import jobs
from tradewind.sinks.archive import write_archive
from tradewind.sources.archive import read_archive_stock
from tradewind.sources.topic import records_in_range


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, node: str) -> int:
    return plan.count(node)


def test_no_python_in_batch_plans(spark, sf_small):
    for name in ["parse_trades", "hourly_stock_stats", "changelog_messages", "report_rows",
                 "changelog_to_report", "hourly_stats_from_drops", "changelog_archive_reconciliation"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_flagship_shuffles_twice(spark, sf_small):
    df = jobs.hourly_stock_stats(spark, sf_small)
    plan = _plan(df)
    # One shuffle drops record copies (keyed by record id), one groups by
    # (stock, window) after a partial aggregate.
    assert _count(plan, "Exchange hashpartitioning") == 2, plan
    assert "SortAggregate" not in plan
    assert "partial_min" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.hourly_stock_stats(spark, sf_small))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in \
        jobs.hourly_stock_stats(spark, sf_small)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "timestampType" not in plan


def test_stock_read_prunes_partitions(spark, sf_small, work_dir):
    path = os.path.join(work_dir, "archive")
    write_archive(jobs.tables.trade_archive(spark, sf_small), path)
    df = read_archive_stock(spark, path, "0417")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(stock" in plan and "= 0417)" in plan


def test_stock_read_of_a_flat_table_filters_in_the_scan(spark, sf_small):
    df = read_archive_stock(spark, f"{sf_small}/trade_archive.parquet", "0417")
    assert "PushedFilters: [IsNotNull(stock), EqualTo(stock,0417)]" in _plan(df)


def test_offset_ranges_filter_in_the_scan(spark, sf_small):
    records = jobs.tables.trade_messages(spark, sf_small)
    df = records_in_range(records, {0: 10, 1: 5}, {0: 20})
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")  # names all filters
    plan = df._jdf.queryExecution().explainString(formatted)
    plan = plan[plan.index("PushedFilters") :].splitlines()[0]
    assert "GreaterThanOrEqual(offset,10)" in plan and "LessThan(offset,20)" in plan
    found = {(r["partition"], r["offset"]) for r in df.select("partition", "offset").collect()}
    every = {(r["partition"], r["offset"]) for r in records.select("partition", "offset").collect()}
    assert found == {(p, o) for p, o in every if not (p == 0 and not 10 <= o < 20) and not (p == 1 and o < 5)}
