"""Streaming jobs: run a query over a stream until its input is drained.

Each job takes a streaming DataFrame (from ``tradewind.sources``) and a work
folder for its sink and checkpoints, drains the available input with
``availableNow`` (respecting the source's per-batch cap), and returns what
the sink holds as a batch DataFrame. Rerunning a job with the same work
folder resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.render import message_key, message_value
from tradewind.operators.changelog import changelog_messages
from tradewind.plans.jobs import (
    DROP_TRADES_SQL,
    MESSAGES_SELECT_SQL,
    STANDARD_TIME_SQL,
    hourly_stats_sql,
    parsed_lines_sql,
    upsert_select_sql,
)
from tradewind.schemas import DROP_LINE, RECORD, STATS
from tradewind.sinks.report_store import ParquetReportStore
from tradewind.sinks.topic import TopicTarget, last_message_per_key
from tradewind.operators.parse import well_formed
from tradewind.session import large_state
from tradewind.sources.archive import read_archive
from tradewind.sources.topic import RECORD_ID
from tradewind.streaming.app import TradeApp
from tradewind.streaming.checkpoint import saved_stats
from tradewind.streaming.stats import (
    capture_batches,
    drain,
    parsed_stream,
    quarantine_stream,
    read_captured,
    revise_batches,
    stats_stream,
    trades_stream,
)

COUNTED_STATS = T.StructType(STATS.fields + [T.StructField("trades", T.LongType())])
# A window's values before and after the trades that came late.
REVISION = T.StructType(
    STATS.fields[:2]
    + [T.StructField(f"prev_{f.name}", f.dataType) for f in STATS.fields[3:]]
    + STATS.fields[3:]
    + [T.StructField("late_trades", T.LongType())]
)


def _running_stats(records: DataFrame, work_dir: str, output_mode: str, time_mode: str,
                   lateness: str | None = None) -> DataFrame:
    spark = records.sparkSession
    out = f"{work_dir}/batches"
    q = capture_batches(
        stats_stream(trades_stream(records, time_mode),
                     with_count=True, lateness=lateness),
        out, f"{work_dir}/checkpoint", output_mode,
    )
    drain([q])
    return read_captured(spark, out, COUNTED_STATS)


def complete_snapshots(records: DataFrame, work_dir: str, time_mode: str = "standard") -> DataFrame:
    """After every micro-batch, every (stock, hour) group's running statistics."""
    return _running_stats(records, work_dir, "complete", time_mode).drop("trades")


def incremental_updates(records: DataFrame, work_dir: str, time_mode: str = "standard",
                        with_count: bool = False, lateness: str | None = None) -> DataFrame:
    """After every micro-batch, only the groups it touched, with cumulative values.

    With ``lateness``, trades later than the bound are dropped.
    """
    rows = _running_stats(records, work_dir, "update", time_mode, lateness)
    return rows if with_count else rows.drop("trades")


def late_trade_revision(records: DataFrame, work_dir: str) -> DataFrame:
    """Windows that a later micro-batch revised, with values before and after.

    Each micro-batch writes its own revisions as it runs.
    """
    stats = stats_stream(trades_stream(records), with_count=True)
    drain([revise_batches(stats, work_dir, f"{work_dir}/checkpoint")])
    return read_captured(records.sparkSession, f"{work_dir}/revisions", REVISION)


def changelog_batches(records: DataFrame, work_dir: str, time_mode: str = "standard") -> DataFrame:
    """The text messages a full-snapshot change-log sink publishes after each batch."""
    snaps = complete_snapshots(records, work_dir, time_mode)
    c = F.col
    return snaps.select(
        "batch_id",
        message_key(c("stock"), c("window_start"), c("window_end")).alias("key"),
        message_value(c("stock"), c("window_start"), c("min_price"), c("max_price"), c("volume")).alias("value"),
    )


def _trades_and_quarantine(records: DataFrame, work_dir: str, time_mode: str = "standard"):
    """Typed trades of the stream, and a started query that sets malformed records aside."""
    parsed = parsed_stream(records, time_mode)
    quarantine = quarantine_stream(parsed, RECORD_ID, f"{work_dir}/quarantine", f"{work_dir}/quarantine_checkpoint",
                                   {"availableNow": True})
    return well_formed(parsed), quarantine


def archive_trade_stream(records: DataFrame, work_dir: str, time_mode: str = "standard") -> DataFrame:
    """Append every parsed trade to a Parquet archive by stock; return the archive."""
    from tradewind.sinks.archive import archive_stream

    spark = records.sparkSession
    archive = f"{work_dir}/archive"
    trades, quarantine = _trades_and_quarantine(records, work_dir, time_mode)
    q = archive_stream(trades, archive, f"{work_dir}/checkpoint", {"availableNow": True})
    drain([q, quarantine])
    return read_archive(spark, archive)


def changelog_trade_stream(records: DataFrame, work_dir: str, time_mode: str = "standard") -> DataFrame:
    """Publish running hourly statistics as a change log; return the last message per key."""
    from tradewind.sinks.topic import publish_stream

    spark = records.sparkSession
    target = TopicTarget(path=f"{work_dir}/topic")
    trades, quarantine = _trades_and_quarantine(records, work_dir, time_mode)
    q = publish_stream(changelog_messages(stats_stream(trades)),
                       target, f"{work_dir}/checkpoint", "complete", {"availableNow": True})
    drain([q, quarantine])
    return last_message_per_key(spark, target.path)


def report_trade_stream(records: DataFrame, store: ParquetReportStore, work_dir: str,
                        guard: bool = True) -> DataFrame:
    """Upsert each batch's touched groups into the stored report; return the report."""
    from tradewind.streaming.app import report_upsert_batches

    trades, quarantine = _trades_and_quarantine(records, work_dir)
    writer = (
        stats_stream(trades).writeStream
        .foreachBatch(report_upsert_batches(store, guard))
        .outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    with large_state(records.sparkSession):
        q = writer.start()
    drain([q, quarantine])
    return store.read()


def run_app(app: TradeApp) -> None:
    """Run the application until its available input is drained."""
    app.run(drain_input=True)


def checkpoint_totals(spark: SparkSession, checkpoint_root: str, batch_id: int | None = None) -> DataFrame:
    """The hourly statistics that a stopped change-log application left in its checkpoints."""
    return saved_stats(spark, f"{checkpoint_root}/changelog", batch_id)


def app_changelog(spark: SparkSession, topic_path: str) -> DataFrame:
    """The last message per key that the application published to a topic folder."""
    return last_message_per_key(spark, topic_path)


def ingest_records(records: DataFrame, work_dir: str) -> DataFrame:
    """Ingest topic records batch by batch into the work folder; return how many each batch held."""
    spark = records.sparkSession
    out = f"{work_dir}/records"
    drain([capture_batches(records, out, f"{work_dir}/checkpoint", "append")])
    return read_captured(spark, out, RECORD).groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))


def ingest_landed_files(lines: DataFrame, work_dir: str) -> DataFrame:
    """Ingest landed files batch by batch; return files and lines per batch.

    Each batch's lines are kept in the work folder, one folder per batch, and
    counted there: ``files`` distinct file names and ``lines`` rows.
    """
    spark = lines.sparkSession
    out = f"{work_dir}/lines"
    q = capture_batches(lines.select("file_name", "line_no", "line"), out,
                        f"{work_dir}/checkpoint", "append")
    drain([q])
    schema = T.StructType([f for f in DROP_LINE.fields if f.name != "file_mtime"])
    landed = read_captured(spark, out, schema)
    return landed.groupBy("batch_id").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the streaming jobs over a feed of one micro-batch
# per UTC publish day. A group's values after batch d are those of all its
# trades published on day d or before.
# --------------------------------------------------------------------------

_DAY_FEED_SQL = """WITH
records AS (
  SELECT * FROM trade_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
record_lines AS (
  SELECT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS batch_day,
         decode(value) AS line
  FROM records
),""" + parsed_lines_sql("record_lines", 'topic, "partition", "offset", batch_day', STANDARD_TIME_SQL) + """,
day_trades AS (
  SELECT batch_day, ts, stock, price, volume FROM parsed WHERE reason IS NULL AND ts IS NOT NULL
),
days AS (SELECT DISTINCT batch_day FROM record_lines),
snapshots AS (
  SELECT d.batch_day, t.stock, date_trunc('hour', t.ts) AS window_start,
         date_trunc('hour', t.ts) + INTERVAL 1 HOUR AS window_end,
         min(t.price) AS min_price, max(t.price) AS max_price, CAST(sum(t.volume) AS BIGINT) AS volume,
         count(*) FILTER (WHERE t.batch_day = d.batch_day) AS added,
         count(*) FILTER (WHERE t.batch_day < d.batch_day) AS earlier,
         min(t.price) FILTER (WHERE t.batch_day < d.batch_day) AS prev_min_price,
         max(t.price) FILTER (WHERE t.batch_day < d.batch_day) AS prev_max_price,
         CAST(sum(t.volume) FILTER (WHERE t.batch_day < d.batch_day) AS BIGINT) AS prev_volume
  FROM days d JOIN day_trades t ON t.batch_day <= d.batch_day
  GROUP BY 1, 2, 3, 4
)"""

COMPLETE_SNAPSHOTS_SQL = _DAY_FEED_SQL + """
SELECT batch_day, stock, window_start, window_end, min_price, max_price, volume FROM snapshots"""

INCREMENTAL_UPDATES_SQL = _DAY_FEED_SQL + """
SELECT batch_day, stock, window_start, window_end, min_price, max_price, volume FROM snapshots
WHERE added > 0"""

LATE_TRADE_REVISIONS_SQL = _DAY_FEED_SQL + """
SELECT batch_day, stock, window_start, prev_min_price, prev_max_price, prev_volume,
       min_price, max_price, volume, CAST(added AS BIGINT) AS late_trades
FROM snapshots WHERE added > 0 AND earlier > 0"""

CHANGELOG_BATCHES_SQL = _DAY_FEED_SQL + """
SELECT batch_day, stock || ' ' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '.0 '
       || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' AS key,
       CAST(hour(window_start) AS VARCHAR) || '|' || stock || '|' || CAST(min_price AS VARCHAR)
       || '|' || CAST(max_price AS VARCHAR) || '|' || CAST(volume AS VARCHAR) AS value
FROM snapshots"""

# Touched groups reduced to report keys batch by batch (latest window of the
# batch), applied in batch order with no window guard: the last write wins.
LAST_WRITE_WINS_REPORT_SQL = _DAY_FEED_SQL + """,
touched AS (
  SELECT batch_day, stock, window_start, min_price, max_price, volume FROM snapshots WHERE added > 0
  QUALIFY row_number() OVER (PARTITION BY batch_day, stock, hour(window_start) ORDER BY window_start DESC) = 1
),
last_write AS (
  SELECT * FROM touched
  QUALIFY row_number() OVER (PARTITION BY stock, hour(window_start) ORDER BY batch_day DESC) = 1
),
report AS (
  SELECT CAST(hour(window_start) AS TINYINT) AS "Hour", stock AS "Stock",
         CAST(min_price AS DECIMAL(10,6)) AS "Min", CAST(max_price AS DECIMAL(10,6)) AS "Max",
         CAST(volume AS INTEGER) AS "Volume"
  FROM last_write
)""" + upsert_select_sql("report")

# One file per batch, in (landing time, name) order.
FILE_BATCHES_SQL = """
WITH files AS (SELECT file_name, min(file_mtime) AS landed, count(*) AS n FROM trade_drops GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY landed, file_name) - 1 AS BIGINT) AS batch_id,
       CAST(1 AS BIGINT) AS files, n AS lines
FROM files"""

DROP_CHANGELOG_SQL = DROP_TRADES_SQL + "," + hourly_stats_sql("trades") + MESSAGES_SELECT_SQL.format(source="hourly")


__all__ = [
    "app_changelog",
    "archive_trade_stream",
    "changelog_batches",
    "changelog_trade_stream",
    "checkpoint_totals",
    "complete_snapshots",
    "incremental_updates",
    "ingest_landed_files",
    "ingest_records",
    "late_trade_revision",
    "report_trade_stream",
    "run_app",
]
