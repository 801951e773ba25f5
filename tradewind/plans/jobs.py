"""Batch jobs over a folder of tables.

Every job reads its tables with the declared schemas, so filters and column
pruning reach the Parquet scans, and returns a lazy DataFrame. Beside each
job stands its reference SQL (DuckDB dialect, over views named like the
tables), which the tests run against the same data.

Record tables are topic dumps in which a record stored twice is a copy; the
record-level jobs count it once. Dedupe shuffles on the record id, which
spreads evenly; every later aggregate is partial before its shuffle, so a
stock holding a large share of all trades is folded in each task first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import changelog, parse, reconcile, report, stats, windows
from tradewind.plans import tables
from tradewind.schemas import TRADE_COLUMNS
from tradewind.sources.topic import distinct_records, records_in_range

# --------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB). Patterns match the engine's parser.
# --------------------------------------------------------------------------

_INT = r"^\s*([+-]?[0-9]+)\s*$"
_NUM = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_TIME = r"^\s*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
_KEY = (
    r"(?s)^(.*) ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\.0"
    r" ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\.0$"
)

STANDARD_TIME_SQL = (
    "CASE WHEN y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31"
    " AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND s BETWEEN 0 AND 59"
    " AND d <= day(last_day(make_date(CAST(y AS INT), CAST(mo AS INT), 1)))"
    " THEN make_timestamp(y, mo, d, h, mi, CAST(s AS DOUBLE)) END"
)
LEGACY_TIME_SQL = (
    "CASE WHEN y BETWEEN 1 AND 9999 THEN make_timestamp(y, 1, 1, 0, 0, 0)"
    " + to_seconds((d - 1) * 86400 + (CASE WHEN h = 12 THEN 0 ELSE h END) * 3600 + mi * 60 + s) END"
)


def parsed_lines_sql(source: str, keep: str, ts_sql: str) -> str:
    """CTEs ending in ``parsed``: keep columns, line, trade columns and reason."""
    return f"""
split_lines AS (
  SELECT *, string_split(regexp_replace(line, '[\\[\\]]', '', 'g'), ',') AS f FROM {source}
),
typed_lines AS (
  SELECT {keep}, line, f,
    TRY_CAST(regexp_extract(f[1], '{_INT}', 1) AS BIGINT) AS trans_id,
    TRY_CAST(regexp_extract(f[6], '{_NUM}', 1) AS DOUBLE) AS price,
    TRY_CAST(regexp_extract(f[7], '{_INT}', 1) AS BIGINT) AS volume,
    TRY_CAST(regexp_extract(f[2], '{_TIME}', 1) AS BIGINT) AS y,
    TRY_CAST(regexp_extract(f[2], '{_TIME}', 2) AS BIGINT) AS mo,
    TRY_CAST(regexp_extract(f[2], '{_TIME}', 3) AS BIGINT) AS d,
    TRY_CAST(regexp_extract(f[2], '{_TIME}', 4) AS BIGINT) AS h,
    TRY_CAST(regexp_extract(f[2], '{_TIME}', 5) AS BIGINT) AS mi,
    TRY_CAST(regexp_extract(f[2], '{_TIME}', 6) AS BIGINT) AS s
  FROM split_lines
),
parsed AS (
  SELECT {keep}, line, trans_id, {ts_sql} AS ts, f[3] AS stock, f[4] AS seller, f[5] AS buyer,
    price, volume,
    CASE WHEN line IS NULL THEN 'null_value'
         WHEN len(f) < 7 THEN 'too_few_fields'
         WHEN trans_id IS NULL THEN 'bad_trans_id'
         WHEN price IS NULL THEN 'bad_price'
         WHEN volume IS NULL THEN 'bad_volume' END AS reason
  FROM typed_lines
)"""


RECORD_LINES_SQL = """
records AS (
  SELECT * FROM trade_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
record_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line FROM records
)"""

_TRADES_CTE_SQL = """
trades AS (
  SELECT trans_id, ts, stock, seller, buyer, price, volume FROM parsed WHERE reason IS NULL
)"""


def hourly_stats_sql(source: str, name: str = "hourly") -> str:
    return f"""
{name} AS (
  SELECT stock, date_trunc('hour', ts) AS window_start,
         date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
         min(price) AS min_price, max(price) AS max_price, CAST(sum(volume) AS BIGINT) AS volume
  FROM {source} WHERE ts IS NOT NULL GROUP BY 1, 2, 3
)"""


def _report_sql(source: str, name: str = "report") -> str:
    return f"""
{name} AS (
  SELECT CAST(hour(window_start) AS TINYINT) AS "Hour", stock AS "Stock",
         CAST(min_price AS DECIMAL(10,6)) AS "Min", CAST(max_price AS DECIMAL(10,6)) AS "Max",
         CAST(volume AS INTEGER) AS "Volume"
  FROM {source} WHERE stock IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock, hour(window_start) ORDER BY window_start DESC) = 1
)"""


MESSAGES_SELECT_SQL = """
SELECT stock || ' ' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '.0 '
       || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' AS key,
       CAST(hour(window_start) AS VARCHAR) || '|' || stock || '|' || CAST(min_price AS VARCHAR)
       || '|' || CAST(max_price AS VARCHAR) || '|' || CAST(volume AS VARCHAR) AS value
FROM {source}"""

TRADES_SQL = (
    "WITH" + RECORD_LINES_SQL + "," + parsed_lines_sql("record_lines", 'topic, "partition", "offset"', STANDARD_TIME_SQL)
    + "," + _TRADES_CTE_SQL
)
_LEGACY_TRADES_SQL = (
    "WITH" + RECORD_LINES_SQL + "," + parsed_lines_sql("record_lines", 'topic, "partition", "offset"', LEGACY_TIME_SQL)
    + "," + _TRADES_CTE_SQL
)
DROP_TRADES_SQL = (
    "WITH" + parsed_lines_sql("trade_drops", "file_name, line_no, file_mtime", STANDARD_TIME_SQL) + "," + _TRADES_CTE_SQL
)
ARCHIVE_TRADES_SQL = """
archive_trades AS (
  SELECT trans_id, timezone('UTC', ts) AS ts, stock, seller, buyer, price, volume FROM trade_archive
)"""
_ARCHIVE_HOURLY_SQL = "WITH" + ARCHIVE_TRADES_SQL + "," + hourly_stats_sql("archive_trades", "archive_hourly")
_CHANGELOG_LATEST_SQL = """
latest AS (
  SELECT decode(key) AS key, arg_max(decode(value), "offset") AS value FROM stats_changelog GROUP BY 1
)"""
_CHANGELOG_STATS_SQL = _CHANGELOG_LATEST_SQL + f""",
changelog_parts AS (
  SELECT key, regexp_matches(key, '{_KEY}') AS key_ok,
         regexp_extract(key, '{_KEY}', 1) AS stock,
         try_strptime(regexp_extract(key, '{_KEY}', 2), '%Y-%m-%d %H:%M:%S') AS window_start,
         try_strptime(regexp_extract(key, '{_KEY}', 3), '%Y-%m-%d %H:%M:%S') AS window_end,
         string_split(value, '|') AS p
  FROM latest
),
published AS (
  SELECT stock, window_start, window_end,
         TRY_CAST(regexp_extract(p[3], '{_NUM}', 1) AS DOUBLE) AS min_price,
         TRY_CAST(regexp_extract(p[4], '{_NUM}', 1) AS DOUBLE) AS max_price,
         TRY_CAST(regexp_extract(p[5], '{_INT}', 1) AS BIGINT) AS volume,
         TRY_CAST(regexp_extract(p[1], '{_INT}', 1) AS BIGINT) AS hour_field,
         p[2] AS value_stock, len(p) AS n_parts, key_ok
  FROM changelog_parts
),
published_stats AS (
  SELECT stock, window_start, window_end, min_price, max_price, volume FROM published
  WHERE key_ok AND window_start IS NOT NULL AND window_end IS NOT NULL AND n_parts = 5
    AND hour_field = hour(window_start) AND value_stock = stock
    AND min_price IS NOT NULL AND max_price IS NOT NULL AND volume IS NOT NULL
)"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with the columns decoding needs."""
    return distinct_records(tables.trade_messages(spark, tables_dir), ["value"])


def _trades(
    spark: SparkSession,
    tables_dir: str,
    time_mode: str = "standard",
    columns: list[str] | None = None,
) -> DataFrame:
    """Well-formed trades of the topic, each record once, with only ``columns``.

    Copies are dropped first, by a shuffle keyed by the record id that carries
    only the id and the payload; lines are then parsed in the post-shuffle
    tasks. That spreads the parsing over the shuffle partitions whatever the
    input layout (a dump in one unsplittable file parses in parallel too),
    and the aggregates that follow are partial before their own shuffles.
    """
    cols = list(columns or TRADE_COLUMNS)
    return parse.well_formed(parse.parse_records(_records(spark, tables_dir), time_mode)).select(*cols)


_STATS_INPUT = ["ts", "stock", "price", "volume"]


# --------------------------------------------------------------------------
# The trade topic
# --------------------------------------------------------------------------

def read_trade_topic(
    spark: SparkSession,
    tables_dir: str,
    starting_offsets: str | Mapping[int, int] = "earliest",
    ending_offsets: str | Mapping[int, int] = "latest",
) -> DataFrame:
    """The trade topic over an offset range, each record once, columns unchanged."""
    return records_in_range(tables.trade_messages(spark, tables_dir), starting_offsets, ending_offsets)


READ_TRADE_TOPIC_SQL = """
SELECT * FROM trade_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1"""


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record's value decoded as UTF-8 text."""
    return parse.decode_payloads(_records(spark, tables_dir))


DECODED_PAYLOADS_SQL = "WITH" + RECORD_LINES_SQL + "\nSELECT line FROM record_lines"


def parse_trades(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed trades of the topic, read on the 24-hour UTC clock.

    With ``strict`` the job fails on the first malformed record and names it.
    """
    if strict:
        return parse.well_formed(parse.parse_records(_records(spark, tables_dir)), strict=True)
    return _trades(spark, tables_dir, "standard")


PARSED_TRADES_SQL = TRADES_SQL + "\nSELECT * FROM trades"


def parse_trades_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades with the legacy time reading."""
    return _trades(spark, tables_dir, "legacy")


PARSED_TRADES_LEGACY_SQL = _LEGACY_TRADES_SQL + "\nSELECT * FROM trades"


def malformed_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every record that cannot become a trade, with its first reason."""
    return parse.malformed_records(_records(spark, tables_dir))


MALFORMED_TRADE_RECORDS_SQL = (
    "WITH" + RECORD_LINES_SQL + "," + parsed_lines_sql("record_lines", 'topic, "partition", "offset"', STANDARD_TIME_SQL)
    + '\nSELECT topic, "partition", "offset", line, reason FROM parsed WHERE reason IS NOT NULL'
)


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records per UTC publish day and reason: a feed-quality report.

    One aggregate over the quarantine, keyed by (day, reason), so it is
    partial in every task and tiny after the shuffle.
    """
    parsed = parse.parse_records(
        distinct_records(tables.trade_messages(spark, tables_dir), ["value", "timestamp"])
        .withColumn("day", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone()))),
        keep=("day",),
    )
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


QUARANTINE_REASON_COUNTS_SQL = (
    "WITH" + RECORD_LINES_SQL + "," + parsed_lines_sql("record_lines", 'topic, "partition", "offset"', STANDARD_TIME_SQL)
    + """
SELECT CAST(timezone('UTC', r."timestamp") AS DATE) AS day, p.reason, count(*) AS records
FROM parsed p JOIN records r USING (topic, "partition", "offset")
WHERE p.reason IS NOT NULL GROUP BY 1, 2"""
)


def republished_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades published more than once (at different offsets), with the volume counted extra.

    The statistics count every publication, as the feed defines; this report
    shows how much of each stock's volume comes from repeated publications.
    Trades without a valid time count in no window, and not here either.
    Copies of one record are not repeats. The aggregate is keyed by trade id,
    which spreads evenly.
    """
    trades = parse.well_formed(parse.parse_records(_records(spark, tables_dir))).where("ts IS NOT NULL")
    return (
        trades.groupBy("trans_id")
        .agg(
            F.count(F.lit(1)).alias("publications"),
            F.min("stock").alias("stock"),
            F.sum("volume").alias("published_volume"),
            F.min("volume").alias("volume"),
        )
        .where(F.col("publications") > 1)
        .select("trans_id", "stock", "publications", "volume",
                (F.col("published_volume") - F.col("volume")).alias("extra_volume"))
    )


REPUBLISHED_TRADES_SQL = TRADES_SQL + """
SELECT trans_id, min(stock) AS stock, count(*) AS publications, min(volume) AS volume,
       CAST(sum(volume) - min(volume) AS BIGINT) AS extra_volume
FROM trades WHERE ts IS NOT NULL GROUP BY trans_id HAVING count(*) > 1"""


# --------------------------------------------------------------------------
# Windows and statistics
# --------------------------------------------------------------------------

def tumbling_window(spark: SparkSession, tables_dir: str, duration_seconds: int = windows.HOUR) -> DataFrame:
    """Every timed trade with its epoch-aligned window."""
    return windows.tumbling_window(_trades(spark, tables_dir, columns=["trans_id", "ts", "stock"]), duration_seconds)


TUMBLING_WINDOW_SQL = TRADES_SQL + """
SELECT trans_id, ts, stock, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end
FROM trades WHERE ts IS NOT NULL"""


def hourly_stock_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest price, highest price and total volume per stock and event-time hour."""
    return stats.hourly_stats(_trades(spark, tables_dir, columns=_STATS_INPUT))


HOURLY_STOCK_STATS_SQL = TRADES_SQL + "," + hourly_stats_sql("trades") + "\nSELECT * FROM hourly"


def hourly_stock_stats_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics over legacy-time trades."""
    return stats.hourly_stats(_trades(spark, tables_dir, "legacy", _STATS_INPUT))


HOURLY_STOCK_STATS_LEGACY_SQL = _LEGACY_TRADES_SQL + "," + hourly_stats_sql("trades") + "\nSELECT * FROM hourly"

# Window length of the registered stock_stats_by_duration job: 15 minutes.
QUARTER_HOUR = 900


def stock_stats_by_duration(
    spark: SparkSession, tables_dir: str, duration_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Statistics per stock in tumbling windows of any whole number of seconds."""
    return stats.window_stats(_trades(spark, tables_dir, columns=_STATS_INPUT), duration_seconds)


STOCK_STATS_BY_QUARTER_HOUR_SQL = TRADES_SQL + f""",
bucketed AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / {QUARTER_HOUR * 1_000_000}) AS BIGINT)
                           * {QUARTER_HOUR * 1_000_000}) AS window_start
  FROM trades WHERE ts IS NOT NULL
)
SELECT stock, window_start, window_start + INTERVAL {QUARTER_HOUR} SECOND AS window_end,
       min(price) AS min_price, max(price) AS max_price, CAST(sum(volume) AS BIGINT) AS volume
FROM bucketed GROUP BY 1, 2, 3"""


def hourly_stats_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: hourly statistics of the archived trades, every row counted."""
    return stats.hourly_stats(tables.trade_archive(spark, tables_dir))


HOURLY_STATS_FROM_ARCHIVE_SQL = _ARCHIVE_HOURLY_SQL + "\nSELECT * FROM archive_hourly"


def hourly_stats_backfill_and_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly history over the archive and the live topic together.

    The two trade inputs are unioned before one aggregate, so each side is
    partially aggregated in its own tasks and there is a single shuffle.
    """
    archived = tables.trade_archive(spark, tables_dir).select(*_STATS_INPUT)
    live = _trades(spark, tables_dir, columns=_STATS_INPUT)
    return stats.hourly_stats(archived.unionByName(live))


HOURLY_STATS_BACKFILL_AND_LIVE_SQL = TRADES_SQL + "," + ARCHIVE_TRADES_SQL + """,
both_trades AS (
  SELECT * FROM archive_trades
  UNION ALL SELECT * FROM trades
)""" + "," + hourly_stats_sql("both_trades") + "\nSELECT * FROM hourly"


# --------------------------------------------------------------------------
# The change log
# --------------------------------------------------------------------------

def changelog_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics as keyed change-log text messages."""
    return changelog.changelog_messages(hourly_stock_stats(spark, tables_dir))


CHANGELOG_MESSAGES_SQL = (
    TRADES_SQL + "," + hourly_stats_sql("trades") + MESSAGES_SELECT_SQL.format(source="hourly")
)


def changelog_messages_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-log messages as consumers of the legacy time reading expect them."""
    return changelog.changelog_messages(hourly_stock_stats_legacy(spark, tables_dir))


CHANGELOG_MESSAGES_LEGACY_SQL = (
    _LEGACY_TRADES_SQL + "," + hourly_stats_sql("trades") + MESSAGES_SELECT_SQL.format(source="hourly")
)


def changelog_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current message of every key of the published change log."""
    return changelog.latest_per_key(changelog.decoded_changelog(tables.stats_changelog(spark, tables_dir)))


CHANGELOG_LATEST_PER_KEY_SQL = "WITH" + _CHANGELOG_LATEST_SQL + "\nSELECT * FROM latest"


def changelog_to_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published change log read back into hourly statistics rows."""
    return changelog.messages_to_stats(changelog_latest_per_key(spark, tables_dir))


CHANGELOG_TO_STATS_SQL = "WITH" + _CHANGELOG_STATS_SQL + "\nSELECT * FROM published_stats"


def changelog_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL report as filled from the change log's current values."""
    return report.report_rows(changelog_to_stats(spark, tables_dir))


CHANGELOG_TO_REPORT_SQL = (
    "WITH" + _CHANGELOG_STATS_SQL + "," + _report_sql("published_stats") + "\nSELECT * FROM report"
)


# --------------------------------------------------------------------------
# The report
# --------------------------------------------------------------------------

def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics shaped as the report, latest window per (Stock, Hour)."""
    return report.report_rows(hourly_stock_stats(spark, tables_dir))


REPORT_ROWS_SQL = (
    TRADES_SQL + "," + hourly_stats_sql("trades") + "," + _report_sql("hourly") + "\nSELECT * FROM report"
)


def report_rows_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report from statistics with the legacy time reading."""
    return report.report_rows(hourly_stock_stats_legacy(spark, tables_dir))


REPORT_ROWS_LEGACY_SQL = (
    _LEGACY_TRADES_SQL + "," + hourly_stats_sql("trades") + "," + _report_sql("hourly") + "\nSELECT * FROM report"
)


def upsert_select_sql(incoming: str) -> str:
    return f"""
SELECT * FROM {incoming}
UNION ALL
SELECT h.* FROM hour_report h
WHERE NOT EXISTS (SELECT 1 FROM {incoming} i WHERE i."Stock" = h."Stock" AND i."Hour" = h."Hour")"""


REPORT_UPSERT_SQL = (
    TRADES_SQL + "," + hourly_stats_sql("trades") + "," + _report_sql("hourly") + upsert_select_sql("report")
)
CHANGELOG_REPORT_UPSERT_SQL = (
    "WITH" + _CHANGELOG_STATS_SQL + "," + _report_sql("published_stats") + upsert_select_sql("report")
)
REBUILT_REPORT_FROM_ARCHIVE_SQL = (
    _ARCHIVE_HOURLY_SQL + "," + _report_sql("archive_hourly") + upsert_select_sql("report")
)


def expected_report_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report the archive implies; null stocks are left out (Stock is NOT NULL)."""
    return report.report_rows(hourly_stats_from_archive(spark, tables_dir), with_window_start=True)


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows missing or wrong against the archive."""
    expected = expected_report_from_archive(spark, tables_dir)
    return reconcile.report_vs_expected(tables.hour_report(spark, tables_dir), expected)


REPORT_RECONCILIATION_SQL = _ARCHIVE_HOURLY_SQL + "," + _report_sql("archive_hourly", "expected") + """
SELECT e."Stock", e."Hour", s."Min" AS stored_min, s."Max" AS stored_max, s."Volume" AS stored_volume,
       e."Min" AS expected_min, e."Max" AS expected_max, e."Volume" AS expected_volume,
       CASE WHEN s."Stock" IS NULL THEN 'missing' ELSE 'different' END AS status
FROM expected e LEFT JOIN hour_report s ON s."Stock" = e."Stock" AND s."Hour" = e."Hour"
WHERE s."Stock" IS NULL OR s."Min" IS DISTINCT FROM e."Min" OR s."Max" IS DISTINCT FROM e."Max"
   OR s."Volume" IS DISTINCT FROM e."Volume\""""


def changelog_archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windows where the change log's current values disagree with the archive."""
    published = changelog_to_stats(spark, tables_dir)
    expected = hourly_stats_from_archive(spark, tables_dir).where(F.col("stock").isNotNull())
    return reconcile.changelog_vs_archive(published, expected)


CHANGELOG_ARCHIVE_RECONCILIATION_SQL = "WITH" + _CHANGELOG_STATS_SQL + "," + ARCHIVE_TRADES_SQL + "," + hourly_stats_sql(
    "archive_trades", "archive_hourly"
) + """
SELECT coalesce(p.stock, a.stock) AS stock, coalesce(p.window_start, a.window_start) AS window_start,
       p.min_price AS published_min, p.max_price AS published_max, p.volume AS published_volume,
       a.min_price AS expected_min, a.max_price AS expected_max, a.volume AS expected_volume,
       CASE WHEN a.stock IS NULL THEN 'only_published' WHEN p.stock IS NULL THEN 'only_archived'
            ELSE 'different' END AS status
FROM published_stats p
FULL OUTER JOIN (SELECT * FROM archive_hourly WHERE stock IS NOT NULL) a
  ON p.stock = a.stock AND p.window_start = a.window_start
WHERE p.stock IS NULL OR a.stock IS NULL OR p.min_price <> a.min_price OR p.max_price <> a.max_price
   OR p.volume <> a.volume"""


# --------------------------------------------------------------------------
# Landed files
# --------------------------------------------------------------------------

def read_trade_file_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every landed file, text unchanged, with the file's base name."""
    return tables.trade_drops(spark, tables_dir).select("file_name", "line")


READ_TRADE_FILE_DROPS_SQL = "SELECT file_name, line FROM trade_drops"


def _parsed_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_lines(tables.trade_drops(spark, tables_dir), "line", "standard")


def parse_drop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades of the landed lines; a file landed twice gives its trades twice."""
    return parse.well_formed(_parsed_drops(spark, tables_dir))


PARSED_DROP_LINES_SQL = DROP_TRADES_SQL + "\nSELECT * FROM trades"


def malformed_drop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-file quarantine: file name, line number, line and first reason."""
    return parse.malformed(_parsed_drops(spark, tables_dir), ["file_name", "line_no"])


MALFORMED_DROP_LINES_SQL = (
    "WITH" + parsed_lines_sql("trade_drops", "file_name, line_no, file_mtime", STANDARD_TIME_SQL)
    + "\nSELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
)


def hourly_stats_from_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of the landed-file feed."""
    return stats.hourly_stats(parse_drop_lines(spark, tables_dir))


HOURLY_STATS_FROM_DROPS_SQL = DROP_TRADES_SQL + "," + hourly_stats_sql("trades") + "\nSELECT * FROM hourly"


# --------------------------------------------------------------------------
# Jobs that write: the stored report and the archive layout
# --------------------------------------------------------------------------

def report_upsert(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Upsert the topic's report rows into the stored report at ``store_path``."""
    from tradewind.sinks.report_store import ParquetReportStore

    store = ParquetReportStore(spark, store_path)
    store.upsert(report.report_rows(hourly_stock_stats(spark, tables_dir), with_window_start=True))
    return store.read()


def changelog_report_upsert(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Keep the stored report current from the change-log topic."""
    from tradewind.sinks.report_store import ParquetReportStore

    store = ParquetReportStore(spark, store_path)
    store.upsert(report.report_rows(changelog_to_stats(spark, tables_dir), with_window_start=True))
    return store.read()


def rebuild_report_from_archive(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Upsert the archive's hourly statistics into the stored report."""
    from tradewind.sinks.report_store import ParquetReportStore

    store = ParquetReportStore(spark, store_path)
    store.upsert(expected_report_from_archive(spark, tables_dir))
    return store.read()


def compact_archive(spark: SparkSession, archive_path: str, target_path: str,
                    rows_per_file: int | None = None) -> DataFrame:
    """Rewrite an archive into ``target_path``, one directory per stock, few files each.

    The source stays untouched and readable until the rewrite is complete;
    readers switch to the target afterwards.
    """
    from tradewind.sinks.archive import DEFAULT_ROWS_PER_FILE, write_archive
    from tradewind.sources.archive import read_archive

    write_archive(read_archive(spark, archive_path), target_path, rows_per_file or DEFAULT_ROWS_PER_FILE)
    return read_archive(spark, target_path)


def archive_trades_of_stock(spark: SparkSession, archive_path: str, stock: str) -> DataFrame:
    """One stock's archived trades, reading only that stock's directory."""
    from tradewind.sources.archive import read_archive_stock

    return read_archive_stock(spark, archive_path, stock)


# The archive's rows of its most traded code (ties broken by code).
BUSIEST_STOCK_ARCHIVE_ROWS_SQL = """
WITH busiest AS (
  SELECT stock FROM trade_archive WHERE stock IS NOT NULL GROUP BY stock ORDER BY count(*) DESC, stock LIMIT 1
)
SELECT a.trans_id, a.ts, a.stock, a.seller, a.buyer, a.price, a.volume
FROM trade_archive a JOIN busiest b ON a.stock = b.stock"""
