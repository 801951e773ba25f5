"""Batch jobs that answer questions about the market and about the feed.

They build on the parsed trades, the archive and the hourly statistics. As in
``tradewind.plans.jobs``, each job stands beside its reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.text import decode_utf8
from tradewind.operators import changelog, lateness, members, parse, prices, stats
from tradewind.plans import jobs, tables
from tradewind.schemas import TRADE_COLUMNS
from tradewind.sources.topic import distinct_records

_BOTH_FEEDS_SQL = jobs.TRADES_SQL + "," + jobs.ARCHIVE_TRADES_SQL


def changelog_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each hourly window's published values changed, without re-sent messages."""
    records = tables.stats_changelog(spark, tables_dir)
    return changelog.message_revisions(
        records.select(decode_utf8(F.col("key")).alias("key"), decode_utf8(F.col("value")).alias("value"), "offset", "timestamp")
    )


CHANGELOG_REVISIONS_SQL = """
WITH messages AS (
  SELECT decode(key) AS key, decode(value) AS value, "offset", timezone('UTC', "timestamp") AS published_at
  FROM stats_changelog
),
changed AS (
  SELECT * FROM messages
  QUALIFY lag(value) OVER (PARTITION BY key ORDER BY "offset") IS DISTINCT FROM value
)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY "offset") AS revision, value, published_at FROM changed"""


def daily_closing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's closing price per day and its change, over the archive and the live topic."""
    columns = ["trans_id", "ts", "stock", "price"]
    archived = tables.trade_archive(spark, tables_dir).select(*columns)
    return prices.closing_prices(archived.unionByName(jobs.parse_trades(spark, tables_dir).select(*columns)))


DAILY_CLOSING_PRICES_SQL = _BOTH_FEEDS_SQL + """,
closes AS (
  SELECT stock, CAST(ts AS DATE) AS trade_day, price AS close
  FROM (SELECT * FROM archive_trades UNION ALL SELECT * FROM trades) WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock, CAST(ts AS DATE) ORDER BY ts DESC, trans_id DESC, price DESC) = 1
),
with_previous AS (
  SELECT *, lag(close) OVER (PARTITION BY stock ORDER BY trade_day) AS prev_close FROM closes
)
SELECT *, (close - prev_close) / nullif(prev_close, 0) AS change FROM with_previous"""


def lateness_bound_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the statistics would lose if each hour window closed some hours after its end."""
    records = distinct_records(tables.trade_messages(spark, tables_dir), ["value", "timestamp"])
    parsed = parse.parse_records(records, keep=("timestamp",))
    return lateness.lateness_losses(parsed.where(F.col("reason").isNull()).select("ts", "volume", "timestamp"))


LATENESS_BOUND_LOSSES_SQL = (
    "WITH" + jobs.RECORD_LINES_SQL
    + "," + jobs.parsed_lines_sql("record_lines", 'topic, "partition", "offset"', jobs.STANDARD_TIME_SQL)
    + """,
waits AS (
  SELECT volume, greatest(0, CAST(floor(
           (epoch_us(r."timestamp") - epoch_us(date_trunc('hour', ts) + INTERVAL 1 HOUR)) / 3600000000.0) AS BIGINT) + 1
         ) AS wait_hours
  FROM parsed JOIN records r USING (topic, "partition", "offset") WHERE reason IS NULL AND ts IS NOT NULL
),
histogram AS (
  SELECT wait_hours, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume FROM waits GROUP BY 1
)
SELECT h.wait_hours, h.trades, h.volume,
       CAST(coalesce(sum(l.trades), 0) AS BIGINT) AS lost_trades,
       CAST(coalesce(sum(l.volume), 0) AS BIGINT) AS lost_volume
FROM histogram h LEFT JOIN histogram l ON l.wait_hours > h.wait_hours GROUP BY ALL"""
)


def member_daily_trading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each trading member bought and sold of each archived stock per day."""
    return members.member_daily_trading(members.distinct_trades(tables.trade_archive(spark, tables_dir)))


_DISTINCT_ARCHIVE_SQL = "WITH" + jobs.ARCHIVE_TRADES_SQL + """,
once AS (SELECT DISTINCT *, CAST(ts AS DATE) AS trade_day FROM archive_trades WHERE ts IS NOT NULL)"""

MEMBER_DAILY_TRADING_SQL = _DISTINCT_ARCHIVE_SQL + """,
sides AS (
  SELECT trade_day, buyer AS member, stock, volume AS bought, 0 AS sold,
         price * volume AS bought_value, 0.0::DOUBLE AS sold_value FROM once
  UNION ALL
  SELECT trade_day, seller, stock, 0, volume, 0.0::DOUBLE, price * volume FROM once
)
SELECT trade_day, member, stock, CAST(sum(bought) AS BIGINT) AS bought_volume, CAST(sum(sold) AS BIGINT) AS sold_volume,
       CAST(sum(bought) - sum(sold) AS BIGINT) AS net_volume,
       sum(bought_value) AS bought_value, sum(sold_value) AS sold_value
FROM sides GROUP BY 1, 2, 3"""


def round_trip_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who sold a stock to each other and back, or to themselves, on one day."""
    return members.round_trips(members.distinct_trades(tables.trade_archive(spark, tables_dir)))


ROUND_TRIP_TRADES_SQL = _DISTINCT_ARCHIVE_SQL + """,
directed AS (
  SELECT trade_day, stock, seller, buyer, CAST(sum(volume) AS BIGINT) AS volume, sum(price * volume) AS value
  FROM once GROUP BY 1, 2, 3, 4
)
SELECT a.trade_day, a.stock, a.seller, a.buyer, a.volume, a.value,
       b.volume AS returned_volume, b.value AS returned_value
FROM directed a JOIN directed b
  ON a.trade_day = b.trade_day AND a.stock IS NOT DISTINCT FROM b.stock AND a.seller = b.buyer AND a.buyer = b.seller"""


def trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade of the archive, the topic and the landed files once, with its number of copies.

    An archive may store an empty stock as null, so an empty one counts as null.
    """
    inputs = (
        tables.trade_archive(spark, tables_dir)
        .unionByName(jobs.parse_trades(spark, tables_dir))
        .unionByName(jobs.parse_drop_lines(spark, tables_dir))
    )
    return inputs.withColumn("stock", F.nullif("stock", F.lit(""))).groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


TRADE_HISTORY_SQL = f"""
WITH every AS (
  SELECT trans_id, timezone('UTC', ts) AS ts, stock, seller, buyer, price, volume FROM trade_archive
  UNION ALL SELECT * FROM ({jobs.PARSED_TRADES_SQL})
  UNION ALL SELECT * FROM ({jobs.PARSED_DROP_LINES_SQL})
)
SELECT trans_id, ts, nullif(stock, '') AS stock, seller, buyer, price, volume, count(*) AS copies FROM every GROUP BY ALL"""


def second_feed_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each landed-file trade lies from the stock's last topic price at that moment."""
    return prices.with_main_price(jobs.parse_drop_lines(spark, tables_dir), jobs.parse_trades(spark, tables_dir))


SECOND_FEED_PRICE_CHECK_SQL = f"""
WITH second_feed AS (SELECT * FROM ({jobs.PARSED_DROP_LINES_SQL}) WHERE ts IS NOT NULL),
main_feed AS (
  SELECT stock, ts AS main_ts, price AS main_price FROM ({jobs.PARSED_TRADES_SQL}) WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock, ts ORDER BY trans_id DESC, price DESC) = 1
)
SELECT s.trans_id, s.ts, s.stock, s.price, m.main_ts, m.main_price,
       (s.price - m.main_price) / nullif(m.main_price, 0) AS deviation
FROM second_feed s ASOF LEFT JOIN main_feed m ON s.stock = m.stock AND s.ts >= m.main_ts"""


def volume_against_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live hour's volume against the stock's usual volume at that hour of day."""
    return stats.against_usual(jobs.hourly_stock_stats(spark, tables_dir), jobs.hourly_stats_from_archive(spark, tables_dir))


VOLUME_AGAINST_USUAL_SQL = f"""
WITH live AS ({jobs.HOURLY_STOCK_STATS_SQL}),
usual AS (
  SELECT stock, hour(window_start) AS hour, count(*) AS past_windows, avg(volume) AS usual_volume
  FROM ({jobs.HOURLY_STATS_FROM_ARCHIVE_SQL}) WHERE stock IS NOT NULL GROUP BY 1, 2
)
SELECT l.stock, l.window_start, l.volume, coalesce(u.past_windows, 0) AS past_windows, u.usual_volume,
       l.volume / nullif(u.usual_volume, 0) AS ratio
FROM live l LEFT JOIN usual u ON l.stock = u.stock AND hour(l.window_start) = u.hour"""
