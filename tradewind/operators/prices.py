"""Last prices: per stock and day, and at the moment of another feed's trade.

A stock's last trade is the one with the greatest time, then the greatest
trade id, then the highest price, so a trade that is published again changes
nothing. Stocks compare exactly; a null stock is a stock of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.clock import epoch_hour, utc_day

_LAST_FIRST = ["ts", "trans_id", "price"]


def _change(price: Column, reference: Column) -> Column:
    """The change from a reference price, as a fraction of it; null without one or where it is 0."""
    return F.try_divide(price - reference, reference)


def closing_prices(trades: DataFrame) -> DataFrame:
    """Each stock's last price per UTC day, and its change from the day before that had trades.

    Trades are folded to one row per stock and day in every task, before the
    shuffle; the window over a stock's days never sees single trades.
    """
    closes = (
        trades.where(F.col("ts").isNotNull())
        .groupBy("stock", utc_day(F.col("ts")).alias("trade_day"))
        .agg(F.max(F.struct(*_LAST_FIRST)).alias("last"))
        .select("stock", "trade_day", F.col("last.price").alias("close"))
    )
    earlier = F.lag("close").over(Window.partitionBy("stock").orderBy("trade_day"))
    return closes.withColumn("prev_close", earlier).withColumn("change", _change(F.col("close"), F.col("prev_close")))


def with_main_price(trades: DataFrame, main: DataFrame) -> DataFrame:
    """Each timed trade beside the last trade that ``main`` has of its stock by then.

    Returns trans_id, ts, stock and price of the trade, main_ts and main_price
    (null if the stock had no main trade yet) and deviation, the difference
    as a fraction of the main price.

    The two feeds meet per stock and hour, so a stock with a large share of
    all trades spreads over its hours. What an hour needs from earlier ones is
    a single row, the last main trade before it, found among the hours' last
    trades.
    """
    last = F.struct(*_LAST_FIRST)
    hour = epoch_hour(F.col("ts")).alias("hour")
    own = trades.where(F.col("ts").isNotNull()).select(
        "stock", hour, F.struct("trans_id", "ts", "price").alias("trade"), F.lit(None).cast(_LAST_TYPE).alias("main")
    )
    theirs = main.where(F.col("ts").isNotNull()).select(
        "stock", hour, F.lit(None).cast(_TRADE_TYPE).alias("trade"), last.alias("main")
    )

    hours = own.unionByName(theirs).groupBy("stock", "hour").agg(
        F.max("main").alias("last"), F.count("trade").alias("asked")
    )
    earlier_hours = Window.partitionBy("stock").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hours.withColumn("main", F.last("last", ignorenulls=True).over(earlier_hours))
        .where((F.col("asked") > 0) & F.col("main").isNotNull())
        .select("stock", "hour", F.lit(None).cast(_TRADE_TYPE).alias("trade"), "main")
    )

    # At the same time the main trades come first, the last of them nearest.
    so_far = (
        Window.partitionBy("stock", "hour")
        .orderBy(F.coalesce("trade.ts", "main.ts"), F.col("trade").isNotNull(), "main")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        own.unionByName(theirs).unionByName(carried)
        .withColumn("main", F.last("main", ignorenulls=True).over(so_far))
        .where(F.col("trade").isNotNull())
        .select(
            "trade.trans_id", "trade.ts", "stock", "trade.price",
            F.col("main.ts").alias("main_ts"),
            F.col("main.price").alias("main_price"),
            _change(F.col("trade.price"), F.col("main.price")).alias("deviation"),
        )
    )


_TRADE_TYPE = "struct<trans_id: bigint, ts: timestamp, price: double>"
_LAST_TYPE = "struct<ts: timestamp, trans_id: bigint, price: double>"
