"""Who traded with whom: trades by member, and trades that go back and forth.

Members and stocks compare exactly; a null stock is a stock of its own.
Negative prices and volumes count as they are. Trades without a time have no
day and are left out. A day is a UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.clock import utc_day
from tradewind.schemas import TRADE_COLUMNS


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Each timed trade once: rows equal in every column are copies."""
    return trades.where(F.col("ts").isNotNull()).select(*TRADE_COLUMNS).distinct()


def member_daily_trading(trades: DataFrame) -> DataFrame:
    """What each member bought and sold of each stock per day.

    A trade gives one row to its buyer and one to its seller, who may be the
    same member; both then fold into (day, member, stock) in one aggregate,
    partial before its shuffle.
    """
    value = F.col("price") * F.col("volume")
    side = lambda member, bought: F.struct(F.col(member).alias("member"), F.lit(bought).alias("bought"))
    sides = trades.select(
        utc_day(F.col("ts")).alias("trade_day"), "stock", "volume", value.alias("value"),
        F.inline(F.array(side("buyer", True), side("seller", False))),
    )
    total = lambda column, bought: F.sum(F.when(F.col("bought") == bought, F.col(column)).otherwise(0))
    return (
        sides.groupBy("trade_day", "member", "stock")
        .agg(
            total("volume", True).alias("bought_volume"),
            total("volume", False).alias("sold_volume"),
            total("value", True).alias("bought_value"),
            total("value", False).alias("sold_value"),
        )
        .select(
            "trade_day", "member", "stock", "bought_volume", "sold_volume",
            (F.col("bought_volume") - F.col("sold_volume")).alias("net_volume"),
            "bought_value", "sold_value",
        )
    )


def round_trips(trades: DataFrame) -> DataFrame:
    """Sellers and buyers who traded a stock in both directions on one day.

    Both directions of a pair of members fold into one row, so no trade is
    joined with another; the row is then told from either side. A member who
    trades with itself is one row, on both sides of it.
    """
    value = F.col("price") * F.col("volume")
    forth = F.col("seller") <= F.col("buyer")
    back = F.col("seller") >= F.col("buyer")
    pairs = (
        trades.groupBy(
            utc_day(F.col("ts")).alias("trade_day"), "stock",
            F.least("seller", "buyer").alias("one"), F.greatest("seller", "buyer").alias("other"),
        )
        .agg(
            F.count_if(forth).alias("n_forth"), F.count_if(back).alias("n_back"),
            F.sum(F.when(forth, F.col("volume"))).alias("volume"), F.sum(F.when(forth, value)).alias("value"),
            F.sum(F.when(back, F.col("volume"))).alias("returned_volume"),
            F.sum(F.when(back, value)).alias("returned_value"),
        )
        .where("n_forth > 0 AND n_back > 0")
    )
    told = lambda seller, buyer, out, returned: F.struct(
        F.col(seller).alias("seller"), F.col(buyer).alias("buyer"),
        F.col(f"{out}volume").alias("volume"), F.col(f"{out}value").alias("value"),
        F.col(f"{returned}volume").alias("returned_volume"), F.col(f"{returned}value").alias("returned_value"),
    )
    from_one, from_other = told("one", "other", "", "returned_"), told("other", "one", "returned_", "")
    sides = F.when(F.col("one") == F.col("other"), F.array(from_one)).otherwise(F.array(from_one, from_other))
    return pairs.select("trade_day", "stock", F.inline(sides))
