"""Per stock and window: lowest price, highest price and total volume.

This is the engine's central aggregate. Spark plans it as a partial hash
aggregate before the shuffle and a final one after, so a hot stock is folded
to one row per window in every task before any data moves; the shuffle
carries at most (stocks x windows) rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.clock import hour_of_day
from tradewind.operators.windows import HOUR, with_window
from tradewind.schemas import STATS_COLUMNS

# Grouping by the window start alone (the end follows from it) leaves the
# result hash-partitioned by (stock, window_start), the key that later joins
# and merges use, so they need no second shuffle.
GROUP = ["stock", "window_start"]


def window_stats(trades: DataFrame, duration_seconds: int = HOUR, with_count: bool = False,
                 event_time_key: bool = False) -> DataFrame:
    """One row per (stock, window) with a timed trade.

    Stock codes compare exactly (case, spaces, Unicode); a null stock is a
    group of its own and the empty code is a code. Negative values count as
    they are. ``with_count`` adds ``trades``, the number of trades.
    ``event_time_key`` groups by the window itself, which is what lets a
    watermark on ``ts`` drop late trades and evict finished windows in a
    stream.
    """
    aggs = [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("volume").alias("volume"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("trades"))
    extra = ["trades"] if with_count else []
    if event_time_key:
        w = F.window(F.col("ts"), f"{int(duration_seconds)} seconds")
        keyed = trades.where(F.col("ts").isNotNull()).select("stock", "price", "volume", w.alias("window"))
        out = keyed.groupBy("stock", "window").agg(*aggs)
        return out.select(
            "stock", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "min_price", "max_price", "volume", *extra,
        )
    rows = with_window(trades.select("ts", "stock", "price", "volume"), duration_seconds)
    out = rows.groupBy(*GROUP).agg(*aggs)
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(int(duration_seconds)))
    cols = ["stock", "window_start", end.alias("window_end"), "min_price", "max_price", "volume"]
    return out.select(*cols, *extra)


def hourly_stats(trades: DataFrame) -> DataFrame:
    """Window statistics over event-time hours."""
    return window_stats(trades, HOUR)


def merge_stats(*parts: DataFrame) -> DataFrame:
    """Merge statistics rows of the same (stock, window) from several inputs.

    The min of the mins, the max of the maxes and the sum of the volumes;
    rows present in one input only pass through unchanged.
    """
    rows = parts[0].select(*STATS_COLUMNS)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*STATS_COLUMNS))
    merged = rows.groupBy(*GROUP).agg(
        F.max("window_end").alias("window_end"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("volume").alias("volume"),
    )
    return merged.select(*STATS_COLUMNS)


def against_usual(live: DataFrame, past: DataFrame) -> DataFrame:
    """Each live window's volume beside the stock's usual volume at that hour of day.

    ``usual_volume`` is the mean over the past windows that start at the same
    UTC hour of day; hours without trades have no window and don't count as 0.
    Without past windows it is null, and so is ``ratio``, also where the usual
    volume is 0. The past is folded to 24 rows a stock before the join.
    """
    usual = (
        past.where(F.col("stock").isNotNull())
        .groupBy("stock", hour_of_day(F.col("window_start")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("past_windows"), F.avg("volume").alias("usual_volume"))
    )
    return live.withColumn("hour", hour_of_day(F.col("window_start"))).join(usual, ["stock", "hour"], "left").select(
        "stock", "window_start", "volume",
        F.coalesce("past_windows", F.lit(0)).alias("past_windows"),
        "usual_volume",
        F.try_divide("volume", "usual_volume").alias("ratio"),
    )
