"""How long trades take to be published, and what a lateness bound would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.windows import HOUR, with_window

_HOUR_MICROS = 3_600_000_000


def lateness_losses(trades: DataFrame) -> DataFrame:
    """Trades and volume by the hours their window must wait for them, and what shorter waits lose.

    Takes trades with ``timestamp``, the time of publication. ``wait_hours`` is
    0 for a trade published before its hour window ended, 1 up to an hour
    after that, and so on. ``lost_trades`` and ``lost_volume`` add up the trades
    that need a longer wait than the row's.

    Only the histogram, one row per hour of waiting, goes through the window
    that adds up.
    """
    late = F.unix_micros("timestamp") - F.unix_micros("window_end")
    wait = F.when(late < 0, F.lit(0)).otherwise(F.floor(late / _HOUR_MICROS) + 1).cast("long")
    histogram = (
        with_window(trades, HOUR)
        .groupBy(wait.alias("wait_hours"))
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"))
    )
    longer = Window.orderBy(F.desc("wait_hours")).rowsBetween(Window.unboundedPreceding, -1)
    lost = lambda column: F.coalesce(F.sum(column).over(longer), F.lit(0))
    return histogram.select(
        "wait_hours", "trades", "volume", lost("trades").alias("lost_trades"), lost("volume").alias("lost_volume")
    )
