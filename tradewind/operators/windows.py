"""Epoch-aligned tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3600


def _duration(seconds: int) -> str:
    seconds = int(seconds)
    if seconds <= 0:
        raise ValueError("a window duration must be a positive number of seconds")
    return f"{seconds} seconds"


def with_window(trades: DataFrame, duration_seconds: int = HOUR, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` to every trade with a time.

    ``window_start`` is the largest multiple of the duration since 1970-01-01
    00:00:00 UTC that is at most ``ts``; windows are [start, end), so a trade
    on a boundary opens the next window. Trades without a time get no row.
    Spark rewrites ``window`` into arithmetic in the projection.
    """
    w = F.window(F.col(ts), _duration(duration_seconds))
    return trades.where(F.col(ts).isNotNull()).select(
        "*", w.start.alias("window_start"), w.end.alias("window_end")
    )


def tumbling_window(trades: DataFrame, duration_seconds: int = HOUR) -> DataFrame:
    """trans_id, ts, stock and the window bounds of every timed trade."""
    return with_window(trades, duration_seconds).select(
        "trans_id", "ts", "stock", "window_start", "window_end"
    )
