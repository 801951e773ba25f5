"""The SQL report: one row per (Stock, Hour of day), from the latest window.

The report key has no date, so windows of the same hour on different days
compete for one row. The latest window wins and totals of different days are
never added. Prices are rounded half away from zero to 6 decimals; a value
that does not fit ``decimal(10,6)`` or ``int`` fails the job rather than
writing a wrong row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.clock import hour_of_day
from tradewind.schemas import REPORT_COLUMNS, REPORT_KEY

# Largest magnitude a decimal(10,6) holds after rounding to 6 places.
_DECIMAL_LIMIT = 10000 - 0.0000005
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _price(value: Column, name: str) -> Column:
    fits = value.isNull() | (F.abs(value) < F.lit(_DECIMAL_LIMIT))
    return F.when(fits, value.cast("decimal(10,6)")).otherwise(
        F.raise_error(F.concat(F.lit(f"report {name} does not fit decimal(10,6): "), value.cast("string")))
    ).cast("decimal(10,6)")


def _volume(value: Column) -> Column:
    fits = value.isNull() | value.between(_INT_MIN, _INT_MAX)
    return F.when(fits, value.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("report Volume does not fit int: "), value.cast("string")))
    ).cast("int")


def report_rows(stats: DataFrame, with_window_start: bool = False) -> DataFrame:
    """Shape statistics rows as report rows, keeping each key's latest window.

    One aggregate keyed by (stock, hour of day): ``max_by`` keeps the values
    of the latest window, partial aggregation bounds the shuffle to one row
    per key and task. ``with_window_start`` keeps the winning window's start
    as ``WindowStart`` for guarded upserts.
    """
    latest = (
        stats.where(F.col("stock").isNotNull())
        .select(
            "stock",
            hour_of_day(F.col("window_start")).alias("hour"),
            F.struct("window_start", "min_price", "max_price", "volume").alias("w"),
        )
        .groupBy("stock", "hour")
        .agg(F.max_by("w", "w.window_start").alias("w"))
    )
    cols = [
        F.col("hour").cast("tinyint").alias("Hour"),
        F.col("stock").alias("Stock"),
        _price(F.col("w.min_price"), "Min").alias("Min"),
        _price(F.col("w.max_price"), "Max").alias("Max"),
        _volume(F.col("w.volume")).alias("Volume"),
    ]
    if with_window_start:
        cols.append(F.col("w.window_start").alias("WindowStart"))
    return latest.select(*cols)


def upsert_rows(stored: DataFrame, incoming: DataFrame, guard: bool = True) -> DataFrame:
    """The report after upserting ``incoming`` into ``stored``.

    An incoming row replaces the stored row of its key wholly; stored rows
    whose key does not come in stay as they are, nulls included; new keys are
    inserted. With ``guard``, a row is replaced only by a window at least as
    new as the one that last wrote it (``WindowStart``; null counts as older
    than any window), so a late trade of an older day never overwrites a
    newer day. Without it the last write wins. Keys match exactly.

    Both sides are keyed by (Stock, Hour), so this is one aggregate over their
    union: no join, one shuffle, sized by the report and not by trades.
    """
    def side(df: DataFrame, priority: int) -> DataFrame:
        ws = F.col("WindowStart") if "WindowStart" in df.columns else F.lit(None).cast("timestamp")
        rank = F.struct(
            (ws.isNotNull() if guard else F.lit(True)).alias("has_window"),
            (ws if guard else F.lit(None).cast("timestamp")).alias("window"),
            F.lit(priority).alias("priority"),
        )
        return df.select(
            *REPORT_KEY,
            F.struct("Min", "Max", "Volume", ws.alias("WindowStart")).alias("row"),
            rank.alias("rank"),
        )

    both = side(stored, 0).unionByName(side(incoming, 1))
    merged = both.groupBy(*REPORT_KEY).agg(F.max_by("row", "rank").alias("row"))
    return merged.select(
        F.col("Hour").cast("tinyint").alias("Hour"),
        "Stock",
        F.col("row.Min").alias("Min"),
        F.col("row.Max").alias("Max"),
        F.col("row.Volume").alias("Volume"),
        F.col("row.WindowStart").alias("WindowStart"),
    )


def report_only(df: DataFrame) -> DataFrame:
    """The five report columns."""
    return df.select(*REPORT_COLUMNS)
