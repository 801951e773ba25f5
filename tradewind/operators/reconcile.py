"""Checks of published outputs against the archive.

Both checks are one full outer join on the output's key. The two sides are
sized by (stocks x windows) and (stocks x 24), never by trades, and both are
already aggregated on that key, so the join shuffles no more than the
aggregates did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def changelog_vs_archive(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Hourly windows where published statistics disagree with the archive's.

    ``published`` and ``expected`` are statistics rows keyed by
    (stock, window_start). Status is 'only_published', 'only_archived' or
    'different' (min, max or volume differ); agreeing windows are not listed.
    """
    p = published.select(
        "stock", "window_start", F.lit(True).alias("in_published"),
        F.col("min_price").alias("published_min"), F.col("max_price").alias("published_max"),
        F.col("volume").alias("published_volume"),
    )
    e = expected.select(
        "stock", "window_start", F.lit(True).alias("in_expected"),
        F.col("min_price").alias("expected_min"), F.col("max_price").alias("expected_max"),
        F.col("volume").alias("expected_volume"),
    )
    joined = p.join(e, ["stock", "window_start"], "full_outer")
    status = (
        F.when(F.col("in_expected").isNull(), F.lit("only_published"))
        .when(F.col("in_published").isNull(), F.lit("only_archived"))
        .when(
            _differs("published_min", "expected_min")
            | _differs("published_max", "expected_max")
            | _differs("published_volume", "expected_volume"),
            F.lit("different"),
        )
    )
    return joined.select(
        "stock", "window_start",
        "published_min", "published_max", "published_volume",
        "expected_min", "expected_max", "expected_volume",
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def report_vs_expected(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected report rows that the stored report lacks or holds differently.

    Status is 'missing' or 'different'; a stored null differs from any value.
    Stored keys that are not expected are not listed.
    """
    s = stored.select(
        "Stock", "Hour", F.lit(True).alias("stored"),
        F.col("Min").alias("stored_min"), F.col("Max").alias("stored_max"),
        F.col("Volume").alias("stored_volume"),
    )
    e = expected.select(
        "Stock", "Hour",
        F.col("Min").alias("expected_min"), F.col("Max").alias("expected_max"),
        F.col("Volume").alias("expected_volume"),
    )
    joined = e.join(s, ["Stock", "Hour"], "left")
    status = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(
            _differs("stored_min", "expected_min")
            | _differs("stored_max", "expected_max")
            | _differs("stored_volume", "expected_volume"),
            F.lit("different"),
        )
    )
    return joined.select(
        "Stock", F.col("Hour").cast("tinyint").alias("Hour"),
        "stored_min", "stored_max", "stored_volume",
        "expected_min", "expected_max", "expected_volume",
        status.alias("status"),
    ).where(F.col("status").isNotNull())
