"""Number the rows of each group without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """The rows with ``position``, from 0 without gaps in each group, and ``group_size``.

    The rows are written to ``path``, sorted by group and ``order``, in files that
    each hold one range of them. A row's number in its file and the counts of
    the files before then give its position, so a group of any size spreads
    over files, and a lost executor changes no number. ``group`` must not be
    null. Rows equal in ``order`` stand in any order among themselves.
    """
    (
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_place", F.monotonically_increasing_id())  # the task in the upper bits, then the row in it
        .write.parquet(path)
    )
    placed = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_place", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file and group in it: no more than files and groups together.
    pieces = placed.groupBy(group, "_task").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        group, "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("group_size"),
    )
    return placed.join(pieces, [group, "_task"]).select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "group_size"
    )
