"""Writing the trade archive: Parquet, one directory per stock code.

The stream writer appends each micro-batch through Spark's file sink, whose
commit log together with the source offsets in the checkpoint makes the
archive exactly once across restarts. The batch writer lays out (or
compacts) an archive with few large files per stock.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.schemas import TRADE_COLUMNS

# Rows per archive file; seven narrow columns compress to roughly 20-40 bytes
# a row, so this is of the order of 100 MB files.
DEFAULT_ROWS_PER_FILE = 4_000_000
# The most items that a heavy-hitter sketch can track.
SKETCH_ITEMS = 1_000_000


def hot_stocks(trades: DataFrame, rows_per_file: int) -> DataFrame:
    """(stock, files) of the stocks with more trades than one file takes.

    They are found with a heavy-hitter sketch in one pass, so no table of all
    stocks is built. No more than ``rows / rows_per_file`` stocks can need a second
    file, and that many are asked of the sketch, so the result is as small.
    An empty code and a null share one directory and count as one stock.
    """
    most = trades.count() // rows_per_file
    if not most:
        return trades.sparkSession.createDataFrame([], "stock string, files int")
    k = min(most, SKETCH_ITEMS // 4)
    found = trades.select(F.coalesce("stock", F.lit("")).alias("stock")).select(
        F.inline(F.expr(f"approx_top_k(stock, {k}, {max(10_000, 4 * k)})"))
    )
    files = F.ceil(F.col("count") / rows_per_file).cast("int")
    return found.select(F.col("item").alias("stock"), files.alias("files")).where("files > 1")


def _bucket(files: Column) -> Column:
    """One of a stock's files, by a hash of the whole row."""
    return F.pmod(F.xxhash64(*TRADE_COLUMNS), F.coalesce(files, F.lit(1)))


def stream_files(past: DataFrame, tasks: int) -> dict[str, int]:
    """Over how many of a stream's tasks to spread each hot stock, judged by past trades.

    A stock is hot if it has more than its even share of one task. There are no
    more of those than tasks.
    """
    rows_per_task = max(1, -(-past.count() // tasks))
    return {r["stock"]: r["files"] for r in hot_stocks(past, rows_per_task).collect()}


def write_archive(trades: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Write trades as one directory per stock with as few files as the size allows.

    A stock gets about ``rows / rows_per_file`` files, one at least (the size is a
    target: buckets that share a task share a file). The rows of a hot stock are
    dealt into that many buckets, so a stock holding a third of all rows is
    split over many tasks instead of landing in one. Codes that differ in case
    or trailing spaces stay distinct; null stocks share the default partition
    and read back null.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    rows = trades.select(*TRADE_COLUMNS)
    hot = hot_stocks(rows, rows_per_file).persist()  # small by its bound; needed for its total and in the join
    extra = hot.agg(F.sum("files")).first()[0] or 0
    stocks = rows.agg(F.approx_count_distinct("stock")).first()[0]
    (
        rows.join(F.broadcast(hot.withColumnRenamed("stock", "_stock")), F.coalesce("stock", F.lit("")) == F.col("_stock"), "left")
        .select(*TRADE_COLUMNS, _bucket(F.col("files")).alias("bucket"))
        .repartition(max(1, stocks + extra), "stock", "bucket")
        .drop("bucket")
        .write.mode("errorifexists")
        .partitionBy("stock")
        .parquet(path)
    )
    hot.unpersist()


def archive_stream(
    trades: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    files_per_stock: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Append a trade stream to the archive, partitioned by stock.

    Each micro-batch is shuffled by stock before the file sink, so a batch
    writes one file per stock instead of one per stock and task. The stocks in
    ``files_per_stock`` are spread over that many tasks and files; get them from
    past trades with ``stream_files``. The number of tasks is fixed: left to
    adaptive execution, a small batch would write all its files one after
    another in a single task.
    """
    tasks = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = trades.select(*TRADE_COLUMNS)
    if files_per_stock:
        files = F.create_map(*[F.lit(x) for item in files_per_stock.items() for x in item])
        rows = rows.repartition(tasks, "stock", _bucket(F.try_element_at(files, F.coalesce("stock", F.lit("")))))
    else:
        rows = rows.repartition(tasks, "stock")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("stock")
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
