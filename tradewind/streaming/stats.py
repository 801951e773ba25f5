"""Streaming trades and running hourly statistics, with per-batch capture."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.parse import malformed, parse_records, well_formed
from tradewind.operators.stats import window_stats
from tradewind.operators.windows import HOUR
from tradewind.session import large_state
from tradewind.sources.topic import RECORD_ID
from tradewind.streaming.checkpoint import saved_stats


def dedupe_records(records: DataFrame, within: str | None = None) -> DataFrame:
    """Drop copies of a record (same topic, partition and offset) from a stream.

    By default nothing is dropped: a topic source never delivers an offset
    twice, and a dump with copies is best freed of them before it is streamed
    (``tradewind.sources.distinct_records``). ``within`` (e.g. "1 day") keeps
    record ids for so long of publish time instead. It sets a watermark on
    publish time, so records published that much before the newest one seen
    are dropped too, copies or not.
    """
    if within is None:
        return records
    return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(RECORD_ID)


def parsed_stream(records: DataFrame, time_mode: str = "standard",
                  dedupe_within: str | None = None) -> DataFrame:
    """Records of a stream parsed, with their ids and the malformed reason."""
    return parse_records(dedupe_records(records, dedupe_within), time_mode)


def trades_stream(records: DataFrame, time_mode: str = "standard",
                  dedupe_within: str | None = None) -> DataFrame:
    """Typed trades of a record stream; malformed records are left out."""
    return well_formed(parsed_stream(records, time_mode, dedupe_within))


def quarantine_stream(parsed: DataFrame, ids: list[str], path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start a query that appends malformed input with its reason to ``path``."""
    writer = (
        malformed(parsed, ids).writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stats_stream(
    trades: DataFrame,
    duration_seconds: int = HOUR,
    with_count: bool = False,
    lateness: str | None = None,
) -> DataFrame:
    """Running window statistics of a trade stream.

    By default there is no lateness bound: a trade of any lateness revises
    its window, and state keeps every (stock, window). ``lateness`` (e.g.
    "6 hours") sets a watermark on trade time instead: in update output,
    trades older than the watermark are dropped and finished windows leave
    the state, which then stays bounded. A stream has one watermark, so this
    is for live topics, whose records need no dedupe (``dedupe_within=None``).
    """
    if lateness:
        trades = trades.withWatermark("ts", lateness)
    return window_stats(trades, duration_seconds, with_count=with_count, event_time_key=bool(lateness))


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        # One folder per batch, replaced when a batch is replayed, so the
        # capture is exact even though foreachBatch runs at least once.
        df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
    return write


def capture_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's output to ``path/batch_id=<n>``."""
    writer = (
        stream.writeStream.foreachBatch(_write_batch(path))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    with large_state(stream.sparkSession):
        return writer.start()


def read_captured(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read captured batches back; ``batch_id`` comes from the folder names."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def drain(queries: list[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait until every query has drained its input; if one fails, stop all and raise.

    The queries are polled together, so a failure in any of them stops the
    others at once instead of after they finish.
    """
    try:
        while True:
            failed = [q for q in queries if q.exception() is not None]
            if failed:
                raise failed[0].exception()
            running = [q for q in queries if q.isActive]
            if not running:
                return
            running[0].awaitTermination(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def late_revisions(updates: DataFrame, earlier: DataFrame) -> DataFrame:
    """The windows of one micro-batch that already had trades, with values before and after.

    ``updates`` holds the groups the batch touched, ``earlier`` every group as it
    was before the batch, both with their number of trades.
    """
    before = earlier.select(*[F.col(c).alias(f"prev_{c}") for c in updates.columns])
    same = F.col("stock").eqNullSafe(F.col("prev_stock")) & (F.col("window_start") == F.col("prev_window_start"))
    return updates.join(before, same).select(
        "stock", "window_start", "prev_min_price", "prev_max_price", "prev_volume", "min_price", "max_price", "volume",
        (F.col("trades") - F.col("prev_trades")).alias("late_trades"),
    )


def revise_batches(stats: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start a query that writes, with each micro-batch, the windows that it revised.

    ``stats`` are running statistics with their number of trades. What a window
    held before the batch comes from the state that the query itself saved
    after the batch before. A batch's touched groups are written to
    ``path/updates`` and its revisions to ``path/revisions``, one folder a batch.
    """
    def revise(touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        # Written before it is joined: a join with no earlier groups would skip
        # the batch, and the query's state with it.
        _write_batch(f"{path}/updates")(touched, batch_id)
        updates = spark.read.schema(touched.schema).parquet(f"{path}/updates/batch_id={int(batch_id)}")
        earlier = saved_stats(spark, checkpoint, batch_id - 1) if batch_id else updates.limit(0)
        _write_batch(f"{path}/revisions")(late_revisions(updates, earlier), batch_id)

    writer = (
        stats.writeStream.foreachBatch(revise)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with large_state(stats.sparkSession):
        return writer.start()
