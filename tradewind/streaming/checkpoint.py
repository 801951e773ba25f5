"""Running statistics read out of a streaming query's checkpoint.

A query that keeps running statistics saves them in its checkpoint after every
micro-batch. They can be read from there without the trades behind them,
which the topic may no longer keep. Reading changes nothing in the
checkpoint, and a query may run or go on from it at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.windows import HOUR

# How Spark names the operator that saves a streaming aggregate's state.
_AGGREGATE = "stateStoreSave"


def saved_stats(
    spark: SparkSession,
    checkpoint: str,
    batch_id: int | None = None,
    duration_seconds: int = HOUR,
) -> DataFrame:
    """Every (stock, window) in the state that a statistics query saved after a micro-batch.

    ``checkpoint`` is the query's own folder, ``batch_id`` the micro-batch, the
    last finished one by default. Spark keeps the state of the last
    ``spark.sql.streaming.minBatchesToRetain`` micro-batches. A query with a
    lateness bound drops finished windows from its state, so they are missing
    here too. ``trades`` is there if the query counts trades.

    Each state partition is read by a task of its own.
    """
    operators = (
        spark.read.format("state-metadata").load(checkpoint)
        .where(F.col("operatorName") == _AGGREGATE).select("operatorId").distinct().collect()
    )
    if len(operators) != 1:
        raise ValueError(f"expected one running aggregate in {checkpoint}, found {len(operators)}")
    reader = spark.read.format("statestore").option("operatorId", operators[0]["operatorId"])
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint)

    if "window" in state.schema["key"].dataType.names:  # kept by a query with a lateness bound
        start, end = F.col("key.window.start"), F.col("key.window.end")
    else:
        start = F.col("key.window_start")
        end = start + F.make_dt_interval(secs=F.lit(int(duration_seconds)))
    counted = [F.col("value.count").alias("trades")] if "count" in state.schema["value"].dataType.names else []
    return state.select(
        F.col("key.stock").alias("stock"), start.alias("window_start"), end.alias("window_end"),
        F.col("value.min").alias("min_price"), F.col("value.max").alias("max_price"),
        F.col("value.sum").alias("volume"), *counted,
    )
