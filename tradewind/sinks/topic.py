"""The change-log topic: keyed text messages, at least once.

A ``TopicTarget`` is either a Kafka topic (``servers`` and ``topic``) or a
directory that stands in for one (``path``): each micro-batch's messages are
written to their own ``batch_id=<n>`` folder, replacing that folder when a
batch is replayed, so the directory's content per batch is exact and the
last message per key is the one of the greatest batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.changelog import latest_per_key
from tradewind.session import large_state

TOPIC_DIR_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


@dataclass(frozen=True)
class TopicTarget:
    """Where change-log messages go: a Kafka topic or a topic directory."""

    servers: str | None = None
    topic: str | None = None
    path: str | None = None

    def validate(self) -> None:
        if self.path is None and not (self.servers and self.topic):
            raise ValueError("a topic target needs servers and topic, or a path")


def write_batch_to_dir(messages: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's messages to its own folder of the topic directory."""
    (
        messages.select("key", "value")
        .write.mode("overwrite")
        .parquet(f"{path}/batch_id={int(batch_id)}")
    )


def publish_stream(
    messages: DataFrame,
    target: TopicTarget,
    checkpoint: str,
    output_mode: str = "complete",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish a stream of (key, value) messages to the target topic."""
    target.validate()
    rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if target.path is None:
        writer = (
            rows.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", target.topic)
        )
    else:
        path = target.path
        writer = rows.writeStream.foreachBatch(lambda df, bid: write_batch_to_dir(df, path, bid))
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    with large_state(messages.sparkSession):
        return writer.start()


def read_topic_dir(spark: SparkSession, path: str) -> DataFrame:
    """Every message in a topic directory with the batch that published it."""
    return spark.read.schema(TOPIC_DIR_SCHEMA).option("basePath", path).parquet(path)


def last_message_per_key(spark: SparkSession, path: str) -> DataFrame:
    """The current message of each key in a topic directory."""
    return latest_per_key(read_topic_dir(spark, path), order="batch_id")
