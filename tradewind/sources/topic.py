"""The trade topic: records with the shape a streaming topic source delivers.

Three ways in, all giving the same ``RECORD`` columns:

* ``trade_topic_stream`` subscribes to a Kafka topic (needs the Kafka
  connector on the classpath);
* ``record_files_stream`` streams record-shaped Parquet files as they land,
  for replaying a topic dump;
* ``read_records`` reads a topic dump as a batch table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tradewind.schemas import RECORD

RECORD_ID = ["topic", "partition", "offset"]
# File streams skip files a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump (Parquet with the record columns) as a batch DataFrame."""
    return spark.read.schema(RECORD).parquet(path)


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each record once: rows equal in (topic, partition, offset) are copies.

    Copies are identical rows, so ``distinct`` over the record id and the
    ``columns`` needed downstream (all by default) is a dedupe by id. It runs
    as a hash aggregate whose keys are those columns: partial in every task,
    then one shuffle keyed by the record id, which spreads evenly whatever
    the stock mix.
    """
    cols = list(columns) if columns else records.columns
    for c in RECORD_ID:
        if c not in cols:
            cols.insert(0, c)
    return records.select(*cols).distinct()


def _in_offsets(starting: Mapping[int, int], ending: Mapping[int, int]) -> Column:
    """Whether a record lies in its partition's range, as plain comparisons that a scan can skip by."""
    partitions = sorted({*starting, *ending})
    inside = ~F.col("partition").isin(partitions)
    for partition in partitions:
        own = F.col("partition") == partition
        if partition in starting:
            own = own & (F.col("offset") >= starting[partition])
        if partition in ending:
            own = own & (F.col("offset") < ending[partition])
        inside = inside | own
    return inside


def records_in_range(
    records: DataFrame,
    starting_offsets: str | Mapping[int, int] = "earliest",
    ending_offsets: str | Mapping[int, int] = "latest",
) -> DataFrame:
    """The records a topic read over an offset range delivers, each once.

    ``starting_offsets`` is 'earliest', 'latest' or a map from partition to
    the first offset; ``ending_offsets`` is 'latest' or a map from partition to
    an exclusive end. A partition missing from a map starts at its earliest
    offset or runs to its end. The table is a finished backlog, so starting at
    'latest' delivers nothing. The maps hold one entry per partition, so they
    become literals in a filter that reaches the scan.
    """
    if isinstance(starting_offsets, str) and starting_offsets not in ("earliest", "latest"):
        raise ValueError(f"unknown starting offsets {starting_offsets!r}")
    if isinstance(ending_offsets, str) and ending_offsets != "latest":
        raise ValueError(f"unknown ending offsets {ending_offsets!r}")
    if starting_offsets == "latest":
        return distinct_records(records.where(F.lit(False)))
    starting = {} if isinstance(starting_offsets, str) else starting_offsets
    ending = {} if isinstance(ending_offsets, str) else ending_offsets
    if not starting and not ending:
        return distinct_records(records)
    return distinct_records(records.where(_in_offsets(starting, ending)))


def trade_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = 10000,
    extra_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the trade topic on a Kafka cluster.

    The source's own servers are passed here; they are separate from the
    output topic's servers. ``max_offsets_per_trigger`` caps each micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def files_reader(
    spark: SparkSession, max_files_per_trigger: int | None, max_file_age: str, max_bytes_per_trigger: int | None
) -> DataStreamReader:
    """A reader of landed files whose micro-batches are capped in bytes if that is given, else in files."""
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_bytes_per_trigger:
        return reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def record_files_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 1, max_file_age: str = ANY_AGE,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream record-shaped Parquet files from a landing directory.

    Files are taken in modification-time order, ``max_files_per_trigger`` per
    micro-batch, or as many as ``max_bytes_per_trigger`` allows (one at least);
    a file name is never read twice by one checkpoint. Files that
    are older than the newest one seen by more than ``max_file_age`` are
    skipped; by default none is.
    """
    reader = files_reader(spark, max_files_per_trigger, max_file_age, max_bytes_per_trigger)
    return reader.schema(RECORD).parquet(path).select(*RECORD.fieldNames())
