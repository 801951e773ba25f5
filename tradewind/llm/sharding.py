"""Deal rows into weighted shards by rendezvous hashing.

Every shard draws a number for every key, and the shard with the highest one
gets the row. Nothing but the key and the shards decides, so a row is in
the same shard in every run, whatever the other rows are. A new shard draws
against the old ones: it takes rows from each of them, and none moves between
old shards.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.lineage import shared_folder
from tradewind.llm.positions import numbered


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """(number, shard), the number being the weight over an exponential variate."""
    # The hash's upper 53 bits as a fraction between 0 and 1, both excluded.
    fraction = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / float(1 << 53)
    return F.struct((-weight / F.ln(fraction)).alias("draw"), shard.alias("shard"))


def winning_draw(key: Column, weights: Mapping[int, float]) -> Column:
    """The highest draw for a key among shards, as (draw, shard).

    A shard's share of the keys is its weight's share of all weights. Keys count
    as text, so that 7 is the same key in any column type; a null key is a key
    like others.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give at least one shard, each with a weight above 0")
    key = F.coalesce(key.cast("string"), F.lit(""))
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in weights.items()])
    return F.array_max(F.transform(shards, lambda s: _draw(key, s["shard"], s["weight"])))


def shard_rows(rows: DataFrame, weights: Mapping[int, float], path: str, key: str = "doc_id", added: Mapping[int, float] | None = None) -> DataFrame:
    """The rows with ``shard``, ``slot`` and, for the shards in ``added``, ``grown_shard``.

    A slot is a row's number in its shard, from 0 without gaps, in key order.
    ``grown_shard`` is where the row goes once the added shards are there too;
    without any it is null. The rows are written to ``path`` in the order of
    shards and slots, in files of even size, so a shard of any size can be
    read or sent on in pieces. Rows that share a key share a shard. Columns that
    the rows already have by one of the three names are replaced.
    """
    kept = [f"row.`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    best = winning_draw(F.col(f"`{key}`"), weights)
    dealt = rows.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("key"), best.alias("best"))
    grown = F.lit(None).cast("int")
    if added:
        grown = F.greatest("best", winning_draw(F.col("key"), added))["shard"]
    dealt = dealt.select("row", "key", F.col("best.shard").alias("shard"), grown.alias("grown_shard"))
    return numbered(dealt, "shard", ["key"], path).select(*kept, "shard", F.col("position").alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 40 equal shards, and where each would go with one more."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    return shard_rows(documents, dict.fromkeys(range(40), 1.0), f"{shared_folder(spark)}/shards-{uuid4().hex}", added={40: 1.0})
