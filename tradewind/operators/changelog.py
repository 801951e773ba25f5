"""The change log of hourly statistics: rendering, compaction and reading back.

A message is keyed by ``<stock> <window start>.0 <window end>.0`` and holds
``<hour>|<stock>|<min>|<max>|<volume>``. A key's later messages supersede
earlier ones, so the current statistics are the value with the greatest
offset per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.clock import hour_of_day, utc_time_from_text
from tradewind.functions.render import message_key, message_value
from tradewind.functions.text import decode_utf8, integer_field, number_field

# A key: the stock (any text, even empty or with spaces), then two UTC times.
KEY_PATTERN = (
    r"(?s)^(.*) ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\.0"
    r" ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\.0$"
)


# Messages of one key that a single task looks at before re-sent ones are gone.
STRETCH = 1_000_000


def changelog_messages(stats: DataFrame) -> DataFrame:
    """One keyed text message per statistics row."""
    c = F.col
    return stats.select(
        message_key(c("stock"), c("window_start"), c("window_end")).alias("key"),
        message_value(c("stock"), c("window_start"), c("min_price"), c("max_price"), c("volume")).alias("value"),
    )


def latest_per_key(messages: DataFrame, order: str = "offset") -> DataFrame:
    """The current message of each key: the value with the greatest ``order``.

    Copies of a record carry the same offset and value, so they need no
    separate dedupe. ``max_by`` is a plain aggregate: partial per task, then
    one shuffle on the key.
    """
    return messages.groupBy("key").agg(F.max_by("value", order).alias("value"))


def message_revisions(messages: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """A key's messages without those that repeat the value just before them.

    Takes key, value, offset and timestamp; returns key, revision (counted
    from 1 in offset order), value and published_at. A value that comes back
    after another one is a new revision.

    A log re-sends every key after every batch, so one key may have any number
    of messages. Repeats are dropped within stretches of offsets first, each
    key and stretch on its own; only what is left meets in the key's window.
    """
    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("offset")
        earlier = F.lag(F.struct("value")).over(before)
        return rows.withColumn("_earlier", earlier).where(
            F.col("_earlier").isNull() | ~F.col("_earlier.value").eqNullSafe(F.col("value"))
        ).drop("_earlier")

    rows = messages.select(
        "key", "value", "offset", "timestamp", F.floor(F.col("offset") / stretch).alias("_stretch")
    )
    kept = changes(changes(rows, "key", "_stretch"), "key")
    number = F.row_number().over(Window.partitionBy("key").orderBy("offset"))
    return kept.select(
        "key", number.cast("long").alias("revision"), "value", F.col("timestamp").alias("published_at")
    )


def decoded_changelog(records: DataFrame) -> DataFrame:
    """Change-log records with key and value decoded as UTF-8 text."""
    return records.select(
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        "partition",
        "offset",
    )


def messages_to_stats(messages: DataFrame) -> DataFrame:
    """Read current messages back into statistics rows.

    A key whose value lacks 5 fields, whose numbers do not parse, or whose
    hour or stock disagree with the key is left out.
    """
    key = F.col("key")
    parts = F.split(F.col("value"), r"\|", -1)
    window_start = utc_time_from_text(F.regexp_extract(key, KEY_PATTERN, 2))
    window_end = utc_time_from_text(F.regexp_extract(key, KEY_PATTERN, 3))
    rows = messages.select(
        F.regexp_extract(key, KEY_PATTERN, 1).alias("stock"),
        F.regexp_like(key, F.lit(KEY_PATTERN)).alias("key_ok"),
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        F.size(parts).alias("n_parts"),
        integer_field(F.get(parts, 0)).alias("hour"),
        F.get(parts, 1).alias("value_stock"),
        number_field(F.get(parts, 2)).alias("min_price"),
        number_field(F.get(parts, 3)).alias("max_price"),
        integer_field(F.get(parts, 4)).alias("volume"),
    )
    ok = (
        F.col("key_ok")
        & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
        & (F.col("n_parts") == 5)
        & F.col("hour").isNotNull()
        & (F.col("hour") == hour_of_day(F.col("window_start")))
        & (F.col("value_stock") == F.col("stock"))
        & F.col("min_price").isNotNull() & F.col("max_price").isNotNull()
        & F.col("volume").isNotNull()
    )
    return rows.where(ok).select(
        "stock", "window_start", "window_end", "min_price", "max_price", "volume"
    )
