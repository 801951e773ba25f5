"""Turning trade lines into typed trades, with a quarantine for malformed lines.

A line is ``trans_id,time,stock,seller,buyer,price,volume``. Every '[' and
']' is deleted, the line is split on every comma (quotes protect nothing) and
fields past the seventh are ignored. The checks, in order, give the first
reason a line is malformed:

* ``null_value``: no payload;
* ``too_few_fields``: fewer than 7 fields;
* ``bad_trans_id``: field 1 is not a 64-bit integer;
* ``bad_price``: field 6 is not a decimal number (an exponent is allowed);
* ``bad_volume``: field 7 is not a 64-bit integer.

Spaces around numbers are allowed and negative numbers stay. An unreadable
time is not malformed: the trade keeps a null ``ts``, is archived, and falls
in no window. Everything is one projection of built-in expressions, so the
parser runs inside whole-stage codegen with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.clock import legacy_trade_time, plain_time, standard_trade_time, time_numbers
from tradewind.functions.text import decode_utf8, integer_field, number_field, trade_fields
from tradewind.schemas import TRADE_COLUMNS

TIME_MODES = ("standard", "legacy")

REASONS = ("null_value", "too_few_fields", "bad_trans_id", "bad_price", "bad_volume")


def trade_time(field: Column, time_mode: str = "standard", numbers: Column | None = None) -> Column:
    """The trade time of a field in the given mode ('standard' or 'legacy')."""
    if time_mode == "standard":
        return standard_trade_time(field, numbers)
    if time_mode == "legacy":
        return legacy_trade_time(field, numbers)
    raise ValueError(f"unknown time mode {time_mode!r}; expected one of {TIME_MODES}")


def parse_lines(lines: DataFrame, line: str = "line", time_mode: str = "standard") -> DataFrame:
    """Add the trade columns and a ``reason`` column (null when well formed).

    All input columns are kept, so callers can carry record or file ids into
    the quarantine.

    The line is split once, in a projection. A plainly written time is read by
    a cast; only other times are cut into numbers, once. The typed values and
    the reason are then produced by one generator. A filter on parsed columns
    (well formed, timed) cannot move below a generator, so every line is parsed
    exactly once instead of once for the filter and again for the output.
    """
    if time_mode not in TIME_MODES:
        raise ValueError(f"unknown time mode {time_mode!r}; expected one of {TIME_MODES}")
    keep = lines.columns
    text = F.col(line)
    split = lines.select(*keep, trade_fields(text).alias("_fields"))
    fields = F.col("_fields")
    # The legacy reading takes months and hours that no calendar has, so it needs the numbers.
    plain = plain_time(F.get(fields, 1)) if time_mode == "standard" else F.lit(None).cast("timestamp")
    split = split.select(*keep, "_fields", plain.alias("_plain"))
    numbers = F.when(F.col("_plain").isNull(), time_numbers(F.get(fields, 1)))
    split = split.select(*keep, "_fields", "_plain", numbers.alias("_time"))
    typed = split.select(
        *keep,
        F.size(fields).alias("_n"),
        integer_field(F.get(fields, 0)).alias("_trans_id"),
        F.coalesce("_plain", trade_time(F.get(fields, 1), time_mode, F.col("_time"))).alias("_ts"),
        F.get(fields, 2).alias("_stock"),
        F.get(fields, 3).alias("_seller"),
        F.get(fields, 4).alias("_buyer"),
        number_field(F.get(fields, 5)).alias("_price"),
        integer_field(F.get(fields, 6)).alias("_volume"),
    )
    c = F.col
    reason = (
        F.when(text.isNull(), F.lit("null_value"))
        .when(c("_n") < 7, F.lit("too_few_fields"))
        .when(c("_trans_id").isNull(), F.lit("bad_trans_id"))
        .when(c("_price").isNull(), F.lit("bad_price"))
        .when(c("_volume").isNull(), F.lit("bad_volume"))
    )
    parsed = F.struct(
        c("_trans_id").alias("trans_id"),
        c("_ts").alias("ts"),
        c("_stock").alias("stock"),
        c("_seller").alias("seller"),
        c("_buyer").alias("buyer"),
        c("_price").alias("price"),
        c("_volume").alias("volume"),
        reason.alias("reason"),
    )
    return typed.select(*keep, F.inline(F.array(parsed)))


def well_formed(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """The typed trades of parsed lines.

    With ``strict`` the job fails on the first malformed line and names it.
    The check sits in the filter, where column pruning cannot remove it.
    """
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("malformed trade ("), F.col("reason"), F.lit("): "),
                     F.coalesce(F.col("line"), F.lit("<null>")))
        )
        keep = F.when(F.col("reason").isNotNull(), failure).otherwise(F.lit(True))
        return parsed.where(keep).select(*TRADE_COLUMNS)
    return parsed.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def malformed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """The malformed lines with the ``keep`` columns, the line and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def decode_payloads(records: DataFrame) -> DataFrame:
    """Record values as UTF-8 text lines; the envelope is dropped."""
    return records.select(decode_utf8(F.col("value")).alias("line"))


def parse_records(records: DataFrame, time_mode: str = "standard", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse record values, keeping the record id columns for the quarantine.

    Every input row is parsed; drop copies of a record first when the input
    may hold them (``tradewind.sources.distinct_records`` for tables, the
    stream's dedupe for streams). ``keep`` names more record columns to carry
    along.
    """
    lines = records.select(
        "topic", "partition", "offset", *keep, decode_utf8(F.col("value")).alias("line")
    )
    return parse_lines(lines, "line", time_mode)


def parse_trades(records: DataFrame, time_mode: str = "standard", strict: bool = False) -> DataFrame:
    """Typed trades of records; malformed records are left out (or fail, with ``strict``)."""
    return well_formed(parse_records(records, time_mode), strict=strict)


def malformed_records(records: DataFrame) -> DataFrame:
    """Records that cannot become a trade: topic, partition, offset, line, reason."""
    return malformed(parse_records(records), ["topic", "partition", "offset"])
