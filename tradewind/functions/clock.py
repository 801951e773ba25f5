"""Reading trade times and writing UTC times, independent of the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The start of a trade time field: Y-M-D h:m:s, numbers possibly unpadded.
# Anything after the seconds (fractions, 'Z', more text) is ignored.
TIME_PATTERN = r"^\s*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
# The same start as one group, split into its six numbers afterwards.
TIME_PREFIX_PATTERN = r"^\s*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)"
# The UTC text form used by change-log keys.
TEXT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

_SECONDS_PER_DAY = 86400
# Seconds from the epoch to 0001-01-01 and to 10000-01-01, the range of years 1-9999.
_FIRST_SECOND = -62135596800
_END_SECOND = 253402300800


def plain_time(field: Column) -> Column:
    """The UTC timestamp of a field that is exactly 'YYYY-MM-DD hh:mm:ss', else null.

    Nearly all trades have this form, which a cast reads many times faster than
    ``time_numbers``. The separators are checked, since the cast takes other forms too.
    """
    separators = {5: "-", 8: "-", 11: " ", 14: ":", 17: ":"}
    plain = (F.length(field) == 19) & (field >= "0001")
    for position, separator in separators.items():
        plain = plain & (F.substring(field, position, 1) == separator)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (field.try_cast("timestamp_ntz") - epoch).cast("interval second").cast("bigint")
    return F.when(plain, F.timestamp_seconds(seconds))


def time_numbers(field: Column) -> Column:
    """The six numbers Y, M, D, h, m, s at the start of a time field, as text.

    One regular expression finds the prefix, which is then cut at its separators;
    a field without the shape gives an array whose elements past the first are null.
    """
    prefix = F.regexp_extract(field, TIME_PREFIX_PATTERN, 1)
    for separator in " :":
        prefix = F.replace(prefix, F.lit(separator), F.lit("-"))
    return F.split(prefix, "-", -1)


def _time_parts(field: Column, pattern: str = TIME_PATTERN) -> list[Column]:
    if pattern == TIME_PATTERN:
        numbers = time_numbers(field)
        return [F.get(numbers, i).try_cast("bigint") for i in range(6)]
    return [F.regexp_extract(field, pattern, i).try_cast("bigint") for i in range(1, 7)]


def _numbers_parts(numbers: Column) -> list[Column]:
    return [F.get(numbers, i).try_cast("bigint") for i in range(6)]


def _in_range(part: Column, low: int, high: int) -> Column:
    return part.between(low, high)


def standard_trade_time(field: Column, numbers: Column | None = None) -> Column:
    """The field's time as a UTC timestamp to the whole second.

    An impossible date or time (30 February, hour 24, second 60) or text without
    the Y-M-D h:m:s start gives null. ``numbers`` may pass ``time_numbers(field)``
    computed once upstream.
    """
    y, mo, d, h, mi, s = _numbers_parts(time_numbers(field) if numbers is None else numbers)
    valid = (
        _in_range(y, 1, 9999) & _in_range(mo, 1, 12) & _in_range(d, 1, 31)
        & _in_range(h, 0, 23) & _in_range(mi, 0, 59) & _in_range(s, 0, 59)
    )
    stamp = F.try_make_timestamp(
        y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
        h.try_cast("int"), mi.try_cast("int"), s.try_cast("int"), F.lit("UTC"),
    )
    return F.when(valid, stamp)


def legacy_trade_time(field: Column, numbers: Column | None = None) -> Column:
    """The legacy reading of the time, with month read as minutes.

    The result is 1 January of year Y plus D-1 days, h hours (0 when h is 12),
    m minutes and s seconds, in UTC: the month is ignored and out-of-range
    numbers roll over. A year outside 1-9999 or a field without the shape gives
    null, as does a result outside years 1-9999.
    """
    y, _mo, d, h, mi, s = _numbers_parts(time_numbers(field) if numbers is None else numbers)
    year_start = F.try_make_timestamp(
        y.try_cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    hours = F.when(h == 12, F.lit(0)).otherwise(h)
    offset = F.try_add(
        F.try_add(
            F.try_multiply(F.try_subtract(d, F.lit(1)), F.lit(_SECONDS_PER_DAY)),
            F.try_multiply(hours, F.lit(3600)),
        ),
        F.try_add(F.try_multiply(mi, F.lit(60)), s),
    )
    seconds = F.try_add(F.unix_seconds(year_start), offset)
    valid = _in_range(y, 1, 9999) & (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND)
    return F.when(valid, F.timestamp_seconds(seconds))


def utc_time_from_text(text: Column) -> Column:
    """Parse an exact 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp, else null."""
    y, mo, d, h, mi, s = [p.try_cast("int") for p in _time_parts(text, TEXT_TIME_PATTERN)]
    return F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))


def utc_text(ts: Column) -> Column:
    """A timestamp as UTC wall-clock text, 'yyyy-MM-dd HH:mm:ss', whatever the session zone.

    The text is made from a timestamp without a zone, since the UTC time may be
    an hour that the session zone skips.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))).cast("string")


def hour_of_day(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp, as an int."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_seconds(ts) / 3600)
