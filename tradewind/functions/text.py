"""Text handling for trade lines: decoding, field splitting and number checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole field that is an integer: optional sign and digits, spaces around allowed.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A whole field that is a decimal number with an optional exponent, spaces around
# allowed. 'NaN', 'Infinity', '$5' and '1.2.3' do not match.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def strip_brackets(line: Column) -> Column:
    """Delete every '[' and ']' from a line."""
    return F.replace(F.replace(line, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))


def trade_fields(line: Column) -> Column:
    """Split a line on every comma, keeping empty fields; quotes protect nothing."""
    return F.split(strip_brackets(line), ",", -1)


def integer_field(field: Column) -> Column:
    """The field as a 64-bit integer, or null when it is not one (or overflows)."""
    return F.regexp_extract(field, INTEGER_PATTERN, 1).try_cast("bigint")


def number_field(field: Column) -> Column:
    """The field as a double, or null when it is not a decimal number."""
    return F.regexp_extract(field, NUMBER_PATTERN, 1).try_cast("double")
