"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from built-in Spark
expressions, so parsing and rendering stay inside whole-stage codegen.
"""

from tradewind.functions.clock import (
    epoch_hour,
    hour_of_day,
    legacy_trade_time,
    standard_trade_time,
    utc_day,
    utc_text,
    utc_time_from_text,
)
from tradewind.functions.text import (
    decode_utf8,
    integer_field,
    number_field,
    strip_brackets,
    trade_fields,
)

__all__ = [
    "decode_utf8",
    "epoch_hour",
    "hour_of_day",
    "integer_field",
    "legacy_trade_time",
    "number_field",
    "standard_trade_time",
    "strip_brackets",
    "trade_fields",
    "utc_day",
    "utc_text",
    "utc_time_from_text",
]
