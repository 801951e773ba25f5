"""Operators: DataFrame-to-DataFrame transformations over trades and their outputs.

Each operator works the same on a batch table and on a stream where Spark
allows it, and uses only built-in expressions.
"""

from tradewind.operators.changelog import (
    changelog_messages,
    decoded_changelog,
    latest_per_key,
    messages_to_stats,
)
from tradewind.operators.parse import (
    decode_payloads,
    malformed,
    malformed_records,
    parse_lines,
    parse_records,
    parse_trades,
    well_formed,
)
from tradewind.operators.reconcile import changelog_vs_archive, report_vs_expected
from tradewind.operators.report import report_only, report_rows, upsert_rows
from tradewind.operators.stats import hourly_stats, merge_stats, window_stats
from tradewind.operators.windows import tumbling_window, with_window

__all__ = [
    "changelog_messages",
    "changelog_vs_archive",
    "decode_payloads",
    "decoded_changelog",
    "hourly_stats",
    "latest_per_key",
    "malformed",
    "malformed_records",
    "merge_stats",
    "messages_to_stats",
    "parse_lines",
    "parse_records",
    "parse_trades",
    "report_only",
    "report_rows",
    "report_vs_expected",
    "tumbling_window",
    "upsert_rows",
    "well_formed",
    "window_stats",
    "with_window",
]
