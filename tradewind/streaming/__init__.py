"""Structured Streaming: the trade stream, running statistics and the application.

The running statistics are Spark's streaming aggregate with no watermark on
trade time, so a trade of any lateness revises its window. State is kept in
the checkpointed state store and each micro-batch emits either every group
(complete output, for the change log) or the groups it touched (update
output, for the report).
"""

from tradewind.streaming.app import OUTPUT_MODES, TradeApp
from tradewind.streaming.checkpoint import saved_stats
from tradewind.streaming.stats import (
    capture_batches,
    dedupe_records,
    drain,
    late_revisions,
    read_captured,
    revise_batches,
    stats_stream,
    trades_stream,
)

__all__ = [
    "OUTPUT_MODES",
    "TradeApp",
    "capture_batches",
    "dedupe_records",
    "drain",
    "late_revisions",
    "read_captured",
    "revise_batches",
    "saved_stats",
    "stats_stream",
    "trades_stream",
]
