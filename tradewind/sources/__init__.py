"""Sources: the trade topic (records), landed trade files and the archive."""

from tradewind.sources.archive import read_archive, read_archive_stock
from tradewind.sources.topic import (
    distinct_records,
    read_records,
    record_files_stream,
    records_in_range,
    trade_topic_stream,
)

__all__ = [
    "distinct_records",
    "read_archive",
    "read_archive_stock",
    "read_records",
    "record_files_stream",
    "records_in_range",
    "trade_topic_stream",
]
