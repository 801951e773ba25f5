"""Sinks: the Parquet archive, the change-log topic and the SQL report."""

from tradewind.sinks.archive import archive_stream, hot_stocks, stream_files, write_archive
from tradewind.sinks.report_store import JdbcReportStore, ParquetReportStore, jdbc_upsert_sql
from tradewind.sinks.topic import TopicTarget

__all__ = [
    "JdbcReportStore",
    "ParquetReportStore",
    "TopicTarget",
    "archive_stream",
    "hot_stocks",
    "jdbc_upsert_sql",
    "stream_files",
    "write_archive",
]
