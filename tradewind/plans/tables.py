"""Loading the named tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.schemas import DROP_LINE, RECORD, REPORT, TRADE


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade topic dump: one row per record, copies included."""
    return spark.read.schema(RECORD).parquet(table_path(tables_dir, "trade_messages"))


def stats_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change-log topic dump of hourly statistics."""
    return spark.read.schema(RECORD).parquet(table_path(tables_dir, "stats_changelog"))


def trade_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed trade files, one row per (file_name, line_no)."""
    return spark.read.schema(DROP_LINE).parquet(table_path(tables_dir, "trade_drops"))


def trade_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades archived by earlier runs."""
    return spark.read.schema(TRADE).parquet(table_path(tables_dir, "trade_archive"))


def hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored SQL report."""
    return spark.read.schema(REPORT).parquet(table_path(tables_dir, "hour_report"))
