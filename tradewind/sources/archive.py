"""Reading the trade archive: Parquet laid out as one directory per stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.schemas import TRADE, TRADE_COLUMNS


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its declared schema, so codes such as '0417' stay text.

    Works for a flat Parquet table and for one partitioned by stock.
    """
    return spark.read.schema(TRADE).parquet(path).select(*TRADE_COLUMNS)


def read_archive_stock(spark: SparkSession, path: str, stock: str) -> DataFrame:
    """One stock's archived trades, without reading the other stocks' parts.

    In an archive laid out by stock, Spark prunes every other stock's directory;
    in a flat table the scan skips row groups. Codes compare exactly as text.
    """
    return read_archive(spark, path).where(F.col("stock") == F.lit(stock))
