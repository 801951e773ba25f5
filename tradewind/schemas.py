"""Fixed schemas of every table and stream the engine reads or writes.

Nothing is inferred from data: sources are read with these types so that a
stock code such as ``0417`` stays text and a partitioned archive reads back
with the same columns it was written with.
"""

from pyspark.sql import types as T

# A record as a streaming topic source delivers it (the Kafka record shape).
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One typed trade; also the layout of the Parquet archive.
TRADE = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("stock", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("buyer", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

TRADE_COLUMNS = [f.name for f in TRADE.fields]

# Per stock and event-time window: lowest price, highest price, total volume.
STATS = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

STATS_COLUMNS = [f.name for f in STATS.fields]

# A change-log message as text.
MESSAGE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The SQL report, keyed by (Stock, Hour); the key has no date.
REPORT = T.StructType([
    T.StructField("Hour", T.ByteType()),
    T.StructField("Stock", T.StringType()),
    T.StructField("Min", T.DecimalType(10, 6)),
    T.StructField("Max", T.DecimalType(10, 6)),
    T.StructField("Volume", T.IntegerType()),
])

REPORT_COLUMNS = [f.name for f in REPORT.fields]
REPORT_KEY = ["Stock", "Hour"]

# The report as the engine stores it: the five report columns plus the start of
# the window that last wrote the row (null for rows stored before the engine).
STORED_REPORT = T.StructType(REPORT.fields + [
    T.StructField("WindowStart", T.TimestampType()),
])

# A line of a landed trade file.
DROP_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])
