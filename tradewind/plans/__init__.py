"""Jobs: whole queries over a folder of tables, ready to run on a cluster.

Each job takes a SparkSession and the folder that holds the tables (one
Parquet table per name) and returns a DataFrame. Streaming jobs live in
``tradewind.streaming``.
"""
