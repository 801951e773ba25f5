"""tradewind: a Spark engine for stock-trade streams.

It reads trade messages from a topic or from landed files, parses them into
typed trades, archives them as Parquet laid out by stock, and keeps each
stock's lowest price, highest price and total volume per event-time window.
The statistics go out as a keyed change log or as an upserted SQL report.
The same DataFrame operators serve batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
