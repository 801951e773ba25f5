"""Run the trade application from a properties file.

    python -m tradewind --properties app.properties [--drain]

The file uses these keys:

    inputTopicName, maxOffsetsPerTrigger, startingOffsets,
    kafka.bootstrap.servers.source, kafka.bootstrap.servers.sink,
    outputMode (kafka | jdbc), outputTopicName, checkPointSink,
    checkpointRaw, outputPath, url, user, password, driver, tableName, sparkMaster

Unlike the original, the source uses its own broker setting
(``kafka.bootstrap.servers.source``, falling back to the sink's), every query
gets its own checkpoint folder below ``checkpointRaw`` (the change log's or
report's is ``checkPointSink`` if that is set), and an unknown output mode is
rejected before anything starts. Malformed records go to ``quarantinePath``, by
default ``outputPath`` with ``_quarantine`` behind it. ``driver`` is the JDBC
driver's class. ``reportWindowGuard=true`` keeps the newest
window per report key; it needs a ``WindowStart`` column in the table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tradewind.session import RECOMMENDED_CONF
from tradewind.sinks.report_store import JdbcReportStore
from tradewind.sinks.topic import TopicTarget
from tradewind.sources.topic import trade_topic_stream
from tradewind.streaming.app import OUTPUT_MODES, TradeApp


def read_properties(path: str) -> dict[str, str]:
    """``key=value`` lines; blank lines and lines starting with '#' or '!' are skipped."""
    settings: dict[str, str] = {}
    with open(path, encoding="utf-8") as f:
        for raw in f:
            line = raw.strip()
            if not line or line[0] in "#!":
                continue
            sep = min((i for i in (line.find("="), line.find(":")) if i >= 0), default=-1)
            if sep < 0:
                settings[line] = ""
            else:
                settings[line[:sep].strip()] = line[sep + 1:].strip()
    return settings


def build_app(spark: SparkSession, settings: dict[str, str]) -> TradeApp:
    """The application the settings describe."""
    mode = settings.get("outputMode", "").lower()
    if mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {settings.get('outputMode')!r}; expected one of {OUTPUT_MODES}")
    sink_servers = settings.get("kafka.bootstrap.servers.sink", "")
    source_servers = settings.get("kafka.bootstrap.servers.source") or sink_servers
    cap = settings.get("maxOffsetsPerTrigger")
    records = trade_topic_stream(
        spark, source_servers, settings["inputTopicName"],
        settings.get("startingOffsets", "earliest"), int(cap) if cap else None,
    )
    guard = settings.get("reportWindowGuard", "false").lower() == "true"
    topic = report = None
    if mode == "kafka":
        topic = TopicTarget(servers=sink_servers, topic=settings["outputTopicName"])
    else:
        props = {"user": settings.get("user", ""), "password": settings.get("password", "")}
        if settings.get("driver"):
            props["driver"] = settings["driver"]
        dialect = "mysql" if settings.get("url", "").startswith("jdbc:mysql") else "ansi"
        report = JdbcReportStore(spark, settings["url"], settings.get("tableName", "report"), props, dialect)
    return TradeApp(
        output_mode=mode,
        archive_path=settings["outputPath"],
        checkpoint_root=settings["checkpointRaw"],
        sink_checkpoint=settings.get("checkPointSink") or None,
        quarantine_path=settings.get("quarantinePath") or settings["outputPath"].rstrip("/") + "_quarantine",
        records=records,
        topic=topic,
        report_store=report,
        report_guard=guard,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradewind", description=__doc__.splitlines()[0])
    parser.add_argument("--properties", required=True, help="application properties file")
    parser.add_argument("--drain", action="store_true", help="process the available backlog, then stop")
    args = parser.parse_args(argv)
    settings = read_properties(args.properties)
    builder = SparkSession.builder.appName("tradewind")
    if settings.get("sparkMaster"):
        builder = builder.master(settings["sparkMaster"])
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    build_app(spark, settings).run(drain_input=args.drain)


if __name__ == "__main__":
    main()
