"""The trade application: one trade stream, an archive and one report sink.

Two streaming queries always run over the same source, each with its own
checkpoint: the archive (every parsed trade, Parquet by stock, exactly once)
and the sink the output mode names:

* ``kafka``: running hourly statistics, every group re-sent each batch, as a
  keyed change log to the output topic (at least once; the last message per
  key is current);
* ``jdbc``: the groups each batch touched, reduced to report keys and upserted
  into the SQL report (idempotent; a write error fails the batch).

A third query quarantines malformed input with its reason. The output mode
is matched case-insensitively and checked before any query starts. In drain
mode the queries process all available input and stop; otherwise they run
until stopped. If any query fails, all are stopped and the error is raised.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.changelog import changelog_messages
from tradewind.operators.parse import parse_lines, well_formed
from tradewind.operators.report import report_rows
from tradewind.session import large_state
from tradewind.sinks.archive import archive_stream
from tradewind.sinks.report_store import ParquetReportStore
from tradewind.sinks.topic import TopicTarget, publish_stream
from tradewind.streaming.stats import drain, parsed_stream, quarantine_stream, stats_stream

OUTPUT_MODES = ("kafka", "jdbc")


def report_upsert_batches(store: ParquetReportStore, guard: bool = True):
    """A foreachBatch function that upserts a batch's touched groups into the report."""
    def upsert(stats: DataFrame, batch_id: int) -> None:
        store.upsert(report_rows(stats, with_window_start=True), guard=guard)
    return upsert


@dataclass
class TradeApp:
    """The application over a stream of topic records or of landed-file lines.

    Give ``records`` (the record shape of a topic source) or ``lines`` (from
    ``landed_files_stream``). ``archive_input`` is the same input once more, for
    the archive and the quarantine: the archive writes a file per stock and
    micro-batch, so larger batches than the report's give fewer and larger
    files. ``checkpoint_root`` holds one checkpoint folder
    per query; reuse it to resume after a stop. ``lateness`` bounds how late
    a trade may be and still revise its window (none by default).
    ``quarantine_path`` takes malformed input and is required, so that none is
    lost unseen. ``files_per_stock`` spreads the trades of hot stocks over
    more archive tasks (``tradewind.sinks.stream_files``); ``sink_checkpoint`` puts the change log's or report's
    checkpoint elsewhere than below the root.
    """

    output_mode: str
    archive_path: str
    checkpoint_root: str
    records: DataFrame | None = None
    lines: DataFrame | None = None
    archive_input: DataFrame | None = None
    topic: TopicTarget | None = None
    report_store: ParquetReportStore | None = None
    report_guard: bool = True
    quarantine_path: str | None = None
    time_mode: str = "standard"
    dedupe_within: str | None = None
    processing_time: str | None = None
    lateness: str | None = None
    files_per_stock: Mapping[str, int] | None = None
    sink_checkpoint: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def _mode(self) -> str:
        mode = (self.output_mode or "").lower()
        if mode not in OUTPUT_MODES:
            raise ValueError(f"unknown output mode {self.output_mode!r}; expected one of {OUTPUT_MODES}")
        if mode == "kafka" and self.topic is None:
            raise ValueError("output mode 'kafka' needs a topic target")
        if mode == "jdbc" and self.report_store is None:
            raise ValueError("output mode 'jdbc' needs a report store")
        if not self.quarantine_path:
            raise ValueError("give a quarantine path for malformed input")
        if (self.records is None) == (self.lines is None):
            raise ValueError("give exactly one source: records or lines")
        if self.lateness and self.records is not None and self.dedupe_within:
            raise ValueError("a lateness bound needs dedupe_within=None: a stream has one watermark")
        return mode

    def _parsed(self, source: DataFrame) -> DataFrame:
        if self.records is not None:
            return parsed_stream(source, self.time_mode, self.dedupe_within)
        return parse_lines(source, "line", self.time_mode)

    def _trigger(self, drain_input: bool) -> dict:
        if drain_input:
            return {"availableNow": True}
        if self.processing_time:
            return {"processingTime": self.processing_time}
        return {}

    def start(self, drain_input: bool = True) -> list[StreamingQuery]:
        """Start the archive, the report sink and the quarantine queries."""
        mode = self._mode()
        if self.topic is not None:
            self.topic.validate()
        trigger = self._trigger(drain_input)
        root = self.checkpoint_root.rstrip("/")
        source = self.records if self.records is not None else self.lines
        ids = ["topic", "partition", "offset"] if self.records is not None else ["file_name", "line_no"]
        trades = well_formed(self._parsed(source))
        everything = self._parsed(self.archive_input if self.archive_input is not None else source)
        started: list[StreamingQuery] = []
        try:
            started.append(archive_stream(well_formed(everything), self.archive_path, f"{root}/archive", trigger,
                                          files_per_stock=self.files_per_stock))
            stats = stats_stream(trades, lateness=self.lateness)
            if mode == "kafka":
                started.append(publish_stream(
                    changelog_messages(stats), self.topic, self.sink_checkpoint or f"{root}/changelog", "complete", trigger
                ))
            else:
                writer = (
                    stats.writeStream.foreachBatch(report_upsert_batches(self.report_store, self.report_guard))
                    .outputMode("update")
                    .option("checkpointLocation", self.sink_checkpoint or f"{root}/report")
                )
                if trigger:
                    writer = writer.trigger(**trigger)
                with large_state(source.sparkSession):
                    started.append(writer.start())
            started.append(quarantine_stream(everything, ids, self.quarantine_path, f"{root}/quarantine", trigger))
        except Exception:
            for q in started:
                q.stop()
            raise
        self.queries = started
        return started

    def run(self, drain_input: bool = True) -> None:
        """Start the queries and wait: until drained, or until one stops or fails."""
        queries = self.start(drain_input)
        if drain_input:
            drain(queries)
            return
        spark = (self.records if self.records is not None else self.lines).sparkSession
        try:
            while True:
                for q in queries:
                    if q.exception() is not None:
                        raise q.exception()
                if not all(q.isActive for q in queries):
                    return
                spark.streams.awaitAnyTermination(timeout=1)
                spark.streams.resetTerminated()
        finally:
            self.stop()

    def process_all_available(self) -> None:
        """Block until every running query has processed the input available now."""
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        """Stop every query of the application."""
        for q in self.queries:
            if q.isActive:
                q.stop()
