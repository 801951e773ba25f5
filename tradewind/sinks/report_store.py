"""The stored SQL report and its upsert.

In production the report is a SQL table keyed by (Stock, Hour). The upsert
there stages the incoming rows with Spark's JDBC writer and merges them in
one set-based statement (``jdbc_upsert_sql`` gives the text for ANSI
``MERGE`` databases and for MySQL). ``ParquetReportStore`` keeps the same
table as versioned Parquet folders, for clusters without a database and for
tests; it applies the same merge with Spark.

Every stored row carries ``WindowStart``, the start of the window that last
wrote it, so a guarded upsert never lets an older day overwrite a newer one.
Rows stored before the engine (five columns only) read back with a null
``WindowStart`` and count as older than any window.
"""

from __future__ import annotations

import json
import re
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.report import report_only, upsert_rows
from tradewind.schemas import REPORT_COLUMNS, STORED_REPORT


class ParquetReportStore:
    """A report table kept as numbered versions (``v00000000``, ...) under one folder.

    The report is cut into parts by hour of day, since the windows that a batch
    of trades touches lie in few hours. An upsert reads and writes only the parts
    it touches. A version holds those parts and a list of the newest version of
    every part, so readers see one complete table. The list is written last and
    under another name first: without it a version doesn't count, so a failed
    write leaves the current report as it was.

    No file that the store did not write is ever removed. A part that this
    store object wrote is removed once a newer one has replaced it for
    ``keep_seconds``, so a reader has that long to finish.
    """

    VERSION = re.compile(r"v(\d{8})")
    PARTS = "_parts.json"

    def __init__(self, spark: SparkSession, path: str, keep_seconds: float = 3600):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep_seconds = keep_seconds
        self._written: dict[int, set[int]] = {}  # version: its parts that are still there
        self._replaced: list[tuple[float, int, int]] = []

    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame, keep_seconds: float = 3600) -> "ParquetReportStore":
        """Start a store at an empty ``path`` whose first version holds ``rows``."""
        store = cls(spark, path, keep_seconds)
        if store._versions():
            raise ValueError(f"a report store already exists at {path}")
        cols = [c for c in STORED_REPORT.fieldNames() if c in rows.columns]
        hours = [r["Hour"] for r in rows.select("Hour").distinct().collect()]
        store._write(rows.select(*cols), 0, hours, {})
        return store

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[tuple[int, bool]]:
        """(number, committed) of every version folder."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = self.VERSION.fullmatch(status.getPath().getName())
            if m and status.isDirectory():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), self.PARTS))
                found.append((int(m.group(1)), bool(done)))
        return sorted(found)

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:08d}"

    def current_parts(self) -> dict[int, int]:
        """The version that holds each hour's rows now."""
        committed = [n for n, done in self._versions() if done]
        if not committed:
            raise FileNotFoundError(f"no committed report version under {self.path}")
        jvm, _, fs = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(self._version_path(committed[-1]), self.PARTS))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(hour): version for hour, version in json.loads(text).items()}

    def _read_parts(self, parts: dict[int, int]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], STORED_REPORT)
        return self.spark.read.schema(STORED_REPORT).parquet(
            *[f"{self._version_path(version)}/part={hour}" for hour, version in sorted(parts.items())]
        )

    def read_stored(self) -> DataFrame:
        """All stored columns, ``WindowStart`` included (null where never written)."""
        return self._read_parts(self.current_parts())

    def read(self) -> DataFrame:
        """The five report columns of the current version."""
        return report_only(self.read_stored())

    def upsert(self, incoming: DataFrame, guard: bool = True) -> None:
        """Upsert report rows (optionally with ``WindowStart``) as a new version.

        A failed write raises and fails the batch; rerunning the same upsert
        gives a version equal to the current one.
        """
        incoming = incoming.persist()  # asked for its hours first, then merged
        try:
            hours = [r["Hour"] for r in incoming.select("Hour").distinct().collect()]  # 24 at most
            if not hours:
                return
            parts = self.current_parts()
            touched = self._read_parts({hour: parts[hour] for hour in hours if hour in parts})
            number = max((n for n, _ in self._versions()), default=-1) + 1
            self._write(upsert_rows(touched, incoming, guard=guard), number, hours, parts)
        finally:
            incoming.unpersist()
        self._prune()

    def _write(self, rows: DataFrame, number: int, hours: list[int], parts: dict[int, int]) -> None:
        """Write the parts of some hours as a version and let it count."""
        jvm, _, fs = self._fs()
        folder = self._version_path(number)
        path = lambda *names: jvm.org.apache.hadoop.fs.Path("/".join([folder, *names]))
        try:
            (
                rows.withColumn("part", F.col("Hour"))
                .repartition(max(1, len(hours)), "part")
                .write.mode("errorifexists").partitionBy("part").parquet(folder)
            )
            stream = fs.create(path(f"{self.PARTS}.new"))
            try:
                stream.write(bytearray(json.dumps(parts | dict.fromkeys(hours, number)).encode()))
            finally:
                stream.close()
            if not fs.rename(path(f"{self.PARTS}.new"), path(self.PARTS)):
                raise OSError(f"could not commit {folder}")
        except Exception:
            # This call made the half-written version; readers skip it, and it
            # is removed before the error is raised.
            fs.delete(path(), True)
            raise
        self._written[number] = set(hours)
        self._replaced += [(time.monotonic(), parts[hour], hour) for hour in hours if hour in self._written.get(parts.get(hour), ())]

    def _prune(self) -> None:
        jvm, _, fs = self._fs()
        while self._replaced and time.monotonic() - self._replaced[0][0] >= self.keep_seconds:
            _, version, hour = self._replaced.pop(0)
            self._written[version].discard(hour)
            folder = self._version_path(version)
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{folder}/part={hour}" if self._written[version] else folder), True)


def quoted(name: str, dialect: str = "ansi") -> str:
    """A table or column name in quotes; ``schema.table`` is quoted part by part."""
    mark = {"ansi": '"', "mysql": "`"}[dialect]
    return ".".join(f"{mark}{part.replace(mark, 2 * mark)}{mark}" for part in name.split("."))


def jdbc_upsert_sql(table: str, staging: str, dialect: str = "ansi", guard: bool = True) -> str:
    """The statement that merges a staging table into the report table.

    ``ansi`` gives a ``MERGE`` as PostgreSQL (15 on) and Derby take it;
    ``mysql`` gives ``INSERT ... ON DUPLICATE KEY UPDATE``. With ``guard`` the
    target needs a ``WindowStart`` column, and a row is replaced only by a
    window at least as new. Without it (the original five-column table) the
    last write wins. Names are quoted, so they must be given in the
    database's own case.
    """
    if dialect not in ("ansi", "mysql"):
        raise ValueError(f"unknown SQL dialect {dialect!r}")
    columns = REPORT_COLUMNS + (["WindowStart"] if guard else [])
    values = [c for c in columns if c not in ("Stock", "Hour")]  # WindowStart last: the others are held against its old value
    q = lambda name: quoted(name, dialect)
    names = ", ".join(map(q, columns))
    old = "t" if dialect == "ansi" else q(table)
    newer = f"{old}.{q('WindowStart')} IS NULL OR s.{q('WindowStart')} >= {old}.{q('WindowStart')}"
    if dialect == "ansi":
        return (
            f"MERGE INTO {q(table)} t USING {q(staging)} s "
            f"ON t.{q('Stock')} = s.{q('Stock')} AND t.{q('Hour')} = s.{q('Hour')} "
            f"WHEN MATCHED{f' AND ({newer})' if guard else ''} THEN UPDATE SET {', '.join(f'{q(c)} = s.{q(c)}' for c in values)} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({', '.join(f's.{q(c)}' for c in columns)})"
        )
    new = lambda c: f"IF({newer}, s.{q(c)}, {old}.{q(c)})" if guard else f"s.{q(c)}"
    return (
        f"INSERT INTO {q(table)} ({names}) SELECT {', '.join(f's.{q(c)}' for c in columns)} FROM {q(staging)} s "
        f"ON DUPLICATE KEY UPDATE {', '.join(f'{q(c)} = {new(c)}' for c in values)}"
    )


def jdbc_upsert(
    incoming: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    dialect: str = "ansi",
    guard: bool = True,
) -> None:
    """Upsert report rows into a JDBC table: stage with Spark, then merge once.

    Executors write the staging table in parallel through Spark's JDBC
    writer; the driver then runs one merge statement and drops nothing
    silently: a SQL error raises and fails the batch. Every upsert stages its rows
    in a table of its own, which it drops afterwards, so two writers never meet.
    """
    staging = f"{table}_staging_{uuid4().hex[:12]}"
    cols = REPORT_COLUMNS + (["WindowStart"] if guard else [])
    (
        incoming.select(*cols)
        .write.mode("overwrite")
        .option("createTableColumnTypes", "Stock VARCHAR(50)")
        .jdbc(url, quoted(staging, dialect), properties=properties)
    )
    spark = incoming.sparkSession
    jvm = spark.sparkContext._jvm
    if properties.get("driver"):  # one that came with the application is unknown to DriverManager until registered
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(jdbc_upsert_sql(table, staging, dialect, guard))
        finally:
            stmt.executeUpdate(f"DROP TABLE {quoted(staging, dialect)}")
            stmt.close()
    finally:
        conn.close()


class JdbcReportStore:
    """The report as a SQL table reached over JDBC, with the same interface as the Parquet store.

    ``upsert`` stages rows and merges them in one statement (``jdbc_upsert``);
    ``read`` reads the table back. With ``guard`` the table needs a
    ``WindowStart`` column; without it the original five-column table works
    and the last write wins.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str],
                 dialect: str = "ansi"):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.dialect = dialect

    def upsert(self, incoming: DataFrame, guard: bool = True) -> None:
        jdbc_upsert(incoming, self.url, self.table, self.properties, self.dialect, guard)

    def read(self) -> DataFrame:
        return report_only(self.spark.read.jdbc(self.url, quoted(self.table, self.dialect), properties=self.properties))
