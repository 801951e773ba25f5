"""Remove boilerplate lines: those that very many sites share.

Spread counts sites, not occurrences. A HyperLogLog sketch of its sites is
kept for each line hash and merged by aggregation, so that the cost of a line
does not depend on how many sites have it. Only where the estimate is too
close to the threshold to decide are distinct sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SITES = 10
#: 2^10 registers: a standard error of 3.3 %.
SKETCH_BITS = 10
#: Estimates within this share of the threshold are checked, five standard errors.
DOUBT = 0.17
#: Tasks over which the texts with one line are spread.
SHARES = 32


def line_hashes(text: Column) -> Column:
    """Hashes of a text's lines in order, ignoring white space at their ends; null for empty lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def half_of_sites(documents: DataFrame, site_column: str = "source") -> int:
    """Half of the table's distinct sites, rounded up, but two at least: one site alone shares nothing."""
    sites = documents.select(F.count_distinct(site_column)).first()[0]
    return max(2, -(-sites // 2))


def widespread_lines(
    documents: DataFrame, site_column: str = "source", text_column: str = "text", min_sites: int = MIN_SITES, id_column: str = "doc_id"
) -> DataFrame:
    """Lines that appear on at least ``min_sites`` sites: their hash ``line``, and ``first``, the smallest id with it.

    Rows with a null site or text don't count as sites. Lines seen in fewer
    than ``min_sites`` texts are set aside before any sketch is made.
    """
    site = F.col(site_column)
    lines = documents.select(
        F.when(site.isNotNull(), F.xxhash64(site.cast("string"))).alias("site"),
        F.col(id_column).alias("id"),
        F.explode(F.array_distinct(line_hashes(F.col(text_column)))).alias("line"),
    ).where("line IS NOT NULL")
    frequent = (
        lines.groupBy("line").agg(F.count("site").alias("texts"), F.min("id").alias("first")).where(F.col("texts") >= min_sites)
    )
    # A line that a third of all texts have comes down to a row for each site before it is in one task.
    candidates = lines.where("site IS NOT NULL").select("site", "line").distinct().join(frequent.select("line", "first"), "line")
    spread = candidates.groupBy("line", "first").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    clear = spread.where(F.col("sites") > min_sites * (1 + DOUBT) + 1).select("line", "first")
    doubtful = spread.where(F.col("sites").between(min_sites * (1 - DOUBT) - 1, min_sites * (1 + DOUBT) + 1)).select("line")
    exact = (
        candidates.join(doubtful, "line", "left_semi")
        .groupBy("line", "first")
        .count()
        .where(F.col("count") >= min_sites)
        .select("line", "first")
    )
    return clear.unionByName(exact)


def without_widespread_lines(
    documents: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    min_sites: int = MIN_SITES,
    id_column: str = "doc_id",
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """The documents without their widespread lines, and the number of lines removed as a last column.

    An input column with the name of ``count_column`` is replaced; without a name
    the columns are those of the input.

    Every input row comes back once. The document with the smallest id keeps a
    widespread line, so an article that many sites have is not lost; all others
    lose it. A text with no line of its own is itself such a copy, not a page
    with boilerplate around it: it stays whole, for near-duplicate removal to
    judge. Null texts stay null.

    Texts are matched with their lines by a hash of the text, so rows with null
    or repeated ids are safe, and two texts with the same hash can't harm each
    other: only lines that are widespread anywhere are ever removed.
    """
    widespread = widespread_lines(documents, site_column, text_column, min_sites, id_column)
    # Each line meets its texts in several tasks, since one may be in a third of them.
    widespread = widespread.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    key = F.xxhash64(F.col(text_column))
    in_text = (
        documents.where(F.col(text_column).isNotNull())
        .select(key.alias("_text_key"), F.explode(F.array_distinct(line_hashes(F.col(text_column)))).alias("line"))
        .withColumn("_share", F.pmod("_text_key", F.lit(SHARES)).cast("int"))
        .join(widespread, ["line", "_share"])
        .distinct()
        .groupBy("_text_key")
        .agg(F.collect_list(F.struct("line", "first")).alias("_widespread"))  # never longer than one text's lines
    )
    elsewhere = F.filter("_widespread", lambda found: ~found["first"].eqNullSafe(F.col(id_column)))
    own = F.array_except(line_hashes(F.col(text_column)), F.col("_widespread.line"))
    lines = F.split(F.col(text_column), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_elsewhere", F.xxhash64(F.trim(line))))
    marked = (
        documents.withColumn("_text_key", key)
        .join(in_text, "_text_key", "left")
        .withColumn("_elsewhere", F.when(F.exists(own, lambda line: line.isNotNull()), elsewhere["line"]))
        .withColumn("_kept", F.when(F.size("_elsewhere") > 0, kept))
    )
    cut = F.col("_kept").isNotNull()
    columns = [
        F.when(cut, F.array_join("_kept", "\n")).otherwise(F.col(name)).alias(name) if name == text_column else F.col(f"`{name}`")
        for name in documents.columns
        if name != count_column
    ]
    counts = [F.when(cut, F.size(lines) - F.size("_kept")).otherwise(0).alias(count_column)] if count_column else []
    return marked.select(*columns, *counts)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that half of all sites share, but for each line's first document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return without_widespread_lines(documents, min_sites=half_of_sites(documents)).select("doc_id", "text", "lines_removed")
