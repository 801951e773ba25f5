"""Join documents whose sets of word shingles have a high Jaccard similarity.

Candidates come from inverted lists. All shingles have one order, rare ones
first, and two similar sets share a shingle among the first few of each. The
sets of a list are not compared pair by pair. They form a group under the
list's smallest document, and within a group relations between sets save most
of the work:

* positions in the index lists tell how much two sets can still share, so that
  entries too far back are skipped without looking at the sets;
* a set that is close to an earlier one (its centre) takes over that one's
  answers. By the triangle inequality of the Jaccard distance, a new set can be
  similar to a follower of a centre only if it is near the centre itself, and
  only if their distances to the centre differ by no more than the threshold.

Large groups are cut into blocks that share a few guides. What a block finds to
be connected through them needs no comparison across blocks: only documents
outside the group's largest component go on to meet the other blocks.

The result is exact: no list, group or pair is capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.arrays import in_slices, planes, unpacked
from tradewind.llm.components import connected_components
from tradewind.llm.lineage import settled
from tradewind.llm.vocabulary import Remembered

SHINGLE_WORDS = 5
#: Two sets are similar if 100 * shared >= SIMILARITY * union.
SIMILARITY = 80
#: Percent of a set's shingles that index lists hold beyond those that find every similar set.
SPARE = 5
#: Cells that count how common shingles are; their number bounds what is sent around.
CELLS = 1 << 20
#: Bits of the filter that tells which documents have any candidate.
FILTER_BITS = 1 << 23
#: Larger groups are compared in blocks of so many documents.
BLOCK_DOCUMENTS = 1_000
#: About so many documents of a larger group join each of its blocks, and so connect these.
GUIDES = 50

word_hashes = Remembered(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"))
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct shingles: of the whole text if it has fewer words than one."""
    # Of a byte string, lower() changes A-Z only, and split() takes the six ASCII white space characters.
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(codes))
    n = len(codes) - width + 1
    total = np.full(n, width, np.uint64)
    for offset, factor in zip(range(width), FACTORS):
        total = (total ^ codes[offset : offset + n]) * np.uint64(factor)
        total ^= total >> np.uint64(31)
    return np.unique(total)


def in_order(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Shingles as numbers that sort rare ones first: 5 bits of commonness, 58 of the hash."""
    rank = ranks[(hashes & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64)
    return np.sort(rank << np.uint64(58) | hashes >> np.uint64(6)).astype(np.int64)


def first_few(n: int, similarity: int) -> int:
    """Of n ordered shingles, how many must be looked at to meet every similar set."""
    return n - -(-similarity * n // 100) + 1


def commonness(texts: DataFrame) -> np.ndarray:
    """By cell, how many times more shingles fall there than on average, in steps of a fifth."""
    parts = 32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(cells, (shingles(text) & np.uint64(CELLS - 1)).astype(np.int64), 1)
        yield pd.DataFrame({"part": range(parts), "cells": [planes(part) for part in np.split(cells, parts)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                sums[part] = sums.get(part, 0) + unpacked([cells], np.int64)
        yield pd.DataFrame({"part": list(sums), "cells": [planes(cells) for cells in sums.values()]})

    kind = "part int, cells binary"
    rows = texts.mapInPandas(count, kind).repartition("part").mapInPandas(add, kind).orderBy("part").collect()
    cells = unpacked([row["cells"] for row in rows], np.int64) if rows else np.zeros(CELLS, np.int64)
    return np.clip(4 * np.log2(np.maximum(cells, 1) / max(cells.mean(), 1)), 0, 31).astype(np.uint8)


def similar(a: np.ndarray, b: np.ndarray) -> tuple[bool, float]:
    """Whether two sets are similar, and their Jaccard distance."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - shared
    return 100 * shared >= SIMILARITY * union, 1 - shared / union


def linked(ids: list, sets: list[np.ndarray]) -> dict:
    """The smallest id connected with each id that is similar to any other, by chains of similar sets."""
    limit = 1 - SIMILARITY / 100 + 1e-9
    # A follower of a centre is at most ``limit`` away from it; sets similar to it are at most twice that.
    near = 2 * SIMILARITY - 100
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(i: int, j: int) -> None:
        i, j = sorted((top(i), top(j)), key=lambda k: ids[k])
        root[j] = i

    lists: dict[int, list[tuple[int, int]]] = {}  # centres by shingle, with the shingle's position, small sets first
    followers: dict[int, list[tuple[float, int]]] = {}
    for i in sorted(range(len(ids)), key=lambda k: (len(sets[k]), ids[k])):
        own = sets[i]
        n = len(own)
        looked, centre = set(), None
        for at, shingle in enumerate(own[: first_few(n, near)].tolist()):
            for c, position in lists.get(shingle, ()):
                if c in looked:
                    continue
                m = len(sets[c])
                most = min(n - at, m - position) + min(at, position)
                if 100 * most >= near * (n + m - most):
                    looked.add(c)
        for c in looked:
            close, distance = similar(own, sets[c])
            if close:
                join(i, c)
                if centre is None:
                    centre = c
                    followers[c].append((distance, i))
            elif distance <= 2 * limit:
                for other, f in followers[c]:
                    if top(f) == top(i):
                        break  # all followers of a centre are connected
                    if other >= distance - limit and similar(own, sets[f])[0]:
                        join(i, f)
                        break
        if centre is None:
            followers[i] = []
            for at, shingle in enumerate(own[: first_few(n, near)].tolist()):
                lists.setdefault(shingle, []).append((i, at))
    members = [i for i in range(len(ids)) if top(i) != i]
    return {ids[i]: ids[top(i)] for i in members}


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id) per input row.

    ``component_id`` is the smallest id that a chain of similar documents
    reaches, the document itself included. Null and blank texts have no
    shingles and are similar to nothing. Ids must be integers; rows with a null
    id come back with a null component, and rows that share an id must share
    their text too.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ranks = spark.sparkContext.broadcast(commonness(texts.select("text")))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sets = [in_order(shingles(text), ranks.value) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                "n": [len(own) for own in sets],
                "copy": [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets],
                "first": [own[: first_few(len(own), SIMILARITY) + len(own) * SPARE // 100] if len(own) else own for own in sets],
            })

    described = settled(texts.mapInPandas(describe, "id long, n long, copy binary, first array<long>"))
    filled = described.where("n > 0 AND id IS NOT NULL")

    # Equal sets are one set from here on, under their smallest id.
    copies = filled.groupBy("copy").agg(F.min("id").alias("id"))
    # Both uses below take the same columns, so that they share one shuffle.
    entries = filled.join(copies, ["copy", "id"], "left_semi").select("id", F.explode("first").alias("shingle")).repartition("shingle")
    lists = entries.groupBy("shingle").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = entries.join(lists, "shingle").groupBy("head", "id").agg(F.count("*").alias("shared"))
    members = settled(candidate_groups(shared.join(filled.select("id", F.col("n").alias("size")), "id")))

    together = compare_groups(texts, members, ranks)
    same = filled.join(copies.withColumnRenamed("id", "b"), "copy").select(F.col("id").alias("a"), "b")
    found = connected_components(together.unionByName(same))
    return (
        described.join(found, described["id"] == found["node"], "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def candidate_groups(members: DataFrame) -> DataFrame:
    """Groups (head, id) of documents that may be similar, from how many lists each shares with a head.

    Two similar documents are members of one list, and so of one group, whatever
    the next steps do; they only spare comparisons.
    """
    # A head that has most of its own first shingles in another head's lists
    # belongs to that one's copies: its lists join the other's group.
    most = F.col("shared") * 2 * 100 >= F.col("size") * (100 - SIMILARITY)
    leaders = members.where((F.col("head") != F.col("id")) & most).groupBy(F.col("id").alias("head")).agg(F.min("head").alias("leader"))
    led = (
        members.join(leaders, "head", "left")
        .groupBy(F.coalesce("leader", "head").alias("head"), "id", "size")
        .agg(F.sum("shared").alias("shared"))
    )

    # Similar sets share more than SPARE of the smaller one's shingles among the
    # first few of both, by the length of these. So each document can leave the
    # groups it hardly belongs to, as long as fewer than half of that are lost:
    # two similar documents still meet in one that neither leaves.
    weakest_first = Window.partitionBy("id").orderBy("shared", "head").rowsBetween(Window.unboundedPreceding, 0)
    sure = F.floor(F.col("size") * SPARE * SIMILARITY / 10_000) + 1
    joined = led.withColumn("lost", F.sum("shared").over(weakest_first)).where(2 * F.col("lost") >= sure).select("head", "id", "size")

    # Similar sets differ in size by a quarter at most. Where a group has no
    # sizes in between, it falls apart.
    grade = F.floor(F.log("size") / F.log(F.lit(100 / SIMILARITY)) + 1e-9).cast("int")
    graded = joined.withColumn("grade", grade)
    grades = graded.groupBy("head", "grade").agg(F.count("*").alias("n"))
    by_size = Window.partitionBy("head").orderBy("grade")  # some dozens of grades at most
    gap = F.coalesce(F.col("grade") - F.lag("grade").over(by_size) > 1, F.lit(False)).cast("int")
    runs = grades.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_size))
    whole = runs.withColumn("n", F.sum("n").over(Window.partitionBy("head", "run"))).where("n > 1")
    return graded.join(whole.select("head", "grade", "run"), ["head", "grade"]).select(F.xxhash64("head", "run").alias("head"), "id")


def compare_groups(texts: DataFrame, members: DataFrame, ranks) -> DataFrame:
    """Edges (a, b) that connect all similar sets of each group.

    A group of near copies costs work in proportion to its size. Only what lies
    outside a large group's main component is compared with all of the group.
    """
    sizes = members.groupBy("head").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_DOCUMENTS)
    sized = members.join(sizes, "head", "left")
    blocks = F.coalesce(_blocks(F.col("n")), F.lit(1))
    guides = F.pmod(F.xxhash64("id", F.lit("guide")), F.col("n")) < GUIDES
    visited = F.when(guides, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_dealt("id", blocks)))
    cells = sized.select("head", "id", F.explode(visited).alias("block")).select("id", F.xxhash64("head", "block").alias("cell"))
    found = compare_cells(texts, cells, ranks)
    if sizes.isEmpty():
        return found

    found = settled(found)
    known = connected_components(found)
    placed = (
        sized.where("n IS NOT NULL")
        .join(known, F.col("id") == F.col("node"), "left")
        .select("head", "id", F.coalesce("component", "id").alias("component"))
    )
    parts = placed.groupBy("head", "component").agg(F.count("*").alias("n"))
    mains = (
        parts.groupBy("head")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"))
        .select("head", "main.component", _blocks(F.col("main.n")).alias("inner"), _blocks(F.col("all") - F.col("main.n")).alias("outer"))
        .where("outer > 0")
        .withColumnRenamed("component", "main")
    )
    # Blocks of the outer documents come first; they meet all blocks, and the inner ones only them.
    inside = F.col("component") == F.col("main")
    block = F.when(inside, F.col("outer") + _dealt("id", F.col("inner"))).otherwise(_dealt("id", F.col("outer")))
    others = F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    cells = (
        placed.join(mains, "head")
        .select("head", "id", block.alias("block"), F.explode(others).alias("other"))
        .select("id", F.xxhash64("head", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    return found.unionByName(compare_cells(texts, cells, ranks))


def _blocks(documents: Column) -> Column:
    """How many blocks so many documents make."""
    return F.ceil(documents / BLOCK_DOCUMENTS).cast("int")


def _dealt(id_column: str, blocks: Column) -> Column:
    """The block that a document falls into."""
    return F.pmod(F.xxhash64(id_column), blocks).cast("int")


def compare_cells(texts: DataFrame, cells: DataFrame, ranks) -> DataFrame:
    """Edges (a, b) from similar sets to the smallest id they are connected with inside their cell."""
    spark = texts.sparkSession
    cells = settled(cells)
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marked = (
        cells.select(place.alias("place"))
        .groupBy(F.expr("place div 32768").alias("part"))
        .agg(F.bitmap_construct_agg(F.expr("place % 32768")).alias("bits"), F.count("*").alias("n"))
        .collect()
    )
    wanted = np.zeros(FILTER_BITS, bool)
    for row in marked:
        wanted[row["part"] * 32768 : (row["part"] + 1) * 32768] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    wanted = spark.sparkContext.broadcast(np.packbits(wanted))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in in_slices(batches):
            batch = batch[bits[batch["place"]]]
            yield pd.DataFrame({"id": batch["id"], "shingles": [planes(in_order(shingles(text), ranks.value)) for text in batch["text"]]})

    sets = texts.where("id IS NOT NULL").withColumn("place", place).mapInPandas(full_sets, "id long, shingles binary")
    # Many small cells share one call.
    calls = max(1, sum(row["n"] for row in marked) // 500)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        edges: list[tuple[int, int]] = []
        for _, group in rows.groupby("cell"):
            group = group.drop_duplicates("id")
            edges += linked(group["id"].tolist(), [unpacked([own], np.int64) for own in group["shingles"]]).items()
        return pd.DataFrame(edges, columns=["a", "b"])

    return sets.join(cells, "id").groupBy(F.pmod("cell", F.lit(calls)).alias("call")).applyInPandas(compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
