"""Find benchmark passages in training text, even with some words replaced.

A spaced seed hashes a few words of a window at fixed places and ignores the
words between them, so a replaced word at an ignored place doesn't hide a
match. Seeds of training text that are also seeds of a benchmark item give an
alignment of the two, which is then compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.lineage import settled

WORD = re.compile(r"\w+")
#: Places that count in a window; each mask misses other replaced words.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7))
#: Items of up to SHORT_WORDS words also need these, which miss any one of five words.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SHORT_WORDS = 7
WINDOW_WORDS = 13
EQUAL_SHARE = 0.8
#: Characters of benchmark text that one pass over the documents looks for.
PASS_CHARS = 20_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], np.uint64)


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def seeds(codes: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows whose counted words are all known (not 0), and their hashes."""
    n = len(codes) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known = codes > 0
    places = known[:n].copy()
    for offset in mask[1:]:
        places &= known[offset : offset + n]
    places = np.flatnonzero(places)
    total = np.zeros(len(places), np.uint64)
    for offset, factor in zip(mask, FACTORS):
        total = (total ^ codes[places + offset].astype(np.uint64)) * factor
        total ^= total >> np.uint64(29)
    return places, total


class SeedIndex:
    """Benchmark items by their spaced seeds."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.codes: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            found = words(text)
            if len(found) > MASKS[0][-1]:  # shorter items prove nothing
                self.items.append((item_id, np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in found], np.int64)))
        self.hashes, self.owners, self.places = [], [], []
        for mask in MASKS + SHORT_MASKS:
            parts = [(i, *seeds(codes, mask)) for i, (_, codes) in enumerate(self.items) if mask in MASKS or len(codes) <= SHORT_WORDS]
            hashes = np.concatenate([h for _, _, h in parts] or [np.zeros(0, np.uint64)])
            owners = np.concatenate([np.full(len(p), i) for i, p, _ in parts] or [np.zeros(0, np.int64)])
            places = np.concatenate([p for _, p, _ in parts] or [np.zeros(0, np.int64)])
            order = np.argsort(hashes, kind="stable")
            self.hashes.append(hashes[order])
            self.owners.append(owners[order])
            self.places.append(places[order])

    def leaks(self, text: str | None) -> dict[object, tuple[int, int, int]]:
        """By item: first word and length of the largest overlap in the text, and its equal words."""
        get = self.codes.get
        codes = np.array([get(w, 0) for w in words(text)], np.int64)
        alignments: set[tuple[int, int]] = set()
        for mask, hashes, owners, places in zip(MASKS + SHORT_MASKS, self.hashes, self.owners, self.places):
            if not len(hashes):
                continue
            at, found = seeds(codes, mask)
            low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
            for i in np.flatnonzero(high > low):
                shared = slice(low[i], high[i])
                alignments.update(zip(owners[shared].tolist(), (at[i] - places[shared]).tolist()))
        best: dict[object, tuple[int, int, int]] = {}
        for owner, shift in alignments:
            item_id, item = self.items[owner]
            if overlap := aligned_overlap(codes, item, shift):
                best[item_id] = max(best.get(item_id, (0, 0, 0)), overlap, key=lambda o: (o[2], -o[0]))
        return best


def aligned_overlap(codes: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Where windows of the item, laid at ``shift``, agree with the text in most words."""
    start, end = max(0, shift), min(len(codes), shift + len(item))
    window = min(WINDOW_WORDS, len(item))
    if end - start < window:
        return None
    equal = np.concatenate([[0], np.cumsum(codes[start:end] == item[start - shift : end - shift])])
    agreeing = np.flatnonzero(equal[window:] - equal[:-window] >= EQUAL_SHARE * window)
    if not len(agreeing):
        return None
    first, last = int(agreeing[0]), int(agreeing[-1]) + window
    return start + first, last - first, int(equal[last] - equal[first])


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    Returns (id, item, first_word, n_words, n_equal): the place of the largest
    overlap in the document's words. An overlap is a run of windows of
    WINDOW_WORDS words (all of a shorter item) of which EQUAL_SHARE are equal
    in place. Null texts and items of fewer than five words never overlap.

    The benchmark goes through the driver to the executors PASS_CHARS at a time; a
    larger one takes more passes over the documents. Repeated documents each
    get their rows; items that share an id count as one, with its largest overlap
    in each pass.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.length(text_column))).first()[0] or 0
    passes = -(-size // PASS_CHARS) or 1
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text"))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()
        index = spark.sparkContext.broadcast(SeedIndex([tuple(row) for row in part]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(i, item, *overlap) for i, text in zip(batch["id"], batch["text"]) for item, overlap in index.value.leaks(text).items()],
                    columns=["id", "item", "first_word", "n_words", "n_equal"],
                )

        leaks = rows.mapInPandas(search, f"id {kinds[0]}, item {kinds[1]}, first_word int, n_words int, n_equal int")
        if passes > 1:  # done before the next one begins, so that the driver holds one index at a time
            leaks = settled(leaks)
            index.destroy()
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def without_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that overlap with no benchmark item; rows with a null id stay."""
    leaking = benchmark_leaks(documents, benchmark, id_column).select(id_column).distinct()
    return documents.join(leaking, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return benchmark_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
