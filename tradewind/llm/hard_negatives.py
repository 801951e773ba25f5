"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

The search is Fagin's threshold algorithm. A block of vectors has a sorted
list of its rows for each dimension. An anchor reads all lists side by side,
from the end that raises its inner product, and scores every row it comes across.
What the lists hold at the depth reached bounds the score of the rows not seen
yet. Once the bound is strictly below the last score wanted, nothing unseen can
enter the result or tie with it, so the answer is exact.

Positives come first: they set the windows of scores in which negatives count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.lineage import settled

BLOCK_ROWS = 10_000
ANCHOR_ROWS = 50_000
FIRST_DEPTH = 64


class SortedLists:
    """The rows of a block in the order of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: int):
        # The narrowest type in which every score, and every sum on the way, is exact.
        most = float(np.abs(vectors).max(initial=0)) * longest * vectors.shape[1]
        if most >= 2**63:
            raise OverflowError("a score doesn't fit a long")
        self.kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
        self.ids, self.vectors = ids, vectors.astype(self.kind)
        self.order = np.argsort(vectors, axis=0).T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the ids and scores of its first k usable rows: highest score, then smallest id."""
        anchor, size = anchor.astype(self.kind), len(self.ids)
        falling, rising = anchor >= 0, anchor < 0
        scores, seen, depth = np.zeros(size, self.kind), np.zeros(size, bool), 0
        while True:
            reach = min(size, max(FIRST_DEPTH, 2 * depth))
            met = np.zeros(size, bool)
            met[self.order[falling, size - reach : size - depth]] = True
            met[self.order[rising, depth:reach]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen[new], depth = True, reach
            bound = anchor[falling] @ self.values[falling, size - depth] + anchor[rising] @ self.values[rising, depth - 1]
            complete = bool(seen.all())
            found = []
            for low, high in windows:
                if low > high:  # below a negative positive score no window opens
                    found.append((self.ids[:0], scores[:0]))
                    continue
                inside = np.flatnonzero(seen & usable & (scores >= low) & (scores <= high))
                kth = np.partition(scores[inside], len(inside) - k)[len(inside) - k] if len(inside) >= k else low
                if not complete and bound >= kth:
                    break
                first = inside[scores[inside] >= kth]
                first = first[np.lexsort((self.ids[first], -scores[first]))][:k]
                found.append((self.ids[first], scores[first].astype(np.int64)))
            else:
                return found


def _searches(block: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple[SortedLists, object, np.ndarray]]:
    """The block's lists with each anchor; repeated rows count once."""
    block, anchors = block.drop_duplicates("id"), anchors.drop_duplicates("id")
    if len(block) and len(anchors):
        wanted = np.stack(anchors["vector"].to_numpy())
        lists = SortedLists(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()), int(np.abs(wanted).max(initial=0)))
        for anchor, vector in zip(anchors.itertuples(), wanted):
            yield lists, anchor, vector


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels in the positive's window.

    A score is the inner product of two vectors whose components are taken as
    ``floor(256 * x)``. An anchor's positives are the first other rows of its label; a
    negative counts if its score is between the two percentages of the
    positive's. Higher scores come first, of equal ones the smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with no id, no label or no vector, or with a null or
    non-finite component, take no part. Vectors are only compared with others of their
    length. Repeated rows count once: those that share an id must share the rest.

    Rows are dealt into blocks, and every anchor is held against all blocks:
    those of its own label for positives, then all for negatives.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return rows.select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.size(vector).alias("length"), vector.alias("vector")
        ).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & (F.col("length") > 0)
            & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        ).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))

    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    dealt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    rows, asked = settled(usable(vectors)), settled(usable(anchors))

    def best_positives(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = [
            pd.DataFrame({"anchor_id": anchor.id, "positive_id": ids, "positive_score": scores})
            for lists, anchor, vector in _searches(block, part)
            for ids, scores in lists.search(vector, lists.ids != anchor.id, [(-np.inf, np.inf)], positives)
        ]
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})

    sizes = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    batches = F.lit(-(-asked.count() // ANCHOR_ROWS) or 1)
    keys = "length", "label", "block", "batch"
    own = rows.join(sizes, "label").withColumn("block", dealt(F.col("blocks"))).withColumn("batch", every(batches)).drop("blocks")
    spread = asked.join(sizes.select("label", F.col("blocks").alias("to")), "label").withColumn("batch", dealt(batches)).withColumn("block", every(F.col("to")))
    near = (
        own.groupBy(*keys).cogroup(spread.drop("to").groupBy(*keys))
        .applyInPandas(best_positives, "anchor_id long, positive_id long, positive_score long")
    )
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    windowed = settled(asked.join(near, F.col("id") == F.col("anchor_id")))

    low, high = percent

    def best_negatives(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found, labels = [], block.drop_duplicates("id")["label"].to_numpy()
        for lists, anchor, vector in _searches(block, part):
            windows = [(-(-low * int(score) // 100), high * int(score) // 100) for score in anchor.positive_scores]
            best = lists.search(vector, labels != anchor.label, windows, negatives)
            for positive, score, (ids, scores) in zip(anchor.positive_ids, anchor.positive_scores, best):
                found.append(pd.DataFrame({"anchor_id": anchor.id, "positive_id": positive, "negative_id": ids, "positive_score": score, "negative_score": scores}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")})

    blocks = F.lit(-(-rows.count() // BLOCK_ROWS) or 1)
    keys = "length", "block", "batch"
    found = (
        rows.withColumn("block", dealt(blocks)).withColumn("batch", every(batches)).groupBy(*keys)
        .cogroup(windowed.withColumn("batch", dealt(batches)).withColumn("block", every(blocks)).groupBy(*keys))
        .applyInPandas(best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    )
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
