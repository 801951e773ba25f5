"""Nearest vectors by inner product with a forest of hash strings.

Each tree writes every vector as a string of bits, one for the side of each of
its random planes, and keeps the strings sorted. A query finds its longest
common prefix in every tree, then shortens the prefix in all trees together,
which takes in more and more vectors, nearest first on average. It stops when
the chance that a vector as near as the worst one found so far has never shared
the prefix is below ``miss``; at the empty prefix it has seen everything.

Rows are dealt into blocks, each indexed as a whole, and the query set is held
against all blocks; the best of each block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES, BITS = 32, 24
BLOCK_ROWS = 25_000
QUERY_ROWS = 50_000


class HashForest:
    """Sorted hash strings over a block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 17):
        self.vectors, self.bits = vectors, bits
        # One more dimension makes all vectors equally long, so that the order
        # by angle to a query is the order by inner product.
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        rest = np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))
        self.even = np.hstack([vectors / self.longest, rest[:, None]]).astype(np.float32)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, bits)).astype(np.float32)
        strings = self.strings(self.even)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, even: np.ndarray) -> np.ndarray:
        """Hash string of each vector by tree, as a number with the first plane's bit on top."""
        powers = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(even @ planes > 0) @ powers for planes in self.planes])

    def search(self, queries: np.ndarray, k: int, miss: float = 0.08) -> Iterator[np.ndarray]:
        """For each query the places of vectors that may be among its k nearest."""
        even = np.hstack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros((len(queries), 1))]).astype(np.float32)
        strings = self.strings(even)
        depths = np.arange(self.bits + 1)
        shift = self.bits - depths
        prefixes = strings[:, :, None] >> shift << shift
        low = np.stack([np.searchsorted(s, p) for s, p in zip(self.sorted, prefixes)])
        high = np.stack([np.searchsorted(s, p) for s, p in zip(self.sorted, prefixes + (1 << shift))])
        wanted = min(k, len(self.vectors))
        order = list(self.order)
        for q, query in enumerate(even):
            near = np.full(len(self.vectors), -np.inf, np.float32)
            best = np.empty(0, np.float32)
            # The longest prefix that enough vectors have, then shorter ones in step.
            # Each takes in what stands to the left and right of the longer one.
            enough = (high[:, q] - low[:, q]).sum(axis=0) >= wanted
            left = right = None
            for depth in range(int(depths[enough].max()), -1, -1):
                first, last = low[:, q, depth].tolist(), high[:, q, depth].tolist()
                if left is None:
                    stretches = [o[a:b] for o, a, b in zip(order, first, last)]
                else:
                    stretches = [o[a:b] for o, a, b in zip(order, first, left)] + [o[a:b] for o, a, b in zip(order, right, last)]
                left, right = first, last
                new = np.zeros(len(near), bool)
                new[np.concatenate(stretches)] = True
                new = np.flatnonzero(new)
                new = new[near[new] == -np.inf]
                near[new] = found = self.even.take(new, axis=0) @ query
                best = np.concatenate([best, found])
                if len(best) >= wanted:
                    best = np.partition(best, len(best) - wanted)[len(best) - wanted :]
                    same_side = 1 - np.arccos(np.clip(best[0], -1, 1)) / np.pi
                    if depth == 0 or (1 - same_side**depth) ** len(self.order) <= miss:
                        break
            yield np.flatnonzero(near >= best[0] - 1e-5)  # all that single precision can't tell apart


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns (query_id, rank, id, score), nearest first, of equal ones the
    smaller id first; a row is no neighbour of the query with its own id.
    Scores are exact, in double precision; neighbours are found with a recall of
    more than 0.9. Vectors that are null, zero, or hold a null or non-finite
    component take no part; vectors are only compared with others of their length.
    Repeated rows count once: those that share an id must share their vector.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length")).where(
            F.col("id").isNotNull()
            & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists("vector", lambda x: x != 0)
        )

    rows, asked = usable(vectors), usable(queries)
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    parts = -(-asked.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        block, part = block.drop_duplicates("id"), part.drop_duplicates("id")
        if len(block) and len(part):
            ids, data = block["id"].to_numpy(), np.stack(block["vector"].to_numpy())
            wanted = np.stack(part["vector"].to_numpy())
            for query_id, query, places in zip(part["id"], wanted, HashForest(data).search(wanted, k + 1)):
                places = places[ids[places] != query_id]
                scores = (data[places] * query).sum(axis=1)  # equal vectors get equal scores, unlike with @
                best = np.lexsort((ids[places], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "id": ids[places][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = "length", "block", "part"
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
