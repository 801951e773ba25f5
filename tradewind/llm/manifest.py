"""A Merkle manifest: one digest stands for a whole dataset, and any row can be proved to be in it.

Rows are leaves. Each group of rows has a tree over its leaves in key order, in
which up to 8 consecutive nodes make one parent, and the groups' roots, in
order of the groups, are the leaves of the tree above them. A node's digest is
the SHA-256 of its children's digests, as lower-case hex text.

Only every third level is stored, as aligned subtrees of up to 512 nodes. The
two levels between are computed again from the stored nodes when proofs are
taken out, subtree by subtree, and kept nowhere. Every step works on subtrees,
so a group of any size spreads over tasks.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.lineage import shared_folder
from tradewind.llm.positions import numbered

FANOUT = 8
LEVELS = 3  # from one stored level to the next
SUBTREE = FANOUT**LEVELS
NO_STEPS = "array<struct<left: string, right: string>>"


def record_digest(*columns: str | Column) -> Column:
    """The leaf of a row: SHA-256 over each value's length in UTF-8 bytes, a colon and the value; a null gives ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the manifest's own root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _parents(nodes: Column, width: Column) -> Column:
    """The level above a stretch of nodes, of a tree that is ``width`` nodes wide here; a root has none."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    hashed = F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), ""), 256))
    return F.when(width > 1, hashed).otherwise(nodes)


def _width(width: Column, levels: int) -> Column:
    return F.ceil(width / FANOUT**levels)


def _regrown(subtrees: DataFrame) -> DataFrame:
    """Subtrees with their interior levels, ``level_0`` being the stored nodes."""
    grown = subtrees.withColumn("level_0", F.col("nodes.node"))
    for level in range(1, LEVELS + 1):
        grown = grown.withColumn(f"level_{level}", _parents(F.col(f"level_{level - 1}"), _width(F.col("width"), level - 1)))
    return grown


def _store(rows: DataFrame, path: str) -> int:
    """Write the trees over ``rows`` (tree, key, node, and more to carry along); return the number of stored levels."""
    spark = rows.sparkSession
    carried = [c for c in rows.columns if c not in ("tree", "node")]
    nodes = numbered(rows, "tree", ["key", "node"], f"{path}/sorted-{uuid4().hex}").withColumnRenamed("group_size", "width")
    stored = 0
    while True:
        (
            nodes.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("subtree"))
            .agg(F.first("width").alias("width"), F.sort_array(F.collect_list(F.struct("position", "node", *carried))).alias("nodes"))
            .write.parquet(f"{path}/stored-{stored}")
        )
        nodes = _tops(spark, path, stored)
        stored, carried = stored + 1, []
        if (nodes.agg(F.max("width")).first()[0] or 1) == 1:
            return stored


def _tops(spark: SparkSession, path: str, level: int) -> DataFrame:
    """The top node of every stored subtree: the next stored level."""
    return _regrown(spark.read.parquet(f"{path}/stored-{level}")).select(
        "tree", F.col("subtree").alias("position"), F.get(f"level_{LEVELS}", F.lit(0)).alias("node"), _width(F.col("width"), LEVELS).alias("width")
    )


def _with_proofs(spark: SparkSession, path: str, stored: int, above: DataFrame) -> DataFrame:
    """The rows of the trees with ``proof``, which goes on with the proof that ``above`` has for each tree's root."""
    passed_on = [c for c in above.columns if c not in ("tree", "proof")]
    above = above.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(range(stored)):
        subtrees = _regrown(spark.read.parquet(f"{path}/stored-{level}"))
        fields = [f for f in subtrees.schema["nodes"].dataType.elementType.names if f != "proof"]

        def step(place: Column, height: int) -> Column:
            """The siblings, to the left and right, of the node over a place at a height of the subtree."""
            at = F.floor(place / FANOUT**height).cast("int")
            slot, nodes = at % FANOUT, F.col(f"level_{height}")
            siblings = F.struct(
                F.array_join(F.slice(nodes, at - slot + 1, slot), "").alias("left"),
                F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - slot), "").alias("right"),
            )
            return F.when(_width(F.col("width"), height) > 1, siblings)

        def proved(node: Column, place: Column) -> Column:
            steps = F.array_compact(F.array(*[step(place, height) for height in range(LEVELS)]))
            return F.struct(*[node[f].alias(f) for f in fields], steps.alias("steps"))

        above = above.withColumnsRenamed({"position": "subtree", "proof": "rest"})
        above = (
            subtrees.join(above, ["tree", "subtree"])
            .select("tree", "rest", *passed_on, F.inline(F.transform("nodes", proved)))
            .withColumn("proof", F.concat("steps", "rest"))
            .select("tree", *fields, "proof", *passed_on)
        )
    return above.drop("position")


def write_manifest(leaves: DataFrame, path: str, group: str, key: str, leaf: str = "leaf") -> None:
    """Write the manifest of ``leaves`` to a new folder.

    Leaves stand in the order of ``key`` in the tree of their ``group``, groups in
    the order of their text's bytes; nulls come first in both. Rows with equal
    keys stand in the order of their digests. Other columns are kept with the
    leaves. No leaves make a manifest without a root.
    """
    spark = leaves.sparkSession
    others = [F.col(f"`{c}`") for c in leaves.columns if c not in (group, key, leaf)]
    kept = [F.struct(*others).alias("others")] if others else []
    # A text that is never null and sorts like the group.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), *kept)
    groups = _store(rows, f"{path}/groups")
    roots = _tops(spark, f"{path}/groups", groups - 1).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node")
    whole = _store(roots, f"{path}/whole")
    spark.range(1).select(F.lit(groups).alias("groups"), F.lit(whole).alias("whole")).write.parquet(f"{path}/heights")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of a manifest with the root, its group's root and its proof.

    Returns key, leaf, subroot, root, proof and, in the struct ``others``, the
    columns kept with the leaves, so that no two names clash. A proof has a step for each level from the leaf to the root, with the
    digests of the siblings to the left and to the right, each as one text.
    """
    heights = spark.read.parquet(f"{path}/heights").first()
    root = _tops(spark, f"{path}/whole", heights["whole"] - 1).select("tree", F.col("node").alias("root"), F.array().cast(NO_STEPS).alias("proof"))
    groups = _with_proofs(spark, f"{path}/whole", heights["whole"], root)
    groups = groups.select(F.col("key").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    leaves = _with_proofs(spark, f"{path}/groups", heights["groups"], groups)
    return leaves.select("key", F.col("node").alias("leaf"), "subroot", "root", "proof", *[c for c in leaves.columns if c == "others"])


def new_manifest_folder(spark: SparkSession) -> str:
    """A fresh folder for a manifest that only this run needs, where all executors can read it."""
    return f"{shared_folder(spark)}/manifest-{uuid4().hex}"
