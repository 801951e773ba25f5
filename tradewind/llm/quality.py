"""Score text quality with a sparse ensemble of rules over simple statistics.

A small forest of shallow trees is grown on labelled texts. Every path in it,
from a root to any node, is a rule: a conjunction of comparisons of
statistics, such as "few full stops and many symbols". A logistic regression
with an L1 penalty gives most rules no weight. The others become one Spark
column expression, so that scoring needs no Python and no model on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.3


STATISTICS = (
    "chars", "chars_per_word", "symbols_per_word", "capitals_per_word", "digits_per_word", "stops_per_word",
    "distinct_words", "distinct_lines",
)


def with_statistics(texts: DataFrame, text_column: str) -> DataFrame:
    """Columns ``document`` (the input row) and STATISTICS, all defined for null and empty texts.

    The counts stand behind a generator, so that each is worked out once.
    Without it, a later filter on a score would bring a copy for every condition.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    without = lambda mark: F.length(F.replace(text, F.lit(mark), F.lit("")))
    counts = F.struct(
        F.length(text).alias("chars"),
        without(" ").alias("unspaced"),
        without("\n").alias("unbroken"),
        F.regexp_count(text, F.lit(r"[|#$%&*!<>{}=+~^@_/\\]")).alias("symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(text, F.lit(r"[0-9]")).alias("digits"),
        F.regexp_count(text, F.lit(r"[.?!](?:\s|$)")).alias("stops"),
        F.size(F.array_distinct(F.split(text, " "))).alias("own_words"),
        F.size(F.array_distinct(F.split(text, "\n"))).alias("own_lines"),
    )
    document = F.struct(*(F.col(f"`{name}`") for name in texts.columns))
    counted = texts.select(document.alias("document"), F.inline(F.array(counts)))
    words, lines = F.expr("chars - unspaced + 1"), F.expr("chars - unbroken + 1")
    values = (
        F.col("chars").cast("double"), F.col("chars") / words, F.col("symbols") / words, F.col("capitals") / words,
        F.col("digits") / words, F.col("stops") / words, F.col("own_words") / words, F.col("own_lines") / lines,
    )
    return counted.select("document", *(value.alias(name) for name, value in zip(STATISTICS, values)))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.bound if self.above else value <= self.bound


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights in log-odds."""

    intercept: float
    rules: tuple[tuple[frozenset[Condition], float], ...]

    def score(self) -> Column:
        """Probability of good quality, over columns named like the statistics."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def holds(rule: frozenset[Condition]) -> Column:
    column = F.lit(True)
    for condition in sorted(rule, key=lambda c: (c.statistic, c.above, c.bound)):
        column = column & condition.column()
    return column


def tree_rules(root, names: list[str]) -> set[frozenset[Condition]]:
    """The conditions on the way to every node below ``root``."""
    found: set[frozenset[Condition]] = set()
    waiting = [(root, frozenset())]
    while waiting:
        node, path = waiting.pop()
        if path:
            found.add(path)
        if node.subtreeDepth():
            split = node.split()
            name, bound = names[split.featureIndex()], float(split.threshold())
            waiting.append((node.leftChild(), path | {Condition(name, False, bound)}))
            waiting.append((node.rightChild(), path | {Condition(name, True, bound)}))
    return found


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 6_000,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit the ensemble on at most ``max_examples`` labelled texts, chosen by a hash of their id.

    Only the statistics of these texts reach the driver. Rows with a null label
    are left out. With fewer than two kinds of labels there is nothing to
    tell apart: the score is then the share of label 1, or a half without labels.
    """
    spark = documents.sparkSession
    chosen = (
        labels.where(F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id")  # at most max_examples rows
    names = list(STATISTICS)
    rows = with_statistics(examples, "text").select("document.label", *names).collect()
    share = sum(row["label"] for row in rows) / len(rows) if rows else 0.5
    if share in (0.0, 1.0) or not rows:
        return RuleEnsemble(50.0 * (2 * share - 1), ())

    learning = spark.createDataFrame(sorted(rows), "label double, " + ", ".join(f"{name} double" for name in names)).coalesce(1).cache()
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(learning)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=7).fit(assembled)
    rules = set().union(*(tree_rules(tree._call_java("rootNode"), names) for tree in forest.trees))
    ordered = sorted(rules, key=lambda rule: sorted((c.statistic, c.above, c.bound) for c in rule))
    if not ordered:
        return RuleEnsemble(0.0, ())
    kept = learning.select("label", *(holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(ordered)))
    features = VectorAssembler(inputCols=kept.columns[1:], outputCol="features").transform(kept).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(features)
    learning.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((rule, float(w)) for rule, w in zip(ordered, weights) if w))


def score_quality(documents: DataFrame, ensemble: RuleEnsemble, text_column: str = "text") -> DataFrame:
    """The documents with columns ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on).

    Columns of these names are replaced. Null texts are scored as empty ones.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name not in ("score", "predicted")]
    scored = with_statistics(documents.select(*others), text_column).select("document.*", ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def learned_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; the other fifth is held out to measure the scores."""
    return labels.where(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def good_documents(documents: DataFrame, ensemble: RuleEnsemble, text_column: str = "text") -> DataFrame:
    """The documents that score THRESHOLD or more, with their own columns only."""
    return with_statistics(documents, text_column).where(ensemble.score() >= THRESHOLD).select("document.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth of them held out of learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(documents, learn_rules(documents, learned_labels(labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
