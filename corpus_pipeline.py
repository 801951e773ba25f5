"""Turn raw documents into training tokens, one stage after another.

Each stage takes the documents that its predecessor kept. ``run`` writes what a
stage returns as Parquet and hands the next one the written table, so a lost
executor costs at most the stage that was running.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.decontaminate import without_leaks
from tradewind.llm.lineage import shared_folder
from tradewind.llm.line_dedup import half_of_sites, without_widespread_lines
from tradewind.llm.quality import good_documents, learn_rules, learned_labels
from tradewind.llm.shingle_join import similar_documents
from tradewind.llm.streaming_bpe import encoded_texts
from tradewind.llm.vocabulary import read_tokenizer, tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_documents(docs, learn_rules(docs, learned_labels(labels)))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the lines that half of all sites share out of all texts but the first with each."""
    cleaned = without_widespread_lines(docs, min_sites=half_of_sites(docs), count_column=None)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of a benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    encoded = encoded_texts(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("quality", keep_good_quality),
    ("boilerplate_lines", remove_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the stages' tables stay in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
