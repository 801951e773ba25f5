"""Count the tokens of texts without producing them.

A word starts as one symbol per byte. A heap gives the adjacent pair that comes
first in the merge list, a linked list joins it, and so on until no adjacent
pair is in the list. Each merge takes one symbol away, so the count is the
number of first symbols minus the number of merges; no token id is looked up.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.vocabulary import WHITE_SPACE, Remembered, Vocabulary, byte_letters, parse_tokenizer, read_tokenizer, tokenizer_path

# What the word-level tokenizer splits a lower-cased text into.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
SPACES = regex.compile(rf"[{WHITE_SPACE}]+")


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain once every merge of the list has been applied."""
    n = len(symbols)
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    if not heap:
        return n
    heapify(heap)
    symbols = [*symbols, ""]  # the end; no merge has an empty side
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    merges = 0
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        # An entry is stale once either side has been merged into something else.
        if j > n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        merged = symbols[i] + symbols[j]
        symbols[i], symbols[j] = merged, ""
        k = after[i] = after[j]
        before[k] = i
        merges += 1
        if (r := ranks.get((merged, symbols[k]))) is not None:
            heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], merged))) is not None:
            heappush(heap, (r, h))
    return n - merges


class WordCounter:
    """Token counts of words for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.counts = Remembered(self.count)
        self.special = vocabulary.special_pattern()

    def count(self, word: str) -> int:
        count = 0
        for piece in PIECE.findall(word):
            symbols = [self.letters[b] for b in piece.encode()]
            symbols[-1] += self.vocabulary.word_end
            count += symbols_left(symbols, self.vocabulary.ranks)
        return count

    def count_text(self, text: str | None) -> int:
        """Tokens of one whole text; a special string inside it is one token."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, words(normalized(part)))) for part in parts)


@lru_cache(maxsize=4)
def word_counter(tokenizer: str) -> WordCounter:
    """The counter for a tokenizer file's text; a Python worker builds it once."""
    return WordCounter(parse_tokenizer(tokenizer))


def normalized(text: str) -> str:
    """Composed characters in lower case, each by itself (a final sigma is not special)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def words(text: str) -> list[str]:
    """The runs between white space."""
    if any(separator in text for separator in "\x1c\x1d\x1e\x1f"):
        return SPACES.split(text)  # str.split() would take these four for white space
    return text.split()


def token_counts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) per input row.

    ``tokenizer`` is the tokenizer file's text. Null and empty texts have no
    tokens. Repeated rows are each counted; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = word_counter(shared.value)
        for batch in batches:
            texts = batch.pop("text")
            yield batch.assign(n_tokens=[counter.count_text(t) for t in texts])

    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).cast("string").alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, sf_dir: str, context: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it overflows the context."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = token_counts(documents, read_tokenizer(tokenizer_path("word_bpe_49k.json")))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
