"""Encode texts to byte-pair tokens, and decode them, as streams in constant memory.

Encoding. Merges are applied in the order of the merge list, so what follows a
token can change it only through a chain of earlier merges, each starting in
the tail of the one before. The longest such chain is a property of the merge
list: ``lookahead`` bytes. A token with that many bytes known after it is
stable, and is emitted while the rest of the piece is still to come; encoding
starts afresh after it, since no merge has crossed its end.

Decoding. Token bytes go through a byte-to-text state machine that keeps at
most three bytes of an unfinished character between tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice, repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.arrays import in_slices
from tradewind.llm.vocabulary import WHITE_SPACE, Remembered, Vocabulary, byte_letters, parse_tokenizer, read_tokenizer, tokenizer_path

# Runs that no merge leaves: a word with the one space before it, or white space.
RUN = re.compile(rf" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# The pieces of such a run.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+")
BLOCK = 4096
# Runs whose ids are kept, twice over. Working one out takes as long as looking up
# a hundred; this many take up to some 200 MB of a Python worker.
KEPT_RUNS = 300_000


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token beyond which nothing can change it.

    Whether (u, v) merges depends on v, whose tail may go into an earlier merge
    (a, b) instead, which depends on b in the same way. ``reach[a]`` is the
    longest such dependency over the merges seen so far that start with a.
    """
    parts = {u + v: v for u, v in merges}
    reach: dict[bytes, int] = {}
    longest = 0
    for u, v in merges:
        beyond, tail = 0, v
        while tail:
            beyond = max(beyond, reach.get(tail, 0))
            tail = parts.get(tail, b"")
        total = len(v) + beyond
        reach[u] = max(reach.get(u, 0), total)
        longest = max(longest, total)
    return longest


class Encoder:
    """Text to token ids for one vocabulary of byte-level merges."""

    def __init__(self, vocabulary: Vocabulary):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.tokens = {i: as_bytes(token) for token, i in vocabulary.ids.items() if token not in vocabulary.special}
        self.special = vocabulary.special
        self.special_pattern = vocabulary.special_pattern()
        self.first = [vocabulary.ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
        self.ranks = {(vocabulary.ids[a], vocabulary.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocabulary.ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in merges])
        self.pieces = Remembered(self.piece_ids)
        self.runs = Remembered(self.run_ids, KEPT_RUNS)
        self.decimals = {i: str(i) for i in chain(self.tokens, self.special.values())}

    def merged(self, ids: list[int]) -> list[int]:
        """The tokens of a short piece, from the ids of its bytes."""
        never, get, made = len(self.made), self.ranks.get, self.made
        ranks = list(map(get, zip(ids, ids[1:]), repeat(never)))
        while ranks and (rank := min(ranks)) != never:
            i = ranks.index(rank)
            new = ids[i] = made[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], new), never)
            if i < len(ranks):
                ranks[i] = get((new, ids[i + 1]), never)
        return ids

    def merged_window(self, ids: list[int]) -> list[int]:
        """The same for long pieces, in time that grows little faster than the piece."""
        n, get = len(ids), self.ranks.get
        ids = [*ids, -1]
        heap = [(rank, i) for i in range(n - 1) if (rank := get((ids[i], ids[i + 1]))) is not None]
        heapify(heap)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or get((ids[i], ids[j])) != rank:
                continue  # one side has gone into another merge since
            ids[i], ids[j] = self.made[rank], -1
            k = after[i] = after[j]
            before[k] = i
            if k < n and (r := get((ids[i], ids[k]))) is not None:
                heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := get((ids[h], ids[i]))) is not None:
                heappush(heap, (r, h))
        return [i for i in ids if i >= 0]

    def stable_tokens(self, data: bytes) -> Iterator[int]:
        """Ids of one long piece, holding a window of a few lookaheads at a time.

        A token may be longer than that; the window then grows until it is whole.
        """
        start, least = 0, 4 * self.lookahead
        window = least
        while start < len(data):
            seen = data[start : start + window]
            end = len(seen) - self.lookahead * (start + window < len(data))
            at = 0
            for i in self.merged_window([self.first[b] for b in seen]):
                if at + len(self.tokens[i]) > end:
                    break
                at += len(self.tokens[i])
                yield i
            start, window = start + at, least if at else 2 * window

    def piece_ids(self, piece: str) -> Iterable[int]:
        data = piece.encode()
        return self.merged([self.first[b] for b in data]) if len(data) <= 64 else self.stable_tokens(data)

    def run_ids(self, run: str) -> Iterable[int]:
        """Ids of a run of characters that no merge leaves; a stream if it is long."""
        if len(run) > self.runs.longest:
            return chain.from_iterable(self.piece_ids(piece[0]) for piece in PIECE.finditer(run))
        return tuple(chain.from_iterable(map(self.pieces.__getitem__, PIECE.findall(run))))

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text in blocks of a few thousand; special strings inside it are tokens."""
        runs = (
            [[self.special[part]]] if i % 2 else map(self.runs.__getitem__, RUN.findall(part))
            for i, part in enumerate(self.parts(text))
        )
        ids = chain.from_iterable(chain.from_iterable(runs))
        while block := list(islice(ids, BLOCK)):
            yield block

    def parts(self, text: str) -> Iterator[str]:
        """Ordinary text and special strings in turn, starting with text."""
        at = 0
        for found in self.special_pattern.finditer(text) if self.special_pattern else ():
            yield text[at : found.start()]
            yield found[0]
            at = found.end()
        yield text[at:]


class Decoder:
    """Token ids to text for the same vocabulary."""

    def __init__(self, encoder: Encoder):
        self.tokens = encoder.tokens | {i: name.encode() for name, i in encoder.special.items()}

    def decode(self, blocks: Iterable[list[int]]) -> Iterator[str]:
        """The text in pieces; a character split over blocks comes with its last byte."""
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in blocks:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=4)
def coders(tokenizer: str) -> tuple[Encoder, Decoder]:
    """Coders for a tokenizer file's text; a Python worker builds them once."""
    encoder = Encoder(parse_tokenizer(tokenizer))
    return encoder, Decoder(encoder)


def encoded_texts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text they decode to.

    Returns (id, token_ids array<int>, decoded string), one row per input row.
    A null text counts as an empty one and has an empty list of ids.
    """
    def code(text: str, encoder: Encoder, decoder: Decoder) -> tuple:
        blocks = [np.array(block, np.int32) for block in encoder.encode(text)]
        ids = np.concatenate(blocks or [np.zeros(0, np.int32)])
        return ids, "".join(decoder.decode(block.tolist() for block in blocks))

    return _coded(documents, tokenizer, id_column, text_column, code, "token_ids array<int>, decoded string")


def coding_digests(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of the encoded and decoded forms, made while the tokens stream by.

    Returns (id, n_tokens, ids_sha256, decoded_sha256), one row per input row:
    the hashes of the decimal ids joined by commas, and of the decoded text in
    UTF-8. Null texts count as empty.
    """
    def code(text: str, encoder: Encoder, decoder: Decoder) -> tuple:
        n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()

        def hashed() -> Iterator[list[int]]:
            nonlocal n
            for ids in encoder.encode(text):
                ids_hash.update(("," * bool(n) + ",".join(map(encoder.decimals.__getitem__, ids))).encode())
                n += len(ids)
                yield ids

        for piece in decoder.decode(hashed()):
            text_hash.update(piece.encode())
        return n, ids_hash.hexdigest(), text_hash.hexdigest()

    return _coded(documents, tokenizer, id_column, text_column, code, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(documents: DataFrame, tokenizer: str, id_column: str, text_column: str, code, columns: str) -> DataFrame:
    """Apply ``code`` to every text in the executors' Python workers."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = [column.split(" ")[0] for column in columns.split(", ")]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = coders(shared.value)
        for batch in in_slices(batches):
            results = [code(text or "", encoder, decoder) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"]} | {name: [r[i] for r in results] for i, name in enumerate(names)})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(convert, f"id {kind}, {columns}").withColumnRenamed("id", id_column)


def document_coding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check a full encode and decode of every document by digest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return coding_digests(documents, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
