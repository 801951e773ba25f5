"""Name the language of texts by cross-parsing them against labelled text.

For each language a suffix automaton accepts every substring of some of its
labelled text. A new text is cut into phrases, each the longest match from
where the last one ended. Text in the automaton's own language needs few
phrases; the language that needs the fewest, normalised by how much text its
automaton holds, wins.

The automata are flat transition tables, so that numpy can walk thousands of
pieces of text through them at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
# Texts are parsed in pieces of so many bytes, each beginning a new phrase.
PIECE_BYTES = 512


def plain(text: str) -> bytes:
    """Lower-cased words with one space around each, as UTF-8."""
    return f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".encode()


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions by state of the automaton of all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in data:
        state, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


@dataclass
class LanguageModel:
    """The automata of all languages in one table, and how much text each holds."""

    languages: list[str]
    table: np.ndarray  # next state by state and letter; 0 where there is none
    roots: np.ndarray
    letters: np.ndarray  # letter number by byte; 0 for bytes that no language has
    bits: np.ndarray  # of a place in each automaton's text: the cost of one phrase

    @classmethod
    def learn(cls, samples: dict[str, str]) -> LanguageModel:
        """``samples`` has some text for each language."""
        texts = {language: plain(text) for language, text in sorted(samples.items())}
        letters = np.zeros(256, np.int64)
        used = sorted(set(b"".join(texts.values())))
        letters[used] = np.arange(1, len(used) + 1)
        tables, roots, total = [np.zeros((1, len(used) + 1), np.int32)], [], 1
        for data in texts.values():
            moves = suffix_automaton(data)
            table = np.zeros((len(moves), len(used) + 1), np.int32)
            for state, targets in enumerate(moves):
                for byte, target in targets.items():
                    table[state, letters[byte]] = target + total
            roots.append(total)
            tables.append(table)
            total += len(moves)
        bits = np.log2([max(2, len(data)) for data in texts.values()])
        return cls(list(texts), np.concatenate(tables), np.array(roots, np.int64), letters, bits)

    def phrases(self, pieces: list[bytes]) -> np.ndarray:
        """Phrases needed by piece and language."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        order = np.argsort(-lengths, kind="stable")
        left = lengths[order]
        codes = self.letters[np.frombuffer(b"".join(pieces) + b"\0", np.uint8)]
        begins = (np.cumsum(lengths) - lengths)[order]
        width, flat = self.table.shape[1], self.table.ravel()
        counts = np.ones((len(self.languages), len(pieces)), np.int64)
        states = np.repeat(self.roots[:, None], len(pieces), axis=1)
        active = len(pieces)
        for at in range(int(left[0]) if active else 0):
            active = int(np.searchsorted(-left[:active], -at, "left"))
            code = codes[begins[:active] + at]
            now = flat[states[:, :active] * width + code]
            stuck = now == 0
            if stuck.any():  # a new phrase begins with this letter
                counts[:, :active] += stuck
                now = np.where(stuck, flat[self.roots[:, None] * width + code], now)
                now = np.where(now == 0, self.roots[:, None], now)
            states[:, :active] = now
        result = np.empty_like(counts)
        result[:, order] = counts
        return result.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and how sure it is, from 0 to 1."""
        pieces: list[bytes] = []
        owner: list[int] = []
        for i, text in enumerate(texts):
            if text and LETTER.search(text):  # a mark alone, as in an emoji, is no letter
                data = plain(text)
                cut = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
                pieces += cut
                owner += [i] * len(cut)
        cost = np.zeros((len(texts), len(self.languages)))
        if not pieces or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        np.add.at(cost, owner, self.phrases(pieces) * self.bits)
        best = cost.argmin(axis=1)  # of equal languages the first by name
        # Each phrase costs its bits: the share of the best language if the
        # difference in bits to the others, a phrase at a time, is taken as odds.
        odds = np.exp2(-(cost - cost.min(axis=1, keepdims=True)) / self.bits.mean())
        known = cost.any(axis=1)
        sure = np.where(known, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], sure


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", sample_chars: int = 24_000, piece_chars: int = 600) -> LanguageModel:
    """Learn from at most ``sample_chars`` characters of each language.

    They come from the starts of texts chosen by a hash of the text, so the
    choice does not depend on the order of rows. Rows without a text or a
    language are left out. The driver gets some tens of kilobytes a language.
    """
    rows = labelled.where(F.col(language_column).isNotNull() & (F.length(F.trim(text_column)) > 0))
    per_language = -(-sample_chars // piece_chars) * 2
    piece = F.struct(F.xxhash64(text_column).alias("at"), F.substring(text_column, 1, piece_chars).alias("text"))
    # Spread over slices first, so that each keeps one text and none is held whole.
    chosen = (
        rows.select(F.col(language_column).alias("language"), piece.alias("piece"))
        .groupBy("language", F.pmod("piece.at", F.lit(per_language)).alias("slice"))
        .agg(F.min("piece").alias("piece"))
        .select("language", "piece.text")
        .orderBy("language", "slice")
    )
    samples: dict[str, str] = {}
    for row in chosen.collect():
        samples[row["language"]] = f"{samples.get(row['language'], '')} {row['text']}"[:sample_chars]
    return LanguageModel.learn(samples)


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, lang_pred, score) per input row; ``und`` where a text has no letter."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.pop("text").tolist())
            yield batch.assign(lang_pred=languages, score=scores)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them and held against the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(documents.where(~held_out))
    named = identify_languages(documents, model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
