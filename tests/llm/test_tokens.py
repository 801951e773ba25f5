"""Token counts, and encoding and decoding, against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tradewind.llm.streaming_bpe import Encoder, coders, coding_digests, encoded_texts
from tradewind.llm.token_count import token_counts
from tradewind.llm.vocabulary import byte_letters, parse_tokenizer, read_tokenizer

# Made-up texts with odd characters, special strings and runs of white space.
TEXTS = [
    None, "", " ", "Don't stop", "ÉCOLE Σίσυφος ΣΑΣ", "a  b\n\n c\t\td ", "<|endoftext|>x<|endoftext|>", "tail <|endoftext",
    "日本語 🎉🎉 ½²", "\x1c\x1da b\x85c\xa0d　e", "word " * 3000, "same", "same", "123 4,567.89!!! é",
]


def _frame(spark):
    # An extra column with a name that the operators use themselves.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")


def test_counts_equal_the_library(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(_frame(spark), read_tokenizer(path)).collect()}
    assert got == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)
    }


def test_ids_and_text_equal_the_library(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = {r["doc_id"]: r for r in encoded_texts(_frame(spark), read_tokenizer(path)).collect()}
    digests = {r["doc_id"]: r for r in coding_digests(_frame(spark), read_tokenizer(path)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["token_ids"] == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("parts", ["ab", "=-", "abcdefghijklmnopqrstuvwxyz", ["tion", "the", "er", "ing", "s"], ["é", "\xa0"], "A"])
def test_windows_of_long_pieces_equal_one_merge(tokenizer_dir, parts):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, _ = coders(read_tokenizer(path))
    chance = random.Random(5)
    text = "".join(chance.choice(parts) for _ in range(9 * encoder.lookahead))
    assert [i for block in encoder.encode(text) for i in block] == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_tokens_longer_than_the_window(spark):
    letters = sorted(byte_letters())
    merges = [("a" * n, "a") for n in range(1, 80)]  # each adds one letter, so little has to be looked ahead
    ids = {token: i for i, token in enumerate([*letters, *[a + b for a, b in merges]])}
    data = {"version": "1.0", "added_tokens": [], "model": {"type": "BPE", "vocab": ids, "merges": [f"{a} {b}" for a, b in merges]}}
    library = Tokenizer(BPE(ids, merges))
    encoder, _ = coders(json.dumps(data))
    assert 4 * encoder.lookahead < 80
    for text in ("a" * 1_000, "a" * 79 + "b" + "a" * 500, "ab" * 400):
        assert [i for block in encoder.encode(text) for i in block] == library.encode(text).ids


def test_many_different_words_are_worked_out_once(tokenizer_dir):
    encoder = Encoder(parse_tokenizer(read_tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))))
    text = " ".join(map(str, range(250_000)))
    work, worked_out = encoder.runs.work, []
    encoder.runs.work = lambda run: worked_out.append(run) or work(run)
    first = list(encoder.encode(text))
    assert len(worked_out) == 250_000
    assert list(encoder.encode(text)) == first and len(worked_out) == 250_000


def test_no_rows(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert encoded_texts(_frame(spark).limit(0), read_tokenizer(path)).count() == 0
