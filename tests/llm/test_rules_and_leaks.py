"""URL rules and benchmark overlaps on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from tradewind.llm import decontaminate
from tradewind.llm.decontaminate import benchmark_leaks
from tradewind.llm.url_rules import GlobAutomaton, judge_urls, read_globs


def test_longest_rule_wins(spark):
    urls = [
        ("http://WWW.Example.com/en/1?x#y", "www.example.com/en/", "allow"), ("https://a.example.com/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "com/", "allow"), ("http://a.org/x.com/en/", None, "allow"), ("http://a.com", None, "allow"),
        ("http://casino.org/", None, "block"), ("no scheme", None, "allow"), ("", None, "allow"), (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}


def test_globs_equal_regular_expressions(spark):
    chance = random.Random(7)
    word = lambda n, letters: "".join(chance.choice(letters) for _ in range(n))
    globs = [word(chance.randrange(1, 7), ["a", "b", "/", ".", "*", "**"]).replace("***", "**") for _ in range(70)]
    texts = [word(n % 12, "ab/.") for n in range(600)] + ["a" * 5_000 + "/b"]
    patterns = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(part, re.escape(part)) for part in re.findall(r"\*\*|.", glob))) for glob in globs]
    expected = [[bool(pattern.fullmatch(text)) for pattern in patterns] for text in texts]
    assert GlobAutomaton(globs).matches(texts).tolist() == expected
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, "http://a.org/x")], "page_id long, url string")
    assert judge_urls(pages).count() == 2 and judge_urls(pages.limit(0)).count() == 0


def test_blocked_list():
    assert read_globs("# a note\n\n **/x** \nads.**") == ["**/x**", "ads.**"]


def test_replaced_words_do_not_hide_a_leak(spark):
    item = [f"word{i}" for i in range(30)]
    edited = [("other" if i % 10 == 4 else w) for i, w in enumerate(item)]
    texts = [" ".join(["before", *item, "after"]), " ".join(edited), " ".join(reversed(item)), " ".join(item[:6]), "", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == {(0, 7), (1, 7)}


@pytest.mark.parametrize("pass_chars", [20_000_000, 900])
def test_leaks_equal_brute_force(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", pass_chars)
    chance = random.Random(19)
    some = lambda n: [f"w{chance.randrange(300)}" for _ in range(n)]
    items = {i: some(chance.randrange(13, 40)) for i in range(20)}
    texts = {}
    for d in range(150):  # part of an item, with words replaced at random, between other words
        item = items[chance.randrange(20)]
        start = chance.randrange(len(item) - 10)
        part = [word if chance.random() > 0.15 else "other" for word in item[start : start + chance.randrange(9, 40)]]
        texts[d] = some(chance.randrange(6)) + part + some(chance.randrange(6))
    texts[150] = some(50_000) + items[3]

    expected = set()
    for d, text in texts.items():
        for i, item in items.items():
            for shift in range(-len(item), len(text)) if len(text) < 999 else [50_000]:
                same = [0 <= at + shift < len(text) and text[at + shift] == word for at, word in enumerate(item)]
                inside = range(max(0, -shift), min(len(item), len(text) - shift) - 12)
                if any(sum(same[at : at + 13]) >= 0.8 * 13 for at in inside):
                    expected.add((d, i))
    documents = spark.createDataFrame([(d, " ".join(text)) for d, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == expected and 30 < len(expected) < 150
    assert benchmark_leaks(documents.limit(0), benchmark).count() == benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_one_replaced_word_does_not_hide_a_short_item(spark):
    items = {n: [f"word{n}x{i}" for i in range(n)] for n in (5, 6, 7, 8)}
    texts = {(n, at): ["before", *item[:at], "other", *item[at + 1 :], "after"] for n, item in items.items() for at in range(n)}
    documents = spark.createDataFrame([(10 * n + at, " ".join(text)) for (n, at), text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_equal"] for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == {(10 * n + at, n): n - 1 for n, at in texts}
