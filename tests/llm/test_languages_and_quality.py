"""Languages and quality scores: against brute force and on texts held out of learning."""

from __future__ import annotations

import random

from tradewind.llm.language_id import LanguageModel, identify_languages, learn_languages, plain
from tradewind.llm.quality import learn_rules, score_quality

WORDS = {
    "de": "der hund und die katze schlafen heute nicht weil es draußen sehr laut regnet".split(),
    "en": "the dog and the cat will not sleep today because it rains very loudly outside".split(),
    "es": "el perro y la gata no duermen hoy porque afuera llueve con mucha fuerza".split(),
}


def _sentence(chance: random.Random, language: str, n: int = 15) -> str:
    return " ".join(chance.choice(WORDS[language]) for _ in range(n)).capitalize() + "."


def test_phrases_equal_greedy_parsing():
    chance = random.Random(3)
    samples = {name: "".join(chance.choice("abc ") for _ in range(300)) for name in ("x", "y")}
    model = LanguageModel.learn(samples)
    pieces = [plain("".join(chance.choice("abc") for _ in range(n))) for n in (1, 7, 40, 200)]

    def greedy(piece: bytes, known: bytes) -> int:
        count, start = 0, 0
        while start < len(piece):
            end = start + 1
            while end < len(piece) and piece[start : end + 1] in known:
                end += 1
            count, start = count + 1, end
        return count

    expected = [[greedy(piece, plain(samples[name])) for name in ("x", "y")] for piece in pieces]
    assert model.phrases(pieces).tolist() == expected


def test_languages_of_held_out_texts(spark):
    chance = random.Random(5)
    rows = [(i, _sentence(chance, lang), lang, "x") for i, lang in enumerate(list(WORDS) * 40)]
    known = spark.createDataFrame(rows[:60] + [(900, None, "en", "x"), (901, "no label", None, "x")], "doc_id long, text string, lang string, score string")
    odd = [(500, None, None, None), (501, "", None, None), (502, "12 :-) 7", None, None), (504, "\u2764\ufe0f 12", None, None), (503, "the cat " * 20_000, None, None)]
    asked = spark.createDataFrame(rows[60:] + rows[60:61] + odd, known.schema)
    found = [tuple(r) for r in identify_languages(asked, learn_languages(known)).collect()]
    assert len(found) == 60 + 1 + len(odd)  # a repeated row comes back twice
    assert all(0 <= score <= 1 for _, _, score in found)
    named = {i: lang for i, lang, _ in found}
    assert [named[i] for i in (500, 501, 502, 504, 503)] == ["und", "und", "und", "und", "en"]
    assert sum(named[i] == lang for i, _, lang, _ in rows[60:]) >= 57


def test_languages_without_anything_to_learn_from(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(nothing)
    assert identify_languages(nothing, model).count() == 0
    texts = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(texts, model).collect()] == [(1, "und", 0.0)]


def test_quality_of_held_out_texts(spark):
    chance = random.Random(7)
    junk = lambda: " ".join(chance.choice(["$$$", "WIN", "#1", "{}", "<<>>", "100%"]) for _ in range(20))
    texts = [(i, " ".join(_sentence(chance, "en") for _ in range(4)) if i % 2 else junk(), "x", 0.5) for i in range(200)]
    odd = [(300, None, None, None), (301, "", None, None), (302, "WIN $$$ " * 20_000, None, None)]
    documents = spark.createDataFrame(texts + odd, "doc_id long, text string, chars string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(130, None), (999, 1)], "doc_id long, quality int")
    scored = score_quality(documents, learn_rules(documents, labels))
    assert sorted(scored.columns) == ["chars", "doc_id", "predicted", "score", "text"]
    rows = {r["doc_id"]: r for r in scored.collect()}
    assert len(rows) == len(texts) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows.values())
    assert rows[300]["score"] == rows[301]["score"]
    assert all(rows[i]["predicted"] == i % 2 for i in range(120, 200))


def test_quality_without_two_kinds_of_labels(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)):
        ensemble = learn_rules(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [round(r["score"], 6) for r in score_quality(documents, ensemble).collect()] == [expected] * 2
