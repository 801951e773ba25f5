"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path, tokenizer_dir):
    chance = random.Random(17)
    words = "time river stone light garden winter music letter window story field bread".split()
    numbered = lambda: f"{chance.choice(words)}{chance.choice('aeiou')}{chance.choice('nrst')}"
    prose = lambda: " ".join(" ".join(numbered() for _ in range(10)).capitalize() + "." for _ in range(6))
    junk = lambda: " ".join(chance.choice(["$$$", "WIN", "#1", "{}", "<<>>", "100%"]) for _ in range(60))
    question = " ".join(numbered() for _ in range(30))
    texts = {i: prose() if i % 3 else junk() for i in range(90)}
    texts[91] = texts[1]
    texts[92] = f"{prose()} {question} {prose()}"
    for i in range(1, 90, 3):  # on 30 of 50 sites
        texts[i] += "\nAccept all cookies"
    rows = [(i, text, "en", f"site {i % 50}", len(text)) for i, text in texts.items()] + [(93, None, None, None, None), (94, "", None, None, 0)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = {i for i in range(90) if i % 3}
    assert set(found) - {93, 94} == kept  # no junk, no copy, no benchmark passage
    for i in kept:
        assert found[i]["text"] == (texts[i] if i == 1 else texts[i].removesuffix("\nAccept all cookies"))  # the first one keeps it
        assert found[i]["n_tokens"] == len(found[i]["token_ids"]) > 0


def test_stages_leave_other_columns_alone(spark, tmp_path, tokenizer_dir):
    names = ["score", "predicted", "a.b", "lines_removed", "component_id", "item", "id", "line"]
    rows = [(i, f"Some words of text {i}.", "en", "site", 21, *[f"{i} {name}" for name in names]) for i in range(6)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{name}` string" for name in names)
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(i, 1, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nothing of it is in any of these")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 6
