"""Widespread lines and nearest vectors, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tradewind.llm.line_dedup import documents_without_boilerplate, without_widespread_lines
from tradewind.llm.neighbors import nearest_neighbors


def test_widespread_lines_equal_brute_force(spark):
    chance = random.Random(11)
    shared = [f"menu {i}" for i in range(30)]
    rows = []
    for i in range(400):
        own = [f"line {j} of text {i}, which no other text has" for j in range(8)]
        lines = own + [f" {line} " for line in shared if chance.random() < (shared.index(line) + 1) / 300] + [""]
        chance.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site {chance.randrange(40)}", "x"))
    rows += [(500, None, "site 1", None), (501, "", "site 1", None), (502, "menu 29", "site 1", None), (503, "menu 29\n" + "own words " * 9, None, None)]
    rows += [(504, "menu 29\n\nmenu 28\nown", "site 1", None), (None, "menu 29\nno id", "site 1", None), (-1, "menu 29\nthe first", None, None)]
    rows.append(rows[0])

    sites, first = defaultdict(set), {}
    for i, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if site and line.strip():
                sites[line.strip(" ")].add(site)
            if i is not None:
                first[line.strip(" ")] = min(i, first.get(line.strip(" "), i))
    widespread = {line for line, found in sites.items() if len(found) >= 10}
    assert 0 < len(widespread) < len(shared)

    def cleaned(i: int | None, text: str | None) -> tuple[str | None, int]:
        lines = (text or "").split("\n")
        if not any(line.strip() and line.strip(" ") not in widespread for line in lines):
            return text, 0
        kept = [line for line in lines if line.strip(" ") not in widespread or first[line.strip(" ")] == i]
        return "\n".join(kept), len(lines) - len(kept)

    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    found = without_widespread_lines(documents)
    assert found.columns == [*documents.columns, "lines_removed"]
    key = str
    expected = [(i, cleaned(i, text)[0], site, extra, cleaned(i, text)[1]) for i, text, site, extra in rows]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)
    assert without_widespread_lines(documents.limit(0)).count() == 0


def test_short_texts_lose_widespread_lines_and_copied_articles_stay(spark):
    notice = "This notice stands on every site and is longer than the text around it."
    article = "An article that every site has.\nIts second line."
    rows = [(i, f"own {i}\n{notice}", f"site {i}") for i in range(12)]
    rows += [(20 + i, f"{article}\nsite {i}", f"site {i}") for i in range(12)] + [(40, article, "site 1")]
    found = {r["doc_id"]: r["text"] for r in without_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == (
        {0: rows[0][1], 20: rows[12][1], 40: article} | {i: f"own {i}" for i in range(1, 12)} | {20 + i: f"site {i}" for i in range(1, 12)}
    )


@pytest.mark.parametrize("sites", [1, 6, 40])
def test_lines_of_half_the_sites_are_boilerplate(spark, tmp_path, sites):
    half = max(2, sites // 2)
    rows = [
        (i, f"own {i}" + "\non half of the sites" * (i < half) + "\non fewer sites" * (i < half - 1), f"site {i}") for i in range(sites)
    ]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["text"] for r in documents_without_boilerplate(spark, str(tmp_path)).collect()}
    assert found == {i: text if i == 0 or sites == 1 else text.replace("\non half of the sites", "") for i, text, _ in rows}


def test_neighbors_against_brute_force(spark):
    data = np.random.default_rng(13).standard_normal((600, 16))
    data[100:130] = data[0]  # ties: more copies than neighbours asked for
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(data)]
    odd = [(700, None, "x"), (701, [0.0] * 16, "x"), (702, [float("nan")] * 16, "x"), (703, [None] + [1.0] * 15, "x"), (704, [float("inf")] * 16, "x")]
    vectors = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, id string")
    found = nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect()
    by_query = defaultdict(list)
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query[row["query_id"]].append(row)
    assert sorted(by_query) == list(range(0, 600, 20))
    hits = 0
    for query, near in by_query.items():
        scores = data @ data[query]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:20]
        assert [r["rank"] for r in near] == list(range(1, 21))
        assert np.allclose([r["score"] for r in near], scores[[r["vec_id"] for r in near]], rtol=1e-12)
        hits += len({r["vec_id"] for r in near} & set(best))
    assert hits >= 0.9 * 20 * len(by_query)
    assert [r["vec_id"] for r in by_query[0]] == list(range(100, 120))


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_neighbors(vectors.limit(0), vectors.limit(0)).count() == 0
