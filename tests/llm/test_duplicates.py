"""Repeated passages and near duplicates, against brute force."""

from __future__ import annotations

import random
import re

import pytest

from tradewind.llm import repeats, shingle_join
from tradewind.llm.components import connected_components
from tradewind.llm.repeats import maximal_repeats, remove_repeats
from tradewind.llm.shingle_join import similar_documents


def _texts(seed: int) -> list[str | None]:
    """Made-up texts with copies, edited copies, shared passages, and none at all."""
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    write = lambda n: [chance.choice(vocabulary) for _ in range(n)]
    passage = write(60)
    texts: list[list[str]] = [write(chance.randint(1, 120)) for _ in range(30)]
    for i in range(0, 30, 3):
        texts.append(list(texts[i]))
        edited = list(texts[i])
        for _ in range(max(1, len(edited) // 40)):
            edited[chance.randrange(len(edited))] = "edit"
        texts.append(edited)
        texts.append(write(20) + passage + write(chance.randint(0, 30)))
    family = write(100)
    for i in range(40):  # neighbours are similar, the first and the last are not
        family[i * 2] = f"step{i}"
        texts.append(list(family))
    odd = [None, "", " \n\t", "one", "One", "a" * 300, "b" + "a" * 200, "ééé " * 40, "x\xa0y z"]
    return [" ".join(words) for words in texts] + odd


def _frame(spark, texts):
    return spark.createDataFrame([(3 * i, t, -i) for i, t in enumerate(texts)], "doc_id long, text string, id long")


def _without_repeats(texts):
    """Bytes, removed bytes, removed runs and the rest of each text by brute force."""
    seen: dict[bytes, int] = {}
    want = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = [True] * 50
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        want[3 * i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return want


@pytest.mark.parametrize("crowd", [20_000, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # small ones scan most strings twice
    texts = _texts(seed)
    rows = remove_repeats(_frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == _without_repeats(texts)
    assert len(rows) == len(texts)


def test_strings_around_a_common_line_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 50)
    monkeypatch.setattr(repeats, "BUCKET", 200)
    scan = repeats.later_repeats

    def scan_few(ids, texts):
        assert len(texts) < 200
        return scan(ids, texts)

    monkeypatch.setattr(repeats, "later_repeats", scan_few)
    chance = random.Random(5)
    own = lambda: " ".join(str(chance.randrange(10**9)) for _ in range(8))
    texts = [f"{own()}\nLicensed to everyone under the terms of the licence that is named below.\n{own()}" for _ in range(400)]
    rows = remove_repeats(_frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == _without_repeats(texts)


def test_maximal_repeats_have_all_occurrences():
    import numpy as np

    shared = bytes(range(100, 170))
    found = list(maximal_repeats([b"1" + shared + b"2", b"3" + shared + b"4", b"5" + shared + b"6"], np.array([0, 1, 2])))
    assert [(length, sorted(zip(number.tolist(), place.tolist()))) for length, number, place in found] == [
        (70, [(0, 1), (1, 1), (2, 1)])
    ]


def _similar(texts):
    """Shingle count and component by brute force over all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    return {3 * i: (len(s), 3 * c) for i, (s, c) in enumerate(zip(sets, component))}


@pytest.mark.parametrize(("block", "guides"), [(1_000, 50), (5, 2), (5, 0)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, guides):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", block)  # small ones cut most groups into blocks
    monkeypatch.setattr(shingle_join, "GUIDES", guides)
    texts = _texts(3)
    rows = similar_documents(_frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _similar(texts)
    assert len(rows) == len(texts)


def test_work_on_a_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(shingle_join, "GUIDES", 4)
    compared = []
    compare = shingle_join.compare_cells

    def count_and_compare(texts, cells, ranks):
        compared.append(cells.count())
        return compare(texts, cells, ranks)

    monkeypatch.setattr(shingle_join, "compare_cells", count_and_compare)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:at], f"edit{at}", *words[at + 1 :]]) for at in range(200)] * 2
    rows = similar_documents(_frame(spark, texts)).collect()
    assert {r["component_id"] for r in rows} == {0}
    assert sum(compared) < 2 * 200  # all pairs of blocks would take ten times the documents


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    rows = connected_components(edges).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(41)} | {99: 99, 100: 99}
    assert len(rows) == 43


def test_no_rows(spark):
    empty = _frame(spark, ["x"]).limit(0)
    assert remove_repeats(empty).count() == 0
    assert similar_documents(empty).count() == 0
