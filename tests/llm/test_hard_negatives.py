"""Hard negatives against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tradewind.llm import hard_negatives as module
from tradewind.llm.hard_negatives import hard_negatives


def _brute_force(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    valid = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & set(valid):
        label, own = valid[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in valid.items() if len(v) == len(own))
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != a][:5]:
            fitting = [(n, i) for n, i, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("scale,blocks", [(0.3, 10_000), (0.3, 90), (3_000.0, 90), (5e5, 200)])
def test_equals_brute_force(spark, monkeypatch, scale, blocks):
    monkeypatch.setattr(module, "BLOCK_ROWS", blocks)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 20)
    chance = np.random.default_rng(5)
    data = np.vstack([chance.standard_normal((400, 6)), np.abs(chance.standard_normal((200, 6)))]) * scale
    data[50:90] = data[0]  # more ties than any result holds
    rows = [(i, v.tolist(), int(chance.integers(4)), "x") for i, v in enumerate(data)]
    rows += [(700, None, 1, "x"), (710, [0.0] * 6, 1, "x"), (720, [float("nan")] * 6, 1, None), (730, [None] + [1.0] * 5, 1, "x"), (740, [float("inf")] * 6, 1, "x")]
    rows += [(750, [1.0] * 6, None, "x"), (760, [1.0, 2.0], 1, "x"), (770, [2.0, 2.0], 2, "x"), (780, [2.0, 1.0], 1, "x"), (790, [], 1, "x"), (None, [1.0] * 6, 1, "x")]
    frame = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>, label int, id string")
    found = hard_negatives(frame, frame.where("vec_id % 10 = 0")).collect()
    expected = _brute_force(rows, set(range(0, 800, 10)))
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_nothing_to_find(spark):
    frame = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(frame, frame).count() == 0
    assert hard_negatives(frame.limit(0), frame.limit(0)).count() == 0
    with pytest.raises(Exception, match="fit a long"):
        huge = spark.createDataFrame([(0, [1e15], 1), (1, [1e15], 1)], "vec_id long, embedding array<double>, label int")
        hard_negatives(huge, huge).count()


def test_the_lists_are_left_once_nothing_unseen_can_win():
    ids = np.arange(5_000)
    vectors = np.stack([ids, ids], axis=1)  # both lists lead straight to the best rows
    lists = module.SortedLists(ids, vectors, 1)
    scored = []
    lists.vectors = type("Counted", (), {"__getitem__": lambda self, rows: scored.extend(rows) or vectors[rows].astype(np.float32)})()
    ((best, scores),) = lists.search(np.array([1, 1]), ids >= 0, [(-np.inf, np.inf)], 3)
    assert best.tolist() == [4999, 4998, 4997] and scores.tolist() == [9998, 9996, 9994]
    assert len(scored) == module.FIRST_DEPTH
