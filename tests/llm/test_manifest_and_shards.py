"""Merkle proofs against a plain recomputation, and what rendezvous shards promise."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tradewind.llm.manifest import folded_root, read_proofs, record_digest, write_manifest
from tradewind.llm.sharding import shard_rows, sharded_documents, winning_draw


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over some nodes, and for each node the digests of all its siblings, level by level."""
    proofs, over = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(over):
            run = at - at % 8
            proofs[i] += "".join(nodes[run:at] + nodes[at + 1 : run + 8])
        nodes, over = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in over]
    return nodes[0], proofs


def test_proofs_equal_a_plain_recomputation(spark, tmp_path):
    rows = [(i, "große", f"text {i}" * (i % 3), "x") for i in range(1_100)]  # more than one stored subtree
    rows += [(i, "nine", None, "x") for i in range(9)] + [(5, "one", "", None)] + [(i, None, "é" * i, "x") for i in range(3)]
    rows += [(7, "", "long " * 100_000, "x"), (None, "", "no id", "x"), (7, "", "a", "x"), (7, "", "a", "x")]
    data = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf_of string")
    leaves = data.select("doc_id", "lang", record_digest("doc_id", "lang", "text").alias("leaf"), F.col("text").alias("root"))
    write_manifest(leaves.repartition(5), str(tmp_path / "manifest"), group="lang", key="doc_id")
    found = read_proofs(spark, str(tmp_path / "manifest")).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()

    def leaf(*values) -> str:
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = defaultdict(list)
    for i, lang, text, _ in rows:
        groups[lang].append((i is not None, i or 0, leaf(i, lang, text)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: _tree([node for *_, node in sorted(groups[lang])]) for lang in order}
    root, upper = _tree([subroots[lang][0] for lang in order])
    expected = Counter()
    for lang, above in zip(order, upper):
        subroot, proofs = subroots[lang]
        for (_, _, node), proof in zip(sorted(groups[lang]), proofs):
            expected[node, subroot, root, proof + above] += 1
    assert Counter((r["leaf"], r["subroot"], r["root"], "".join(s["left"] + s["right"] for s in r["proof"])) for r in found) == expected
    assert {r["folded"] for r in found} == {root}
    assert {r["others"]["root"] for r in found if r["key"] == 3} == {"", "ééé"[:0], None} | {"text 3" * 0}


def test_a_changed_row_leads_to_another_root(spark, tmp_path):
    data = spark.range(700).select("id", F.lit("g").alias("g"), record_digest("id").alias("leaf"))
    write_manifest(data, str(tmp_path / "manifest"), group="g", key="id")
    proofs = read_proofs(spark, str(tmp_path / "manifest"))
    changed = proofs.withColumn("folded", folded_root(F.when(F.col("key") % 7 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("proof")))
    assert changed.where("(folded = root) <> (key % 7 <> 0)").count() == 0


def test_manifests_of_one_row_and_of_none(spark, tmp_path):
    data = spark.range(1).select("id", F.lit(None).cast("string").alias("g"), record_digest("id").alias("leaf"))
    write_manifest(data, str(tmp_path / "one"), group="g", key="id")
    (only,) = read_proofs(spark, str(tmp_path / "one")).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == _hash("1:0") and only["proof"] == []
    write_manifest(data.limit(0), str(tmp_path / "none"), group="g", key="id")
    assert read_proofs(spark, str(tmp_path / "none")).count() == 0


def test_shards_take_their_weight_and_a_new_one_takes_from_all(spark, tmp_path):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("Shard"), F.lit(1).alias("a.b"))
    weights = {0: 1.0, 1: 1.0, 2: 2.0, 7: 4.0}
    dealt = shard_rows(rows, weights, str(tmp_path / "dealt"), added={9: 2.0})
    assert dealt.columns == ["doc_id", "a.b", "shard", "slot", "grown_shard"]
    found = dealt.collect()
    counts = Counter(r["shard"] for r in found)
    assert all(abs(counts[s] - 20_000 * w / 8) < 350 for s, w in weights.items())
    for shard, count in counts.items():
        own = sorted((r["slot"], r["doc_id"]) for r in found if r["shard"] == shard)
        assert [slot for slot, _ in own] == list(range(count)) and own == sorted(own, key=lambda x: x[1])

    moved = Counter(r["shard"] for r in found if r["grown_shard"] != r["shard"])
    assert {r["grown_shard"] for r in found if r["grown_shard"] != r["shard"]} == {9} and set(moved) == set(weights)
    assert abs(sum(moved.values()) - 20_000 * 2 / 10) < 350
    grown = rows.select("doc_id", winning_draw(F.col("doc_id"), weights | {9: 2.0})["shard"].alias("shard"))
    assert {tuple(r) for r in grown.collect()} == {(r["doc_id"], r["grown_shard"]) for r in found}

    # Other rows, other column types and other numbers of tasks change nothing.
    part = rows.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id").cast("string")).repartition(3)
    again = {int(r["doc_id"]): r["shard"] for r in shard_rows(part, weights, str(tmp_path / "again")).collect()}
    assert again == {r["doc_id"]: r["shard"] for r in found if r["doc_id"] % 3 == 0}


def test_shards_of_odd_documents(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é"), (4, "long " * 200_000), (None, "no id"), (3, "é")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in sharded_documents(spark, str(tmp_path)).collect()}
    assert {i: found[i]["size"] for i in found} == {1: 16, 2: 16, 3: 18, 4: 1_000_016, None: 21}
    assert found[1]["text_crc32"] == 0 and {r["law"] for r in found.values()} == {"key"}
    assert all(0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40) for r in found.values())
    assert sharded_documents(spark, str(tmp_path)).count() == 6
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shard_rows(empty, {0: 1.0}, str(tmp_path / "empty")).count() == 0
    with pytest.raises(ValueError):
        shard_rows(empty, {0: 0.0}, str(tmp_path / "never"))
