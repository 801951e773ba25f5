"""Remove passages that an earlier document already has, byte for byte.

A byte goes if it lies in a string of LENGTH bytes that also starts in a
document with a smaller id. Repeats are found in suffix arrays, which no
machine could hold for all text at once, so two steps narrow the text down
without losing a repeat:

1. Texts are cut into chunks where their content says so. A chunk that, with
   the bytes its last string needs, equals a chunk of an earlier document is a
   repeat as a whole. Copies and long passages end here.
2. Every other string of LENGTH bytes has an anchor: the short run of bytes in
   it with the smallest hash. Equal strings have equal anchors, so only
   strings whose anchor appears in several documents can repeat.

The strings around each such anchor meet in one task. Their sorted suffixes and
the common prefixes of neighbours form a tree of intervals, which a scan with a
stack visits. An interval whose suffixes follow different bytes is a maximal
repeat: it comes out with all its occurrences.

Where very many strings have one anchor, as around a license line, they would
not fit into one task. They are scanned twice: first where their texts are, which
leaves each string with its smallest id only, and then spread over all tasks by
the hash of the whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.arrays import planes, unpacked
from tradewind.llm.lineage import settled

LENGTH = 50
ANCHOR = 24
#: Strings of LENGTH bytes hold so many anchors' places.
PLACES = LENGTH - ANCHOR + 1
#: One chunk in so many bytes, on average.
CHUNK = 512
#: Texts are hashed together until they have about so many bytes.
BLOCK = 1 << 19
#: An anchor is crowded if more runs of strings than this have it.
CROWD = 20_000
#: Runs of strings that a task looks at together: by anchor alone, and with their text.
RUNS, TEXT_RUNS = 2_000_000, 100_000
#: Bytes of all texts for each bucket that strings are dealt into.
BUCKET = 8 << 20


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; ``data`` ends in padding."""
    n = len(data) - 8
    words = data[:n].astype(np.uint64)
    for i in range(1, 8):
        words |= data[i : n + i].astype(np.uint64) << np.uint64(8 * i)
    return words


def mix(*words: np.ndarray) -> np.ndarray:
    total = np.full(len(words[0]), 0x9E3779B97F4A7C15, np.uint64)
    for word in words:
        total = (total ^ word) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return total


def string_hashes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the LENGTH bytes from each place on, by the result of ``eight_bytes``."""
    return mix(*(words[at + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)))


def chunk_starts(text: bytes) -> np.ndarray:
    """Where chunks begin: after certain contents, but never twice within one run of them."""
    if len(text) < LENGTH:
        return np.zeros(1, np.int64)
    chosen = mix(eight_bytes(np.frombuffer(text, np.uint8))) < np.uint64((1 << 64) // CHUNK)
    chosen[1:] &= ~chosen[:-1]
    starts = np.flatnonzero(chosen)
    return np.concatenate([[0], starts[starts > 0]])


def chunks(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, two hashes) of each chunk with all strings of LENGTH bytes that start in it."""
    starts = chunk_starts(text).tolist()
    for start, end in zip(starts, [*starts[1:], len(text)]):
        whole = text[start : end + LENGTH - 1]
        if len(whole) >= LENGTH:
            digest = hashlib.blake2b(whole, digest_size=16).digest()
            yield start, end, int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def anchored(texts: list[bytes], known: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, in texts that together have at most BLOCK bytes or are one text.

    ``known`` has the (start, end) of chunks by text whose strings are left out.
    Returns text number, first and last start of the strings, and anchor hash.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH + 8), np.uint8)
    wanted = np.zeros(len(data) - LENGTH - 8, bool)
    for begin, length, skipped in zip(begins, lengths, known):
        wanted[begin : begin + max(0, length - LENGTH + 1)] = True
        for start, end in skipped:
            wanted[begin + start : begin + end] = False
    words = eight_bytes(data)
    hashes = mix(words[:-16], words[8:-8], words[16:])
    # The smallest hash of each string, and of equal ones the first, by windows of 1, 2, 4, 8 and 16 places.
    places = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << 24) - 1)
    smallest = hashes & ~low | places & low
    width = 1
    while 2 * width <= PLACES:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(smallest) - PLACES + width], smallest[PLACES - width :])
    at = np.flatnonzero(wanted)
    near = (smallest[at] - at.astype(np.uint64)) & low  # from the string's start to its anchor
    anchor = at + near.astype(np.int64)
    first = np.ones(len(at), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    last = np.append(first[1:], True)[: len(at)]
    owner = np.searchsorted(begins, at[first], "right") - 1
    return owner, at[first] - begins[owner], at[last] - begins[owner], hashes[anchor[first]]


def blocks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a batch, as many at a time as may be hashed together."""
    size = batch["text"].map(len).cumsum()
    for _, block in batch.groupby((size // BLOCK).to_numpy(), sort=False):
        yield block


def pairs(flat: Iterable[int] | None) -> np.ndarray:
    """Starts and ends in turn, as rows."""
    return np.zeros((0, 2), np.int64) if flat is None else np.asarray(flat, np.int64).reshape(-1, 2)


def dealt(ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray, buckets: int, crowd: int) -> pd.DataFrame:
    """One row for each bucket of anchors, with its ids, starts and short hashes packed.

    Inside a bucket 32 more bits tell hashes apart; where they don't, two
    different anchors pass for one and are told apart by their text later.
    An anchor of more than ``crowd`` runs is crowded. Its runs are dealt by id,
    with -2 - start for the start, and its own bucket only gets one row of start -1.
    """
    order = np.argsort(hashes, kind="stable")
    groups = np.flatnonzero(np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)])
    sizes = np.diff(np.append(groups, len(order)))
    crowded = np.zeros(len(order), bool)
    crowded[order] = np.repeat(sizes > crowd, sizes)
    marks = order[groups[sizes > crowd]]
    bucket = np.where(crowded, ids % buckets, (hashes % np.uint64(buckets)).astype(np.int64))
    bucket = np.append(bucket, (hashes[marks] % np.uint64(buckets)).astype(np.int64))
    starts = np.append(np.where(crowded, -2 - starts, starts), np.full(len(marks), -1))
    short = (np.append(hashes, hashes[marks]) >> np.uint64(32)).astype(np.uint32)
    return packed(bucket, {"ids": np.append(ids, ids[marks]), "starts": starts.astype(np.int32), "hashes": short})


def shared_runs(ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and starts of the runs in a bucket whose anchor several ids have; -2 - start where it is crowded."""
    passed = starts < -1
    known_ids, known_starts = ids[passed], starts[passed]
    ids, starts, hashes = ids[~passed], starts[~passed], hashes[~passed]
    order = np.argsort(hashes, kind="stable")
    ids, starts, hashes = ids[order], starts[order], hashes[order]
    if not len(ids):
        return known_ids, known_starts
    groups = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(groups, len(ids)))
    crowded = (np.minimum.reduceat(starts, groups) == -1) | (sizes > crowd)
    several = np.minimum.reduceat(ids, groups) != np.maximum.reduceat(ids, groups)
    starts = np.where(np.repeat(crowded, sizes) & (starts >= 0), -2 - starts, starts)
    found = np.repeat(crowded | several, sizes) & (starts != -1)
    return np.append(known_ids, ids[found]), np.append(known_starts, starts[found])


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row for each bucket, with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    numbers, firsts = np.unique(bucket[order], return_index=True)
    parts = {name: [planes(part) for part in np.split(column[order], firsts[1:])] for name, column in columns.items()}
    return pd.DataFrame({"bucket": numbers} | parts)


def maximal_repeats(texts: list[bytes], owners: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Strings of LENGTH bytes or more that texts of several owners share.

    Yields the length, and the text number and place of every occurrence.
    Repeats that could be longer to the left or right in all occurrences are
    left out, in favour of the longer ones.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH + 8), np.uint8)
    number = np.repeat(np.arange(len(texts)), np.maximum(0, lengths - LENGTH + 1))
    if not len(number):
        return
    within = np.arange(len(number)) - np.searchsorted(number, number)
    at = begins[number] + within
    words = eight_bytes(data)
    classes = string_hashes(words, at)
    left = np.where(within > 0, data[at - 1], -1 - number)  # a text's first suffix follows nothing else's byte

    def keep(values: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Suffixes in classes where ``values`` differ."""
        sorted_classes = classes[order]
        starts = np.flatnonzero(np.append(True, sorted_classes[1:] != sorted_classes[:-1])[: len(order)])
        if not len(starts):
            return order
        differ = np.minimum.reduceat(values[order], starts) != np.maximum.reduceat(values[order], starts)
        return order[np.repeat(differ, np.diff(np.append(starts, len(order))))]

    order = keep(left, keep(owners[number], np.argsort(classes, kind="stable")))
    if not len(order):
        return
    # What follows the first LENGTH bytes, up to the end of each text, decides the order inside a class.
    room = lengths[number[order]] - within[order] - LENGTH
    widest = max(1, int(room.max()))
    tails = np.zeros((len(order), widest), np.uint8)
    for i in range(widest):
        rows = room > i
        tails[rows, i] = data[at[order[rows]] + LENGTH + i]
    ranks = np.lexsort((tails.view(f"S{widest}").ravel(), classes[order]))
    order, room, tails = order[ranks], room[ranks], tails[ranks]
    unequal = tails[1:] != tails[:-1]
    common = np.where(unequal.any(axis=1), unequal.argmax(axis=1), widest)
    common = LENGTH + np.minimum(common, np.minimum(room[1:], room[:-1]))
    common[classes[order[1:]] != classes[order[:-1]]] = 0

    follows = left[order]
    changes = np.concatenate([[0], np.cumsum(follows[1:] != follows[:-1])])
    stack: list[tuple[int, int]] = []  # length and first suffix of the open intervals
    for i, shared in enumerate([*common.tolist(), 0]):
        start = i
        while stack and stack[-1][0] > shared:
            length, start = stack.pop()
            if changes[i] != changes[start]:
                found = order[start : i + 1]
                yield length, number[found], within[found]
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, start))


def later_repeats(ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and length of every maximal repeat that a text of a smaller id has too."""
    found = [(np.zeros(0, np.int64),) * 3]
    for length, number, place in maximal_repeats(texts, ids):
        later = ids[number] > ids[number].min()
        found.append((number[later], place[later], np.full(later.sum(), length)))
    return tuple(map(np.concatenate, zip(*found)))


def packed_texts(bucket: np.ndarray, ids: np.ndarray, starts: np.ndarray, texts: list[bytes], found: np.ndarray) -> pd.DataFrame:
    """One row for each bucket with its texts; ``found`` has the length of repeats that need no text any more, else 0."""
    order = np.argsort(bucket, kind="stable")
    sizes = np.array([len(text) for text in texts], np.int32)
    columns = {"ids": ids, "starts": starts.astype(np.int32), "sizes": sizes, "found": found.astype(np.int32)}
    firsts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)[: len(order)]).tolist()
    order = order.tolist()
    joined = [b"".join([texts[i] for i in order[a:b]]) for a, b in zip(firsts, [*firsts[1:], len(order)])]
    return packed(bucket, columns).assign(texts=joined)


def scanned_crowd(ids: np.ndarray, starts: np.ndarray, texts: list[bytes], buckets: int) -> pd.DataFrame:
    """Repeats among runs with crowded anchors, and every other string in them by itself, dealt by its hash."""
    counts = np.array([len(text) - LENGTH + 1 for text in texts], np.int64)
    offsets = np.cumsum(counts) - counts
    number, place, length = later_repeats(ids, texts)
    change = np.zeros(counts.sum() + 1, np.int64)
    np.add.at(change, offsets[number] + place, 1)
    np.add.at(change, offsets[number] + place + length - LENGTH + 1, -1)
    left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    owner = np.searchsorted(offsets, left, "right") - 1
    within = left - offsets[owner]
    strings = [texts[o][w : w + LENGTH] for o, w in zip(owner.tolist(), within.tolist())]
    words = eight_bytes(np.frombuffer(b"".join(strings) + bytes(8), np.uint8))
    hashes = string_hashes(words, np.arange(len(strings)) * LENGTH)
    return packed_texts(
        np.append((hashes % np.uint64(buckets)).astype(np.int64), ids[number] % buckets),
        np.append(ids[owner], ids[number]),
        np.append(starts[owner] + within, starts[number] + place),
        strings + [b""] * len(number),
        np.append(np.zeros(len(strings), np.int64), length),
    )


def repeated_spans(texts: DataFrame, buckets: int, crowd: int) -> DataFrame:
    """Spans (id, start, end) of repeats of earlier documents, for rows (id, text binary).

    An anchor is crowded if one task has more than ``crowd`` runs of strings with
    it among RUNS runs, or all tasks together have more than CROWD.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *chunk) for i, text in zip(batch["id"], batch["text"]) for chunk in chunks(text)]
            yield pd.DataFrame(rows, columns=["id", "start", "end", "hash", "hash2"])

    cuts = texts.mapInPandas(cut, "id long, start int, end int, hash long, hash2 long")
    first = cuts.groupBy("hash", "hash2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copied = settled(cuts.join(first, ["hash", "hash2"]).where("id > first").select("id", "start", "end"))

    known = copied.groupBy("id").agg(flat_spans().alias("known"))
    rest = texts.join(known, "id", "left")
    most = CROWD

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for batch in batches:
            for block in blocks(batch):
                owner, start, _, hashes = anchored(block["text"].tolist(), [pairs(k) for k in block["known"]])
                parts.append((block["id"].to_numpy()[owner], start, hashes))
                size += len(owner)
                if size > RUNS:
                    yield dealt(*map(np.concatenate, zip(*parts)), buckets, crowd)
                    parts, size = [], 0
        if size:
            yield dealt(*map(np.concatenate, zip(*parts)), buckets, crowd)

    def shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        ids, starts, hashes = unpacked(rows["ids"], np.int64), unpacked(rows["starts"], np.int32), unpacked(rows["hashes"], np.uint32)
        return pd.DataFrame(dict(zip(["id", "start"], shared_runs(ids, starts, hashes, most))))

    packed_kind = "bucket int, ids binary, starts binary, hashes binary"
    shared = rest.mapInPandas(find_anchors, packed_kind).groupBy("bucket").applyInPandas(shared_anchors, "id long, start int")
    wanted = shared.groupBy("id").agg(F.collect_list("start").alias("wanted"))  # at most the strings of one text

    def runs(block: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """Bucket, id, start, text and whether the anchor is crowded, for each wanted run of strings."""
        texts = block["text"].tolist()
        owner, start, end, hashes = anchored(texts, [pairs(k) for k in block["known"]])
        places = [set(w.tolist()) for w in block["wanted"]]
        crowded = np.array([-2 - s in places[o] for o, s in zip(owner.tolist(), start.tolist())], bool)
        rows = [i for i, (o, s) in enumerate(zip(owner.tolist(), start.tolist())) if crowded[i] or s in places[o]]
        cut = np.empty(len(rows), object)
        cut[:] = [texts[owner[i]][start[i] : end[i] + LENGTH] for i in rows]
        return (hashes[rows] % np.uint64(buckets)).astype(np.int64), block["id"].to_numpy()[owner[rows]], start[rows], cut, crowded[rows]

    def deal_runs(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
        bucket, ids, starts, texts, crowded = map(np.concatenate, zip(*parts))
        if crowded.any():
            yield scanned_crowd(ids[crowded], starts[crowded], texts[crowded].tolist(), buckets)
        alone = ~crowded
        if alone.any():
            yield packed_texts(bucket[alone], ids[alone], starts[alone], texts[alone].tolist(), np.zeros(alone.sum()))

    def cut_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for batch in batches:
            for block in blocks(batch):
                parts.append(runs(block))
                size += len(parts[-1][0])
                if size > TEXT_RUNS:
                    yield from deal_runs(parts)
                    parts, size = [], 0
        if size:
            yield from deal_runs(parts)

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        ids, starts = unpacked(rows["ids"], np.int64), unpacked(rows["starts"], np.int32).astype(np.int64)
        sizes, found = unpacked(rows["sizes"], np.int32).astype(np.int64), unpacked(rows["found"], np.int32).astype(np.int64)
        data = b"".join(rows["texts"])
        ends = np.cumsum(sizes)
        number, place, length = later_repeats(ids, [data[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())])
        before = found > 0
        start = np.append(starts[before], starts[number] + place)
        spans = pd.DataFrame({"id": np.append(ids[before], ids[number]), "start": start, "end": start + np.append(found[before], length)})
        return spans.drop_duplicates()

    text_kind = "bucket int, ids binary, starts binary, sizes binary, found binary, texts binary"
    strings = rest.join(wanted, "id").mapInPandas(cut_strings, text_kind)
    small = strings.groupBy("bucket").applyInPandas(repeats, "id long, start int, end int")
    # The last string that starts in a chunk reaches beyond it.
    return copied.select("id", "start", (F.col("end") + LENGTH - 1).alias("end")).unionByName(small)


def flat_spans() -> Column:
    return F.flatten(F.collect_list(F.array("start", "end")))


def without(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The text without its spans, and how many runs that took out."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, np.minimum(spans[:, 0], len(text)), 1)
    np.add.at(change, np.minimum(spans[:, 1], len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_removed, n_spans, kept) per input row; ``kept`` is binary.

    What is removed may cut a character in two, hence the bytes. Ids must be
    integers; rows with a null id are kept whole and take nothing from others,
    and rows that share an id must share their text. Null texts are empty.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    texts = rows.where("id IS NOT NULL").repartition("id")  # one shuffle of the texts serves all steps
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET)
    # A run of strings begins every 14 bytes or so: an anchor just below this in all tasks is about as common as CROWD.
    crowd = max(2, CROWD * 14 * RUNS // max(size, 14 * RUNS))
    spans = repeated_spans(texts, buckets, crowd).groupBy("id").agg(flat_spans().alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [without(text, pairs(s)) if s is not None else (text, 0) for text, s in zip(batch["text"], batch["spans"])]
            sizes = batch["text"].map(len)
            yield pd.DataFrame({
                "id": batch["id"],
                "n_bytes": sizes,
                "n_removed": sizes - [len(k) for k, _ in kept],
                "n_spans": [n for _, n in kept],
                "kept": [k for k, _ in kept],
            })

    kinds = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    unnamed = rows.where("id IS NULL").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"),
    )
    return texts.join(spans, "id", "left").mapInPandas(remove, kinds).unionByName(unnamed).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of the rest."""
    removed = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
