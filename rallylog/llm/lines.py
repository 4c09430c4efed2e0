"""Removing lines that many documents share, by an index without the lines.

Lines are counted by hash.  Those that enough documents hold go into an index: a
minimal perfect hash, cut into shards, gives each of them a place of its own in arrays
of fingerprints, counts and keepers.  That takes some 25 bytes a line, so documents
look their lines up in the arrays instead of being joined with lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm.corpus import small_batches, table, written

LEAST_DOCUMENTS = 3
LEAST_LENGTH = 20
# Lines in one shard of the index, and in the part of it that every task holds.
SHARD_LINES = 1 << 18
NEAR_LINES = 1 << 22
# Lines of documents that are looked up at once in the part that tasks don't hold.
GROUP_LINES = 1 << 21
HASH = np.dtype([("key", "<i8"), ("mark", "<i8")])
INDEX = "shard long, sizes array<long>, bits binary, marks binary, counts binary, keepers binary"


def line_keys(text: bytes) -> list[bytes]:
    """The key of each line: ASCII letters in lower case, ASCII white space cut off both ends."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _hashes(keys: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and 128-bit hashes of the keys that have at least ``least`` characters."""
    places = [i for i, key in enumerate(keys)
              if len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)]
    return np.array(places, np.int64), np.frombuffer(b"".join(xxhash.xxh3_128_digest(keys[i]) for i in places), HASH)


def _scattered(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each hash, independent from level to level."""
    x = hashes["key"].view(np.uint64) + np.uint64(2 * level + 1) * hashes["mark"].view(np.uint64)
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ x >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


class LineIndex:
    """A minimal perfect hash over distinct hashes, and what is known of each.

    Every level is a row of bits twice as long as the hashes that are left.  A hash that
    falls on a bit alone sets it; the others go on to the next level.  The number of bits
    set before its own is a hash's slot."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, marks: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.sizes, self.bits, self.marks, self.counts, self.keepers = sizes, bits, marks, counts, keepers
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        left, levels = hashes, []
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            places = _scattered(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        bits = np.packbits(np.concatenate([*levels, np.zeros(0, bool)]), bitorder="little").view(np.uint64)
        index = cls(np.array([len(x) for x in levels], np.int64), bits, None, None, None)
        slots = index._slots(hashes)
        order = np.argsort(slots)
        index.marks, index.counts, index.keepers = hashes["mark"][order], counts[order], keepers[order]
        return index

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots, left, start = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            places = start + _scattered(hashes[left], level, int(size))
            word, bit = self.bits[places >> 6], (places & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            slots[left[found]] = (self.before[places >> 6] + below)[found]
            left, start = left[~found], start + int(size)
        return slots

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1 for those whose fingerprint isn't in their slot."""
        slots = self._slots(hashes)
        known = slots >= 0
        known[known] = self.marks[slots[known]] == hashes["mark"][known]
        return np.where(known, slots, -1)


class ShardedIndex:
    """Shards of an index, to look up the lines of documents."""

    def __init__(self, rows: list[dict]):
        self.shards = {row["shard"]: LineIndex(
            np.array(row["sizes"], np.int64), *(np.frombuffer(row[name], kind) for name, kind in (
                ("bits", np.uint64), ("marks", np.int64), ("counts", np.int64), ("keepers", np.int64)))) for row in rows}

    def shared_by(self, hashes: np.ndarray, docs: np.ndarray, shards: int) -> np.ndarray:
        """How many documents hold each line; 0 where its document keeps it."""
        counts = np.zeros(len(hashes), np.int64)
        shard = hashes["key"] % shards
        for number in np.unique(shard):
            if int(number) in self.shards:
                index, own = self.shards[int(number)], np.flatnonzero(shard == number)
                slots = index.find(hashes[own])
                own, slots = own[slots >= 0], slots[slots >= 0]
                counts[own] = np.where(index.keepers[slots] == docs[own], 0, index.counts[slots])
        return counts


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """``key``, ``mark`` and ``doc_id``: the hash of each distinct long line of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_hashes(line_keys((text.as_py() or "").encode()), least)[1]) for text in batch["text"]]
            hashes = np.concatenate(found)
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(hashes["key"]), pa.array(hashes["mark"]),
                                              batch["doc_id"].take(pa.array(rows))], ["key", "mark", "doc_id"])

    return docs.mapInArrow(run, "key long, mark long, doc_id long")


def _index(lines: DataFrame, shards: int) -> DataFrame:
    """One row of arrays for each shard of the lines' hashes."""
    def build(part: pa.Table) -> pa.Table:
        hashes = np.empty(len(part), HASH)
        hashes["key"], hashes["mark"] = part["key"].to_numpy(), part["mark"].to_numpy()
        index = LineIndex.build(hashes, part["count"].to_numpy(), part["keeper"].to_numpy())
        arrays = {name: [getattr(index, name).tobytes()] for name in ("bits", "marks", "counts", "keepers")}
        return pa.table({"shard": part["shard"][:1], "sizes": [index.sizes.tolist()], **arrays})

    return lines.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard").applyInArrow(build, INDEX)


def _far_lines(docs: DataFrame, lines: DataFrame, total: int, least: int) -> DataFrame:
    """``doc_id`` and ``far``, its lines that go according to an index too large for a task.

    Hashes of lines travel to the shard that knows them.  No line is in many documents
    here, since tasks hold the most frequent ones themselves."""
    shards = total // GROUP_LINES + 1

    def look_up(own: pa.Table, index: pa.Table) -> pa.Table:
        hashes = np.empty(len(own), HASH)
        hashes["key"], hashes["mark"] = own["key"].to_numpy(), own["mark"].to_numpy()
        counts = ShardedIndex(index.to_pylist()).shared_by(hashes, own["doc_id"].to_numpy(), shards)
        return own.select(["doc_id", "key", "mark"]).append_column("count", pa.array(counts)).filter(pa.array(counts > 0))

    wanted = _lines(docs, least).where("doc_id is not null").withColumn("shard", F.pmod("key", F.lit(shards)))
    found = wanted.groupBy("shard").cogroup(_index(lines, shards).groupBy("shard")).applyInArrow(
        look_up, "doc_id long, key long, mark long, count long")
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("key", "mark", "count")).alias("far"))


def drop_shared_lines(docs: DataFrame, documents: int = LEAST_DOCUMENTS, length: int = LEAST_LENGTH,
                      near_lines: int = NEAR_LINES) -> DataFrame:
    """``doc_id``, ``text``, ``n_lines``, ``n_dropped`` and ``most_documents`` of every document.

    Lines whose key has at least ``length`` characters and occurs in at least ``documents``
    documents go, except from the document with the largest ``doc_id`` that holds them.
    ``most_documents`` is how many documents hold the most common line that went.  A
    null text is one empty line.  Rows that share their ``doc_id`` count as documents of
    their own and keep the same lines; a document without an id keeps none that others hold.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = written(_lines(docs, length).groupBy("key", "mark").agg(
        F.count("*").alias("count"), F.coalesce(F.max("doc_id"), F.lit(-1 << 63)).alias("keeper"))
        .where(F.col("count") >= documents), "lines")
    # The most frequent lines, as many as a task can hold, by powers of two of their counts.
    sizes = {int(power): n for power, n in lines.groupBy(F.floor(F.log2("count"))).count().collect()}
    least = next(p for p in range(64) if sum(n for power, n in sizes.items() if power >= p) <= near_lines)
    near_count = sum(n for power, n in sizes.items() if power >= least)
    shards = near_count // SHARD_LINES + 1
    is_near = F.floor(F.log2("count")) >= least
    near = docs.sparkSession.sparkContext.broadcast([
        row.asDict() for row in _index(lines.where(is_near), shards).collect()])
    docs = docs.withColumn("far", F.lit(None).cast("array<struct<key:long,mark:long,count:long>>"))
    if near_count < sum(sizes.values()):
        far = _far_lines(docs.drop("far"), lines.where(~is_near), sum(sizes.values()), length)
        docs = docs.drop("far").join(far, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ShardedIndex(near.value)
        for batch in batches:
            yield _cut(batch, index, shards, length)

    return docs.mapInArrow(run, "doc_id long, text string, n_lines long, n_dropped long, most_documents long")


def _cut(batch: pa.RecordBatch, index: ShardedIndex, shards: int, length: int) -> pa.RecordBatch:
    """A batch of documents without the lines that go."""
    texts = [text.as_py() or "" for text in batch["text"]]
    found = [_hashes(line_keys(text.encode()), length) for text in texts]
    ids = batch["doc_id"].fill_null(-1 << 63).to_numpy()
    hashes = np.concatenate([x for _, x in found])
    counts = index.shared_by(hashes, np.repeat(ids, [len(x) for x, _ in found]), shards)
    rows, start = [], 0
    for text, far, (places, own) in zip(texts, batch["far"].to_pylist(), found):
        shared = counts[start:start + len(own)]
        start += len(own)
        if far:
            known = {(x["key"], x["mark"]): x["count"] for x in far}
            shared = np.maximum(shared, [known.get(x, 0) for x in own.tolist()])
        lines, gone = text.split("\n"), set(places[shared > 0].tolist())
        rest = "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text
        rows.append((rest, len(lines), len(gone), int(shared.max(initial=0))))
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], *(pa.array(x, kind) for x, kind in zip(columns, (pa.string(), *[pa.int64()] * 3)))],
        ["doc_id", "text", "n_lines", "n_dropped", "most_documents"])


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that several documents share from all documents."""
    small_batches(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_documents")
