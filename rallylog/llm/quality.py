"""Choosing documents by importance resampling.

Two generative models say how likely a document holds each hashed n-gram: one of
target text, that is labelled documents of good quality that aren't toxic, and one
of raw text, that is all labelled documents.  A document's importance is the ratio of its probabilities in
the two.  Documents are then drawn without replacement in proportion to it: Gumbel
noise is added to each log importance, and the largest ones stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm.corpus import small_batches, table, written

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 22
# An n-gram counts anew when a document holds it a second and a third time.
TIMES = 3
NOWHERE = TIMES * BUCKETS
# Buckets whose counts travel in one row.
BLOCK = 1 << 14
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD, PAIR, START, REPEATED = (np.uint64(crc32(kind)) for kind in (b"word", b"pair", b"start", b"a word six times in a row"))
# Lengths of the character n-grams that words begin with.
LENGTHS = (4, 6, 8)
# How likely an n-gram is to tell good from bad before any document is seen, and what it
# never shows in counts as half a document.
TELLING, UNSEEN = 0.01, 0.5
# About so many labelled documents are learnt from at most.
MOST_LABELS = 200_000
# Documents of a lower log importance aren't counted into the number drawn.
CUTOFF = -4.0
# Log importance that outweighs one unit of noise.
TEMPERATURE = 0.1
BINS = 4096


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    joined = (a ^ b) * MIX
    return joined ^ joined >> np.uint64(31)


def ngrams(text: str | None) -> np.ndarray:
    """Places of the hashed n-grams of a text in lower case, one column for all that begin at one word.

    These are the word or sign, the pair with the next one, and its first characters,
    which rare words of one family share; runs of one word said six times or more have
    columns of their own.  An n-gram has another place for each of its first ``TIMES``
    times, and ``NOWHERE`` stands for later ones and for those that a word lacks."""
    tokens = TOKEN.findall((text or "").lower())
    words = np.fromiter((crc32(token.encode()) for token in tokens), np.uint64, len(tokens))
    changes = np.flatnonzero(np.diff(words.astype(np.int64), prepend=-1, append=-1))
    runs = np.count_nonzero(np.diff(changes) > 5)
    hashes = np.zeros((2 + len(LENGTHS), len(words) + runs), np.uint64)
    hashes[0] = np.append(mixed(words, WORD), np.full(runs, REPEATED))
    hashes[1, :max(len(words) - 1, 0)] = mixed(mixed(words[:-1], PAIR), words[1:])
    characters = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
    left = np.fromiter(map(len, tokens), np.int64, len(tokens))
    first, column, starts = np.cumsum(left) - left, np.arange(len(tokens)), np.full(len(tokens), START)
    for length in range(1, max(LENGTHS) + 1):
        long = left[column] >= length
        column = column[long]
        starts = mixed(starts[long], characters[first[column] + length - 1].astype(np.uint64))
        if length in LENGTHS:
            hashes[2 + LENGTHS.index(length), column] = starts
    flat = hashes.ravel()
    used = np.flatnonzero(flat)
    grams = (flat[used] % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    time = np.arange(len(grams)) - np.searchsorted(grams, grams)
    places = np.full(len(flat), NOWHERE)
    places[used[order]] = np.where(time < TIMES, grams + time * BUCKETS, NOWHERE)
    return places.reshape(hashes.shape)


def weigh(places: np.ndarray, ratios: np.ndarray) -> float:
    """The log importance of a text.  N-grams that begin at one word overlap, so the one that says most counts."""
    values = ratios[places]
    return float(np.where(values.max(axis=0) > -values.min(axis=0), values.max(axis=0), values.min(axis=0)).sum(dtype=float))


def log_ratios(raw: np.ndarray, target: np.ndarray, share: float) -> np.ndarray:
    """The smoothed log ratio of the target to the raw model for n-grams that so many documents hold.

    ``share`` is that of the target among all documents.  The ratio is an average of
    the one counted and of 1, weighted by how likely it is that the n-gram tells
    anything, so that chance finds in a few documents hardly count and no number of
    documents is needed for others."""
    raw, target = np.asarray(raw, float), np.asarray(target, float)
    if not 0 < share < 1:
        return np.zeros(len(raw))
    surprise = sum(n * np.log(np.maximum(n, 1) / np.maximum(raw * part, 1e-9))
                   for n, part in ((target, share), (raw - target, 1 - share)))
    odds = np.exp(np.minimum(surprise, 700)) / (raw + 1) * TELLING / (1 - TELLING)
    ratio = (target + UNSEEN * share) / (raw + UNSEEN) / share
    return np.log((1 + odds * ratio) / (1 + odds))


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> np.ndarray:
    """The log ratio of the target to the raw model for each place that ``ngrams`` gives.

    Learns from all labelled documents, or from about ``most_labels`` of them, chosen
    by ``doc_id``.  Rows without ``quality`` aren't labelled; a null ``toxic`` is no."""
    labels = labels.where("quality is not null")
    share = min(1.0, most_labels / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros((TIMES * BUCKETS // BLOCK, BLOCK, 2), np.int32), np.zeros(2, np.int32)
        flat = counts.reshape(-1, 2)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"].to_pylist()):
                grams = ngrams(text.as_py())
                grams = grams[grams != NOWHERE]
                flat[grams, 0] += 1
                flat[grams, 1] += good
                documents += (1, good)
        for block, part in [(-1, documents), *enumerate(counts)]:
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [part.tobytes()]})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int32) for part in parts["counts"])
        return pa.table({"block": parts["block"][:1], "counts": [total.astype(np.int32).tobytes()]})

    # The chosen labels are few by construction, so they can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")
    form = "block int, counts binary"
    counts = written(rows.mapInArrow(run, form).groupBy("block").applyInArrow(add, form), "ngrams")
    ratios = np.zeros((TIMES * BUCKETS // BLOCK, BLOCK), np.float16)
    documents = counts.where("block = -1").first()
    if documents:
        everything, good = np.frombuffer(documents.counts, np.int32)
        share = float(good / everything)

        @F.arrow_udf("binary")
        def compare(blocks: pa.Array) -> pa.Array:
            pairs = (np.frombuffer(block.as_py(), np.int32).reshape(-1, 2).T for block in blocks)
            return pa.array([log_ratios(*pair, share).astype(np.float16).tobytes() for pair in pairs], pa.binary())

        for block, values in counts.where("block >= 0").select("block", compare("counts")).toLocalIterator():
            ratios[block] = np.frombuffer(values, np.float16)
    return np.append(ratios, np.float16(0))


def log_importance(docs: DataFrame, ratios: np.ndarray) -> Column:
    """The log importance of a whole ``text``; 0 if it is null or empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([weigh(ngrams(text.as_py()), shared.value) for text in texts], pa.float64())

    return run("text")


def gumbel_key(log_weight: Column, temperature: float = TEMPERATURE) -> Column:
    """Log importance with noise that follows from ``doc_id``, so that a rerun draws the same."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return log_weight / temperature - F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, found by counting in ever narrower bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while low != high:
        width = (high - low) / BINS
        place = F.floor((F.col("key") - low) / width)
        bins = keys.where(F.col("key").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for found in sorted(bins, reverse=True):
            low, high = found.low, found.high
            if above + found.n >= k:
                break
            above += found.n
    return low


def draw(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column, float]:
    """All keys (``doc_id``, ``log_weight``, ``key``), how to compute a key, and the least one drawn.

    As many documents are drawn as have a log importance of ``CUTOFF`` or more."""
    weight = log_importance(docs, fit(docs, labels))
    keys = written(docs.select("doc_id", weight.alias("log_weight"))
                   .withColumn("key", gumbel_key(F.col("log_weight"))), "keys")
    wanted = keys.where(F.col("log_weight") >= CUTOFF).count()
    return keys, gumbel_key(weight), kth_largest(keys, wanted) if wanted else float("inf")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents drawn, with all their columns."""
    _, key, least = draw(docs, labels)
    return docs.where(key >= least)


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``key`` of the documents that stay."""
    small_batches(spark)
    keys, _, least = draw(table(spark, tables_dir, "documents").select("doc_id", "text"),
                          table(spark, tables_dir, "labels"))
    return keys.where(F.col("key") >= least)
