"""Mining collocations: phrases whose words occur together more than apart.

Every word begins one window of up to four words, padded where its piece of text ends.
Only these longest windows are counted; ROLLUP then sums them over ever shorter
prefixes, which gives the number of occurrences of every shorter phrase as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rallylog.llm.corpus import small_batches, table, written

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
LEAST_COUNT = 30
# A phrase goes if a longer one makes up this share of its occurrences.
INSIDE_PERCENT = 80
MOST_PHRASES = 2000
SCALE = 2_000_000
# ASCII letters in lower case; white space inside pieces becomes a space, the signs between them a line feed.
NORMAL = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c
               for c in range(256))
# Runs of words are counted by hashes of so many bits, and frequent ones noted in a map of fixed size.
HASH_BITS, MAP_BITS, CHUNK_BITS = 32, 27, 20


def split_words(texts: list[str | None]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words in order, as places in the returned list of distinct words, and whether
    the next word follows in the same piece."""
    data = np.frombuffer("\n".join(text or "" for text in texts).encode().translate(NORMAL), np.uint8)
    inside = np.concatenate([[False], (data != 10) & (data != 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]]))
    coded = words.dictionary_encode()
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    follows = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
    return coded.indices.to_numpy(), coded.dictionary, follows


def _runs(texts: list[str | None], maps: list[Broadcast]) -> tuple[np.ndarray, pa.Array, list[tuple]]:
    """The words of texts as places among the distinct ones, and for runs of one to four
    words from each word on: a hash, and whether that run may be frequent.

    A run ends with its piece.  It isn't frequent if a shorter run in it isn't, as far
    as the maps tell, which are given by the length of the run."""
    codes, words, follows = split_words(texts)
    names = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes]
    hashes, possible, runs = names, np.ones(len(codes), bool), []
    for length in range(1, LONGEST + 1):
        if length > 1:
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + names[length - 1:]
            hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            possible = possible[:-1] & possible[1:] & follows[:len(hashes)]
        short = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        if length <= len(maps):
            bit = short & (1 << MAP_BITS) - 1
            possible = possible & (maps[length - 1].value[bit >> 3] >> (bit & 7) & 1).astype(bool)
        runs.append((short, possible))
    return codes, words, runs


def _frequent(docs: DataFrame, least: int, lengths: list[int], maps: list[Broadcast]) -> Broadcast:
    """A map with a bit set for every run of words, of the given lengths, that occurs ``least`` times.

    Single words only count where they stand in a pair that may be frequent.
    Runs that share a hash or a bit can only set more bits, which costs time later on
    but changes no count.  The map takes 16 MB, however large the corpus is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _runs(batch["text"].to_pylist(), maps)[2]
            (words, _), (_, pairs) = runs[:2]
            runs[0] = words, (np.append(pairs, False) | np.append(False, pairs))[:len(words)]
            chosen = [hashes[possible] for hashes, possible in (runs[length - 1] for length in lengths)]
            found, counts = np.unique(np.concatenate(chosen), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["hash", "count"])

    def pack(part: pa.Table) -> pa.Table:
        bits = np.zeros(1 << CHUNK_BITS, bool)
        bits[part["bit"].to_numpy() & (1 << CHUNK_BITS) - 1] = True
        return pa.table({"chunk": part["chunk"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    counted = docs.select("text").mapInArrow(run, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("n"))
    bit = F.col("hash").bitwiseAND((1 << MAP_BITS) - 1)
    chunks = counted.where(F.col("n") >= least).select(bit.alias("bit"), F.shiftright(bit, CHUNK_BITS).alias("chunk")) \
        .distinct().groupBy("chunk").applyInArrow(pack, "chunk long, bits binary")
    found = np.zeros((1 << MAP_BITS - CHUNK_BITS, 1 << CHUNK_BITS - 3), np.uint8)
    for chunk, bits in chunks.collect():
        found[chunk] = np.frombuffer(bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(found.ravel())


def windows(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``w1`` to ``w4`` and ``count``: the longest window from each word on.

    A window ends with its piece, or before a word with which it is too rare for any
    phrase that counts; the rest is padded with nulls."""
    pairs = _frequent(docs, least, [1, 2], [])
    triples = _frequent(docs, least, [1, 3], [pairs, pairs])
    maps = [triples, pairs, triples]
    maps.append(_frequent(docs, least, [LONGEST], list(maps)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang"):
                yield _counted_windows(lang, *_runs(rows["text"].tolist(), maps))

    rows = docs.mapInArrow(run, ", ".join(f"{name} string" for name in ["lang", *WORDS]) + ", count long")
    return rows.groupBy("lang", *WORDS).agg(F.sum("count").alias("count"))


def _counted_windows(lang: str, codes: np.ndarray, words: pa.Array, runs: list[tuple]) -> pa.RecordBatch:
    """Each distinct window with its count.  The columns lead by none to three words."""
    columns = {name: np.full(len(codes), len(words)) for name in WORDS}
    for ahead, (name, (_, possible)) in enumerate(zip(WORDS, runs)):
        columns[name][:len(possible)][possible] = codes[ahead:][possible]
    found = pd.DataFrame(columns).groupby(WORDS, sort=False).size()
    padded = pa.concat_arrays([words.cast(pa.string()), pa.array([None], pa.string())])
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(found), pa.string()),
         *(padded.take(pa.array(found.index.get_level_values(name).to_numpy())) for name in WORDS),
         pa.array(found.to_numpy(), pa.int64())], ["lang", *WORDS, "count"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words`` and ``count`` of all phrases of one to four words that occur ``least``
    times, and with no words the number of all words of a language."""
    rolled = windows(docs, least).rollup("lang", *WORDS).agg(
        F.sum("count").alias("count"), (LONGEST - F.bit_count(F.grouping_id())).alias("size"))
    words = F.slice(F.array(*WORDS), F.lit(1), F.col("size"))
    # A prefix that ends with padding is a shorter phrase, which has a sum of its own.
    whole = (F.col("size") == 0) | ((F.col("count") >= least) & F.get(F.array(*WORDS), F.col("size") - 1).isNotNull())
    return rolled.where((F.col("size") >= 0) & whole).select("lang", words.alias("words"), "count")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Score every phrase of two words or more by its lowest-scoring cut in two parts."""
    size = F.size("words")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), _joined(F.slice("words", F.lit(1), k)).alias("first"),
        _joined(F.slice("words", k + 1, size - k)).alias("rest")))
    parts = phrases.where((size > 0) & (size < LONGEST)).select("lang", _joined(F.col("words")).alias("part"), "count")
    side = lambda name, count: parts.select("lang", F.col("part").alias(name), F.col("count").alias(count))
    # Decimals, as the product may pass 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * cast({SCALE} as decimal(7, 0)) div (cast(l as decimal(20, 0)) + r)")
    return phrases.where(size > 1).select("lang", "words", F.col("count").alias("a"), F.explode(cuts).alias("cut")) \
        .select("lang", "words", "a", "cut.*").join(side("first", "l"), ["lang", "first"]) \
        .join(side("rest", "r"), ["lang", "rest"]).groupBy("lang", "words", "a") \
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", _joined(F.col("words")).alias("phrase"), "a", "cut.*")


def _largest_around(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``around``: the count of the most frequent longer phrase that holds it."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: _joined(F.slice("words", start, n)))))
    return phrases.where(size > 2).select("lang", "count", F.explode(inner).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("count").alias("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of each language, with the counts behind their scores.

    Reads ``text`` and ``lang``.  A phrase of ``a`` occurrences, cut into parts of ``l`` and
    ``r``, scores ``2000000 * a / (l + r)``, rounded down; its weakest cut counts.  Phrases
    that mostly occur inside a longer one are left out.  A null text is empty; documents
    without a language count as ``und``.  Repeated rows count again, and ties go to
    the more frequent phrase, then to the first in byte order.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases = written(phrase_counts(docs, least), "phrases")
    total = phrases.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    own = _weakest_cuts(phrases).join(_largest_around(phrases), ["lang", "phrase"], "left") \
        .where(F.col("around").isNull() | (100 * F.col("around") < INSIDE_PERCENT * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(total, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    small_batches(spark)
    return collocations(table(spark, tables_dir, "documents").select("lang", "text"))
