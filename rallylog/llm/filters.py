"""Auditing how document filters interact, by truth-table survival words.

Five filters can be applied as 32 subsets.  Each document becomes a 32-bit word
whose bit S is set if the document survives the subset S.  Counting every bit over
all words, with carry-save adders, gives the survivors of each subset; what any order
of filters keeps and removes at each step follows from these 32 numbers alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rallylog.llm.corpus import small_batches, table, written

# A: few words; B: few distinct words; C: many capitals; D: code signs; E: repeats an earlier text.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CODE_SIGNS = b"#$%&*|"
# Bytes that continue a character in UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))
KINDS = ["every", "good", "toxic"]


def failures(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    length = len(text.translate(None, CONTINUING))
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
             100 * capitals > MOST_CAPITALS_PERCENT * length, len(text.translate(None, CODE_SIGNS)) < len(text))
    return sum(failed << place for place, failed in enumerate(fails))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into one of that weight and one
    of the next, for all bits at once, until at most two words of each weight are left."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:3 * third].reshape(3, third)
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third:]])
        for word in words:
            counts += weight * (word >> np.arange(SUBSETS, dtype=np.uint32) & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``fails`` (A to D) and ``same``, a 128-bit name of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array([failures(t) for t in texts], pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())],
                ["doc_id", "part", "fails", "same"])

    part = F.coalesce("lang", F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, "text").mapInArrow(
        run, "doc_id long, part string, fails int, same binary")


def survival_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``good``, ``toxic`` and ``word`` of every document.

    Bit S of the word is set if the document fails none of the filters in S.  A null
    text is empty, and a null ``lang`` is the part with an empty name.  Only a text that
    also has a smaller ``doc_id`` repeats an earlier one; rows that share their id, or have
    none, don't repeat each other.  Of repeated labels, any that says good or toxic counts.
    """
    judged = written(_judged(docs), "judged")
    # Joined by id, not by text: a text of many copies is never gathered in one task.
    first = judged.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max(F.col(column) == 1), F.lit(False)).alias(name)
          for column, name in (("quality", "good"), ("toxic", "toxic"))))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    fails = F.col("fails") + F.when(repeats, SUBSETS // 2).otherwise(0)
    # The word of each of the 32 combinations of failures.
    truth = F.lit([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)])
    return judged.join(first, ["doc_id", "same"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", *(F.coalesce(name, F.lit(False)).alias(name) for name in KINDS[1:]),
        F.get(truth, fails).cast("long").alias("word"))


def survivors(words: DataFrame) -> DataFrame:
    """``part`` and, for all documents, good and toxic ones, the survivors of each subset.

    Each batch of words is counted where it lies; only counts are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pandas()
            for part, rows in columns.groupby("part"):
                word = rows["word"].to_numpy().astype(np.uint32)
                chosen = [word, word[rows["good"]], word[rows["toxic"]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * SUBSETS, pa.string()), pa.array(range(SUBSETS), pa.int32()),
                     *(pa.array(positional_counts(x)) for x in chosen)], ["part", "subset", *KINDS])

    counts = words.select("part", "good", "toxic", "word").mapInArrow(
        run, "part string, subset int, every long, good long, toxic long")
    total = counts.groupBy("part", "subset").agg(*(F.sum(kind).alias(kind) for kind in KINDS))
    rows = F.sort_array(F.collect_list(F.struct("subset", *KINDS)))
    return total.groupBy("part").agg(rows.alias("rows")).select("part", *(F.col(f"rows.{kind}") for kind in KINDS))


def _subset(letters: Column) -> Column:
    """The bits of the filters named in a string."""
    return sum((F.when(letters.contains(name), 1 << place).otherwise(0) for place, name in enumerate(FILTERS)),
               F.lit(0))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each step of each order of filters keeps and removes, from the survivors of all subsets."""
    orders = F.lit(["".join(order) for order in itertools.permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)) \
        .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1))))) \
        .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1))) \
        .withColumn("own", _subset(F.col("letter"))) \
        .withColumn("after", _subset(F.substring("filter_order", F.lit(1), F.col("step"))))
    left = lambda subset, kind="every": F.get(F.col(kind), subset)
    before, everything = F.col("after") - F.col("own"), F.lit(SUBSETS - 1)
    removed = {kind: left(before, kind) - left(F.col("after"), kind) for kind in KINDS}
    return steps.select(
        "part", "filter_order", "step", left(F.col("after")).alias("kept"), removed["every"].alias("removed"),
        (left(F.lit(0)) - left(F.col("own")) - removed["every"]).alias("redundant"),
        (left(everything - F.col("own")) - left(everything)).alias("unique_fails"),
        removed["good"].alias("good_lost"), removed["toxic"].alias("toxic_lost"),
        F.sum(removed["every"]).over(Window.partitionBy("part", "letter")).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit all orders of the five filters over all documents, for each language."""
    small_batches(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return audit_orders(survivors(survival_words(docs, table(spark, tables_dir, "labels"))))
