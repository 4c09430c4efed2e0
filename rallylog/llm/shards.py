"""Sharding by minimax contiguous partition.

Documents of equal text must share a shard, so texts fall by hash into ordered
units that are never split.  The smallest shard capacity that works for these
units in their order is found by binary search: a capacity works if filling one
shard after the other needs no more shards than there are.  The units are then
cut by that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rallylog.llm.corpus import table, written

# Units of equal text hashes, and parts in which the rows of a shard are numbered.
UNITS = 1 << 16
PARTS = 1 << 10
ROW_OVERHEAD = 16


def _fill(ends: np.ndarray, start: int, capacity: int) -> int:
    """The unit after the last one that still fits a shard beginning at ``start``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def _works(ends: np.ndarray, start: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        start = _fill(ends, start, capacity)
    return start >= len(ends)


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all units."""
    ends = np.cumsum(sizes)
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _works(ends, 0, shards, middle) else (middle + 1, high)
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit: contiguous, none above the smallest capacity.

    Within that capacity a shard ends near the mean of what is left, so that the
    last shards don't stay empty.
    """
    capacity, ends = smallest_capacity(sizes, shards), np.cumsum(sizes)
    shard, start = np.zeros(len(sizes), np.int32), 0
    for number in range(shards):
        left = shards - number
        full = _fill(ends, start, capacity)
        before = ends[start - 1] if start else 0
        even = before + (ends[-1] - before) / left if len(ends) else 0
        end = min(full, int(np.searchsorted(ends, even)) + 1)
        if end - start > 1 and ends[end - 1] - even > even - ends[end - 2]:
            end -= 1
        if not _works(ends, end, left - 1, capacity):
            end = full
        shard[start:end] = number
        start = end
    return shard


def unit_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit, with every unit above an even share in a shard of its own.

    Such a unit alone sets the capacity; without it, the others stay even."""
    shard = np.zeros(len(sizes), np.int32)
    rest, left = np.arange(len(sizes)), shards
    while left > 1 and len(rest) and sizes[largest := rest[sizes[rest].argmax()]] * left > sizes[rest].sum():
        left -= 1
        shard[largest] = left
        rest = rest[rest != largest]
    shard[rest] = contiguous_shards(sizes[rest], left)
    return shard


def shard_documents(docs: DataFrame, shards: int, units: int = UNITS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    The size is that of the text in UTF-8 plus a row's overhead; a null text counts
    as empty.  Slots number a shard's rows without gaps.  The driver sees one size
    for each unit, a fixed number of them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit")), "shards")
    sizes = np.zeros(units, np.int64)
    for unit, size in rows.groupBy("unit").agg(F.sum("size")).collect():
        sizes[unit] = size
    placed = rows.withColumn("shard", _looked_up(F.col("unit"), unit_shards(sizes, shards)))
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"]).drop("unit")


def _looked_up(unit: Column, shard: np.ndarray) -> Column:
    """The shard of a unit, from the runs of units that share one."""
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    runs = F.lit([int(x) for x in starts])
    found = F.lit([int(x) for x in shard[starts]])
    return F.element_at(found, F.size(F.filter(runs, lambda start: start <= unit)))


def number_rows(df: DataFrame, group: str, order: list[str], parts: int = PARTS) -> DataFrame:
    """Add ``slot``: the place of each row in its group, from 0 without gaps.

    A group is numbered in parts, each in a task of its own, and each part starts
    after the rows of the parts before it."""
    df = df.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "part").count().select(
        group, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    # At most one row for each group and part, so the table of starts is small.
    return df.withColumn("place", place).join(F.broadcast(starts), [group, "part"]) \
        .withColumn("slot", F.col("start") + F.col("place")).drop("part", "start", "place")


def even_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents into shards of nearly equal bytes, equal texts together."""
    placed = shard_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
