"""Joining documents that share three quarters of their five-word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Overlaps are counted as a sparse matrix product: documents by n-grams
times its transpose, in blocks of documents that can link at all.

1. Documents with equal sets become one class; copies take no further part.
2. Only n-grams that several classes share can overlap.  A class goes on only if
   these make up enough of its set.
3. Sets of similarity t share one of the first (1 - t) of their n-grams, in any
   order that is the same for all.  With rare n-grams first, few unrelated
   documents meet there.  Those that meet, directly or through others, form a
   block.  A large block is cut into chunks, and each pair of chunks is a task.
4. In a task, the product's rows are computed one by one, and pairs are discarded by
   their sizes first.  Every link is counted; only as many are returned as connect
   the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from rallylog.llm.components import connected_components
from rallylog.llm.corpus import small_batches, table, written

WORDS = 5
PERCENT = 75
# Bits of an n-gram's hash that are compared between documents.
BITS = 48
# N-grams in a chunk of documents.
CHUNK = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of a text's distinct n-grams, sorted.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of
    fewer words is one n-gram, and one without words has none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(hashes))
    joined = np.full(len(hashes) - length + 1 if length else 0, length, np.uint64)
    for place in range(length):
        joined = (joined ^ hashes[place:place + len(joined)]) * MIX
        joined ^= joined >> np.uint64(31)
    return np.unique(joined)


def class_name(grams: np.ndarray) -> int:
    """A number for a set of n-grams."""
    return int(np.uint64(xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def classify(docs: DataFrame) -> DataFrame:
    """Add ``n_shingles``, the size of a document's set, and ``class``, equal for equal sets."""
    @F.arrow_udf("struct<n_shingles:long,class:long>")
    def run(texts: pa.Array) -> pa.Array:
        found = [(len(grams), class_name(grams)) for grams in (ngrams(t.as_py()) for t in texts)]
        return pa.StructArray.from_arrays(
            [pa.array([x[i] for x in found], pa.int64()) for i in range(2)], ["n_shingles", "class"])

    return docs.select("doc_id", run("text").alias("set")).select("doc_id", "set.*")


def shared_ngrams(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``class``, ``n_shingles`` and ``grams``: the n-grams that other classes have too, rare ones first.

    Leaves out classes that share too few to be similar to any other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for text in batch["text"]:
                grams = ngrams(text.as_py())
                name = class_name(grams)
                if len(grams) and name not in seen:
                    seen.add(name)
                    columns = (grams >> np.uint64(64 - BITS)).view(np.int64), *(
                        np.full(len(grams), x) for x in (name, len(grams)))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "class", "n_shingles"])

    rows = docs.select("text").mapInArrow(run, "gram long, class long, n_shingles long")
    same = Window.partitionBy("gram")
    shared = rows.select("*", F.count("*").over(same).alias("rows"), F.min("class").over(same).alias("first"),
                         F.max("class").over(same).alias("last")).where("first != last")
    # One number sorts by rows, then by n-gram.
    ranked = F.least("rows", F.lit((1 << 63 - BITS) - 1)) * (1 << BITS) + F.col("gram")
    return shared.groupBy("class", "n_shingles").agg(F.sort_array(F.collect_set(ranked)).alias("ranked")).select(
        "class", "n_shingles", F.transform("ranked", lambda x: x.bitwiseAND((1 << BITS) - 1)).alias("grams")) \
        .where(100 * F.size("grams") >= percent * F.col("n_shingles"))


def candidate_blocks(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``class`` and ``component``, the block of each class that may be similar to another.

    Every two classes of sufficient similarity are in one block."""
    # All n-grams that no other class has come before the shared ones.
    first = F.size("grams") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1
    rows = sets.select(F.col("class").alias("a"), F.explode(F.slice("grams", F.lit(1), first)).alias("gram"))
    # Neighbours in each n-gram's list of classes: as many edges as rows, not pairs.
    before = F.lag("a").over(Window.partitionBy("gram").orderBy("a"))
    edges = rows.select("a", before.alias("b")).where("b != a").distinct()
    return connected_components(edges).withColumnRenamed("node", "class")


class Incidence:
    """Documents by n-grams, to count how many n-grams one document shares with later ones.

    ``sizes`` are those of the whole sets, of which n-grams without a partner may be missing.
    Documents before ``first`` are compared only with those from there on; without it, each is
    compared with all that follow."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, first: int | None = None):
        lengths = np.array([len(s) for s in sets])
        self.sizes, self.first = sizes, first
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        _, self.columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(sets)), lengths)
        self.rows = rows[np.argsort(self.columns, kind="stable")]
        self.column_ends = np.cumsum(counts)
        # By n-gram: how many of its documents are still to be compared.
        self.left = counts if first is None else np.bincount(
            self.columns[self.starts[first]:], minlength=len(counts))

    def similar(self, row: int, percent: int = PERCENT) -> np.ndarray:
        """The later documents whose similarity with this one reaches the threshold.

        Rows have to be asked for in order."""
        columns = self.columns[self.starts[row]:self.starts[row + 1]]
        if self.first is None:
            self.left[columns] -= 1
        left = self.left[columns]
        places = np.arange(left.sum()) + np.repeat(self.column_ends[columns] - np.cumsum(left), left)
        others = self.rows[places]
        size, sizes = self.sizes[row], self.sizes[others]
        others = others[(100 * sizes >= percent * size) & (percent * sizes <= 100 * size)]
        if 16 * len(others) < len(self.sizes):
            found, shared = np.unique(others, return_counts=True)
        else:
            shared = np.bincount(others)
            found = np.flatnonzero(shared)
            shared = shared[found]
        return found[100 * shared >= percent * (size + self.sizes[found] - shared)]


def count_links(sets: list[np.ndarray], sizes: np.ndarray, copies: np.ndarray, first: int | None = None,
                percent: int = PERCENT) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many documents each set links to, and pairs that connect the sets just as all links do.

    ``copies`` says how many documents have each set.  With ``first``, only links between
    the sets before that place and those from there on count."""
    incidence = Incidence(sets, sizes, first)
    parent, counts, pairs = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
    for row in range(len(sets) if first is None else first):
        found = incidence.similar(row, percent)
        if not len(found):
            continue
        counts[row] += copies[found].sum()
        counts[found] += copies[row]
        ends = np.append(found, row)
        roots = parent[ends]
        while (parent[roots] != roots).any():
            roots = parent[roots]
        parent[ends] = roots
        groups, places = np.unique(roots[:-1], return_index=True)
        apart = groups != roots[-1]
        pairs += [(row, int(other)) for other in found[places[apart]]]
        parent[groups] = roots[-1]
    return counts, pairs


def _tasks(members: DataFrame, sets: DataFrame, chunk: int) -> DataFrame:
    """One row of ``members``, with its n-grams, for each ``task`` in which its block is multiplied.

    Small blocks share tasks.  A block of several chunks has a task for each chunk and for
    each pair of chunks; ``second`` marks the rows of a pair's second chunk."""
    length = F.sum("n_shared")
    blocks = members.groupBy("component").agg((F.floor(length / chunk) + 1).cast("int").alias("chunks"))
    bins = (members.agg(length).first()[0] or 0) // chunk + 1
    shared = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(bins)).alias("block"),
                              F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    own = F.pmod(F.xxhash64("class"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.col("component").alias("block"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    tasks = F.explode(F.when(F.col("chunks") == 1, shared).otherwise(pairs)).alias("task")
    second = (F.col("task.i") != F.col("task.j")) & (F.col("own") == F.col("task.j"))
    return members.join(blocks, "component").select("class", "copies", own.alias("own"), tasks) \
        .select("class", "copies", "task", second.alias("second")).join(sets, "class")


def _links(tasks: DataFrame) -> DataFrame:
    """``class``, ``n``, the documents that it links to in a task, and ``to``, some of their classes.

    The latter are enough to connect all classes that link."""
    def multiply(part: pa.Table) -> pa.Table:
        part = part.sort_by("second")
        second = part["second"].to_numpy()
        first = int(np.argmax(second)) if second.any() else None
        if first is None and part["task"][0]["i"].as_py() != part["task"][0]["j"].as_py():
            first = len(second)  # the pair's second chunk is empty
        counts, pairs = count_links([x.values.to_numpy() for x in part["grams"]], part["n_shingles"].to_numpy(),
                                    part["copies"].to_numpy(), first)
        names, to = part["class"].to_numpy(), [[] for _ in counts]
        for row, other in pairs:
            to[row].append(names[other])
        rows = np.flatnonzero(counts)
        return pa.table({"class": names[rows], "n": counts[rows],
                         "to": pa.array([to[row] for row in rows], pa.list_(pa.int64()))})

    return tasks.groupBy("task").applyInArrow(multiply, "class long, n long, to array<long>")


def similar_documents(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    Two documents link when 100 times the size of their n-gram sets' intersection
    is at least 75 times that of their union.  The component is the smallest
    ``doc_id`` that links lead to, the document's own included, and ``n_links`` counts the
    other rows that link with this one.  Texts that are null or have no words link with
    nothing; a repeated row is a document of its own.
    """
    rows = written(classify(docs), "classes")
    classes = rows.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    sets = written(shared_ngrams(docs), "shared")
    # Blocks are dealt to tasks before the n-grams join them, so these are shuffled no more often than needed.
    members = written(sets.select("class", F.size("grams").alias("n_shared")).join(candidate_blocks(sets), "class")
                      .join(classes.select("class", "copies"), "class"), "members")
    links = written(_links(_tasks(members, sets, chunk)), "links")
    linked = connected_components(links.select(F.col("class").alias("a"), F.explode("to").alias("b")))
    named = classes.join(linked.withColumnRenamed("node", "class"), "class", "left") \
        .join(links.groupBy("class").agg(F.sum("n").alias("n")), "class", "left") \
        .select("class", "least", F.coalesce("component", "class").alias("component"),
                (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(smallest, "component").select("class", "component_id", "n_links")
    return rows.join(found, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and how many others each document links with."""
    small_batches(spark)
    return similar_documents(table(spark, tables_dir, "documents").select("doc_id", "text"))
