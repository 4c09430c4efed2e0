"""Nearest vectors by inner product, with randomly rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its components, one
bit each, with two scalars.  From these and a query's rotated components, in four
bits each, the inner product is estimated by counting bits.  The estimate comes
with an error bound, and only vectors that could beat the best ones by that
bound are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rallylog.llm.corpus import table, written

# Rows that meet in one task: vectors, and queries.
VECTOR_ROWS, QUERY_ROWS = 1 << 14, 1 << 12
QUERIES_TOGETHER = 128
QUERY_BITS = 4
# Standard deviations that the error bound allows for.
CERTAINTY = 3.0
CODE = "struct<bits:binary,scale:double,error:double>"
FOUND = "query_id long, vec_id long, score double"


@lru_cache(8)
def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation everywhere."""
    matrix, triangle = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return matrix * np.sign(np.diag(triangle))


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the scale of estimates and their standard error, for each vector."""
    size = vectors.shape[1]
    turned = vectors @ rotation(size)
    length = np.linalg.norm(vectors, axis=1)
    fit = np.abs(turned).sum(axis=1) / (length * np.sqrt(size))
    error = length * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(size - 1, 1)) / fit
    return pack(turned > 0), length / (fit * np.sqrt(size)), error


def estimate(queries: np.ndarray, bits: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Estimated inner products of queries (rows) and coded vectors (columns)."""
    turned = queries @ rotation(queries.shape[1])
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-300) / (2 ** QUERY_BITS - 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    total = low * np.bitwise_count(bits).sum(axis=1, dtype=np.float32)
    for bit in range(QUERY_BITS):
        plane = pack(levels >> bit & 1)
        for word in range(bits.shape[1]):
            total += step * 2 ** bit * np.bitwise_count(plane[:, word, None] & bits[None, :, word])
    return (2 * total - turned.sum(axis=1, keepdims=True)) * scale


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 code: tuple[np.ndarray, np.ndarray, np.ndarray], count: int) -> list[tuple]:
    """The best vectors of one block for each query, as (query, vector, score)."""
    bits, scale, error = code
    found = []
    for start in range(0, len(queries), QUERIES_TOGETHER):
        some = queries[start:start + QUERIES_TOGETHER]
        guesses = estimate(some, bits, scale)
        bounds = guesses + CERTAINTY * error * np.linalg.norm(some, axis=1, keepdims=True)
        for query, own, guess, bound in zip(some, query_ids[start:], guesses, bounds):
            guess[ids == own] = bound[ids == own] = -np.inf
            first = np.argpartition(-guess, min(2 * count, len(ids) - 1))[:2 * count]
            first = first[ids[first] != own]
            least = np.sort(vectors[first] @ query)[-count:].min(initial=np.inf)
            hopeful = (bound >= least) & (ids != own)
            hopeful[first] = True
            near = np.flatnonzero(hopeful)
            scores = vectors[near] @ query
            best = np.lexsort((ids[near], -scores))[:count]
            found.append((np.full(len(best), own), ids[near][best], scores[best]))
    return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    lists = column.combine_chunks()
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


def code_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """The index: ``vec_id``, ``embedding`` and its ``code``, for all vectors that can be compared.

    Null and zero vectors and those with a null or non-finite component are left
    out.  Nothing is fitted, so vectors can be added at any time.
    """
    @F.arrow_udf(CODE)
    def code(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        parts = np.empty(len(lists), object)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            bits, scale, error = encode(matrix(pa.chunked_array([lists.take(pa.array(rows))])))
            for row, *values in zip(rows, bits, scale, error):
                parts[row] = dict(zip(("bits", "scale", "error"), (values[0].tobytes(), *map(float, values[1:]))))
        return pa.array(parts.tolist(), pa.struct(
            [("bits", pa.binary()), ("scale", pa.float64()), ("error", pa.float64())]))

    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(embedding, lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", F.col(embedding).cast("array<double>").alias("embedding"))
    return rows.withColumn("code", code("embedding"))


def nearest(index: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors of each query.

    ``queries`` says which rows of the index are queries; each is compared with all
    rows but its own.  Queries and vectors meet in blocks of fixed size, and a block
    passes on no more than ``count`` vectors for each query.  Ties go to the smaller
    ``vec_id``, and vectors only meet others of their length.
    """
    rows, asked = index.agg(F.count("*"), F.count_if(queries)).first()
    vector_blocks, query_blocks = rows // VECTOR_ROWS + 1, asked // QUERY_ROWS + 1
    spread = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ["size", "vector_block", "query_block"]
    size = F.size("embedding").alias("size")
    vectors = index.select(size, spread(vector_blocks).alias("vector_block"), every(query_blocks).alias("query_block"),
                           "vec_id", "embedding", "code.*")
    wanted = index.where(queries).select(size, every(vector_blocks).alias("vector_block"),
                                         spread(query_blocks).alias("query_block"), "vec_id", "embedding")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            bits = np.frombuffer(b"".join(left["bits"].to_pylist()), np.uint64).reshape(len(left), -1)
            parts = search_block(matrix(right["embedding"]), right["vec_id"].to_numpy(), matrix(left["embedding"]),
                                 left["vec_id"].to_numpy(), (bits, left["scale"].to_numpy(), left["error"].to_numpy()),
                                 count)
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.empty(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = vectors.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all embeddings."""
    index = written(code_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding")), "codes")
    return nearest(index, F.col("vec_id") % 20 == 0)
