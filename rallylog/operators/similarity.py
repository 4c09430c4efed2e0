"""Near-duplicate detection for sets of lines: one-permutation MinHash + LSH bands.

Each file's set is hashed once per element into ``bins`` buckets; the
minimum per bucket is its signature (one hash per element, so the cost is
linear in the data).  Files whose signatures agree on a whole band of
``rows_per_band`` buckets become candidate pairs; only candidates are
compared, by the share of buckets (non-empty in either) whose minima agree,
an unbiased estimate of their Jaccard similarity.  Pairs are only ever
formed among files that share a band, never across all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 256
ROWS_PER_BAND = 8


def signatures(elements: DataFrame, key: str = "path", value: str = "line", bins: int = BINS) -> DataFrame:
    """(key, sig): per key an array of ``bins`` bucket minima (null for empty buckets)."""
    h = F.xxhash64(F.col(value))
    mins = (elements.select(key, F.pmod(h, F.lit(bins)).cast("int").alias("bin"), h.alias("h"))
                    .groupBy(key, "bin").agg(F.min("h").alias("h")))
    # At most ``bins`` entries per key: a fixed-size signature.
    per_key = mins.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("bin", "h"))).alias("m"))
    return per_key.select(key, F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                                           lambda b: F.try_element_at(F.col("m"), b)).alias("sig"))


def candidate_pairs(sigs: DataFrame, key: str = "path", rows_per_band: int = ROWS_PER_BAND,
                    bins: int = BINS) -> DataFrame:
    """Distinct (a, b) with a < b whose signatures agree on at least one whole band."""
    n_bands = bins // rows_per_band
    # A band without any element says nothing about a set, so it makes no candidates.
    bands = F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)),
                        lambda b: F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band))
    banded = sigs.select(key, F.posexplode(bands).alias("band", "part")) \
        .where(F.exists("part", lambda h: h.isNotNull())).select(key, "band", F.xxhash64("part").alias("bh"))
    a = banded.select(F.col(key).alias("a"), "band", "bh")
    b = banded.select(F.col(key).alias("b"), "band", "bh")
    return a.join(b, ["band", "bh"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()


def estimate(pairs: DataFrame, sigs: DataFrame, key: str = "path") -> DataFrame:
    """Estimated Jaccard similarity of each candidate pair."""
    sa = sigs.select(F.col(key).alias("a"), F.col("sig").alias("sa"))
    sb = sigs.select(F.col(key).alias("b"), F.col("sig").alias("sb"))
    z = F.arrays_zip(F.col("sa"), F.col("sb"))
    both = F.filter(z, lambda e: e["sa"].isNotNull() | e["sb"].isNotNull())
    same = F.filter(both, lambda e: e["sa"].eqNullSafe(e["sb"]))
    return (pairs.join(sa, "a").join(sb, "b")
                 .select("a", "b", (F.size(same) / F.greatest(F.size(both), F.lit(1))).alias("similarity")))


def near_duplicates(elements: DataFrame, threshold: float = 0.7, key: str = "path",
                    value: str = "line") -> DataFrame:
    """(a, b, similarity) for candidate pairs whose estimated Jaccard reaches ``threshold``."""
    sigs = signatures(elements.select(key, value).distinct(), key, value)
    est = estimate(candidate_pairs(sigs, key), sigs, key)
    return est.filter(F.col("similarity") >= threshold)
