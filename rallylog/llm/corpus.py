"""The corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.session import fresh_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Bits of the map that tells which rows may be listed.
MAP_BITS = 1 << 26


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 4 MB at most, to bound a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a Parquet table in the shared folder.

    Used where several jobs read one intermediate result: each job starts from
    the files, so a lost executor never makes Spark compute the history again.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def set_apart(rows: DataFrame, listed: DataFrame, key: str, bits: int = MAP_BITS) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is surely not in ``listed``, and all others, without shuffling any.

    A map of fixed size has a bit set for every listed key.  Keys that share a bit with
    one of them are among the others too, so these still have to be joined."""
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    words = listed.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")) \
        .groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left") \
        .withColumn("_listed", F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1)
    return tuple(marked.where(found).select(rows.columns) for found in (~F.col("_listed"), F.col("_listed")))
