"""Writers for curated tables and their read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_by_match(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table partitioned by ``match_id``; only the matches present in
    ``df`` are replaced (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("match_id").format(fmt).save(path))


def read_by_match(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_by_match` with its declared schema
    (so match ids are never re-typed) in the schema's column order.

    Spark would start a task for each match's folder, up to 10,000, to list its files.
    A few tasks for each core, with many folders each, take a fraction of that time."""
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        table = spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)
    return table.select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
