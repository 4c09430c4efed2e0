"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that it
keeps, with the same columns; the last one returns token ids.  Every stage's result
is written as Parquet and read again as the input of the next, so a lost executor
costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.llm import byte_pairs, leakage, quality, secrets, similarity
from rallylog.llm.corpus import DOCUMENT_COLUMNS, set_apart, small_batches, table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents by their importance; those of low quality and toxic ones go."""
    small_batches(spark)
    return quality.good_documents(docs, table(spark, sf_dir, "labels")).select(DOCUMENT_COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Rows that repeat an id are one document: its smallest text stays.  Null and empty texts
    are like no other, so they stay."""
    small_batches(spark)
    judged = written(similarity.similar_documents(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"), F.count("*").alias("rows")), "judged")
    # Most documents stay as they are, and their texts aren't shuffled.
    same, others = set_apart(docs.where("doc_id is not null"), judged.where("not kept or rows > 1"), "doc_id")
    others = others.join(judged.where("kept"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min(F.struct(DOCUMENT_COLUMNS[1:])).alias("row"))
    return same.select(DOCUMENT_COLUMNS).unionByName(others.select("doc_id", "row.*"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; documents that mostly consist of them go."""
    small_batches(spark)
    return _counted(leakage.decontaminate(docs, table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret."""
    return _counted(secrets.mask_secrets(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode whole texts: ``doc_id``, ``lang``, ``source`` and ``token_ids``."""
    small_batches(spark)
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    return docs.select("doc_id", "lang", "source", byte_pairs.encode(F.col("text"), ranks).alias("token_ids"))


def _counted(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the number of characters of the new text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", mask_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
