"""Held-out documents are told apart, and the draw is exact."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rallylog.llm import quality


def test_held_out_accuracy(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")]
    docs, labels = tables
    held_out = F.col("doc_id") % 4 == 0
    kept = quality.good_documents(docs.select("doc_id", "text"), labels.where(~held_out))
    found = labels.where(held_out).join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    share = {(r.quality, r.toxic): r.share for r in found.groupBy("quality", "toxic").agg(
        (F.count("kept") / F.count("*")).alias("share")).collect()}
    assert share[1, 0] > 0.98 and share[0, 0] < 0.05 and share[1, 1] < 0.15


@pytest.mark.parametrize("labelled, languages", [(1, ["de", "en"]), (3, ["de", "en", "es", "fr"])])
def test_toxic_documents_go_in_every_language(spark, data_root, labelled, languages):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    kept = quality.good_documents(docs, labels.where(F.col("doc_id") % 4 < labelled)).select("doc_id", F.lit(1).alias("kept"))
    toxic = labels.where("toxic = 1 and doc_id % 4 = 3").join(docs, "doc_id").join(kept, "doc_id", "left")
    share = dict(toxic.groupBy("lang").agg(F.count("kept") / F.count("*")).collect())
    assert all(share[lang] < 0.15 for lang in languages), share


def test_kth_largest(spark):
    rng = random.Random(1)
    keys = [rng.choice([rng.gauss(0, 1), 5.0, -1e9, 1e-9]) for _ in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "key double")
    for k in (1, 2, 700, 1500, 3000):
        assert quality.kth_largest(df, k) == sorted(keys, reverse=True)[k - 1]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate([None, "", "fine long " * 25000, "fine words", "fine words", "bad bad bad"] * 40)],
        "doc_id long, text string, key string")
    labels = spark.createDataFrame([(i, int(i % 6 != 5), None) for i in range(240)] + [(3, None, 1), (4, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id % 6 for r in kept.collect()} == {0, 1, 2, 3, 4}
    assert quality.good_documents(docs, labels.limit(0)).count() == 240
    assert quality.good_documents(docs.limit(0), labels).count() == 0
