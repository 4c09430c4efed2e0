"""Each stage's decisions take effect, and clean documents pass unchanged."""

from __future__ import annotations

import random

import corpus_pipeline
from rallylog.llm.corpus import DOCUMENT_COLUMNS, set_apart

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    clean = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('xyz')}{rng.randint(0, 9999)}" for _ in range(80))
    item, secret = clean(), "0123456789abcdef" * 2  # both made up
    texts = [clean() for _ in range(120)]
    texts[1] = texts[0] + " and"
    texts[2] = f"{clean()} {item[:200]} {clean()}"
    texts[3] = item
    texts[4] += f' token = "{secret}"'
    texts[5:25] = [f"{clean()} trash trash trash" for _ in range(20)]
    texts += [None, ""]
    folder = str(tmp_path)
    frames = {
        "documents": ([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA),
        "labels": ([(i, int(not 5 <= i < 23), 0) for i in range(100)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == DOCUMENT_COLUMNS
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    ids = set(range(len(texts)))
    assert set(kept["quality classifier"]) == ids - set(range(5, 25))
    assert set(kept["n-gram Jaccard join"]) == ids - set(range(5, 25)) - {1}
    last = kept["secret scans"]
    assert set(last) == ids - set(range(5, 25)) - {1, 3}
    assert item[20:150] not in last[2] and secret not in last[4]
    assert all(last[i] == texts[i] for i in last if i not in (2, 4))
    tokens = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(tokens) == set(last) and len(tokens[0]) > 80


def test_repeated_rows_are_one_document(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(3, text), (3, text), (3, text), (5, text + " more"), (6, None), (6, None), (7, ""), (8, "one other")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    found = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == [(3, text), (6, ""), (7, ""), (8, "one other")]


def test_texts_that_stay_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("id doc_id", "repeat('a', 50) text")
    listed = spark.range(0, 1000, 50).selectExpr("id doc_id")
    for bits in (64, 1 << 26):
        same, others = set_apart(rows, listed, "doc_id", bits)
        kept, found = ({r.doc_id for r in part.collect()} for part in (same, others))
        assert kept | found == set(range(1000)) and not kept & found
        assert found >= set(range(0, 1000, 50)) and (bits == 64 or len(found) == 20)
    plan = same._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
