"""Counts of every order equal applying the filters one after the other."""

from __future__ import annotations

import itertools
import re

import numpy as np

from rallylog.llm import filters as f


def plain(docs, labels):
    """Every order applied to every document; texts are compared with those of smaller ids."""
    fails = {}
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text))
        found += "D" * bool(re.search(r"[#$%&*|]", text))
        fails[doc] = found + "E" * any(d < doc and (t or "") == text for d, t, _ in docs)
    rows, shapley = {}, {}
    for part in {lang or "" for *_, lang in docs}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [doc for doc, _, lang in docs if (lang or "") == part]
            inside = list(left)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), sum(name in fails[d] for d in inside) - len(gone),
                    sum(fails[d] == name for d in inside),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone))
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_carry_save_counts_every_bit():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 17, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert f.positional_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def test_all_orders(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(250))
    docs = [(1, long, "en"), (2, long, "en"), (3, long, None), (4, None, "en"), (5, "", "de"), (6, " \t\n", "de"),
            (7, long + " #", "en"), (8, "a b " * 200, "en"), (9, long.upper(), "en"), (10, "É" * 40 + "A", "de"),
            (11, "x|y", ""), (12, long + "\x0b" + "é", "en"), (13, "A " * 300 + "$", "en"), (14, "A " * 300 + "$", "en"),
            (15, "w w " * 150, "en")]
    labels = {1: (1, 0), 2: (1, 0), 3: (None, 1), 7: (0, 1), 8: (1, None), 13: (0, 1), 99: (1, 1)}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as word", "'x' as same") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, *x) for d, x in labels.items()], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    rows = f.filter_interactions(spark, str(tmp_path)).collect()
    assert len(rows) == 600 * 3
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == plain(docs, labels)


def test_repeated_rows_and_none(spark):
    """Rows that share an id, or have none, don't repeat each other; no documents give no rows."""
    docs = spark.createDataFrame([(5, "a", "en"), (5, "a", "en"), (None, "a", "en"), (6, "a", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, None)], "doc_id long, quality int, toxic int")
    words = f.survival_words(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.good, r.word >> 16 & 1) for r in words) == [
        (0, False, 1), (5, True, 1), (5, True, 1), (6, False, 0)]
    assert f.audit_orders(f.survivors(f.survival_words(docs.limit(0), labels))).count() == 0
