"""Hits and items equal those of a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from rallylog.llm import leakage


def plain(text, items, window):
    """Every window of every item, looked for at every position."""
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hits, names = split(text), set(), set()
    for name, item in items:
        parts = split(item)
        n = min(window, len(parts))
        windows = {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if n and tuple(found[i:i + n]) in windows:
                hits.update(range(i, i + n))
                names.add(name)
    return len(found), sorted(hits), sorted(names)


def test_equals_plain_search():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("abcÉ") for _ in range(rng.randint(0, n)))
    for _ in range(400):
        window = rng.randint(1, 5)
        items = [(str(i), some(12)) for i in range(rng.randint(0, 6))]
        automaton = leakage.ItemAutomaton(items, window)
        for _ in range(5):
            text = some(40)
            assert automaton.scan(text) == plain(text, items, window)


def test_documents_with_odd_rows(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(14))
    texts = [None, "", "...", f"before {item.upper()}, after", "short item", "w" * 5000, item, item]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leak string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, item), (20, item), (4, "Short item"), (5, None), (6, ""), (3, item)],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in leakage.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert [rows[i].n_hit for i in range(8)] == [0, 0, 0, 14, 2, 0, 14, 14]
    assert rows[3].n_items == 2 and rows[3].n_words == 16
    assert rows[3].items_sha256 == hashlib.sha256(b"20,3").hexdigest()
    assert not rows[0].contaminated and rows[4].contaminated


def test_blocks_of_items_and_cutting(spark):
    items = [(i, " ".join(f"{w}{i}" for w in "abcdefghijkl")) for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rest = " ".join(f"own{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{rest}. {items[7][1]} end"), (2, items[3][1]), (3, rest)],
                                 "doc_id long, text string")
    few, many = (leakage.find_leaks(docs, benchmark, block_bytes=b).select("doc_id", "leak").collect()
                 for b in (1 << 20, 200))
    assert sorted(few) == sorted(many)
    kept = {r.doc_id: r.text for r in leakage.decontaminate(docs, benchmark).collect()}
    assert set(kept) == {1, 3} and kept[3] == rest
    assert kept[1].split() == [*f"{rest}.".split(), "end"]


def test_documents_keep_columns_named_like_findings(spark):
    item = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, item + " x" * 30, "a", 7), (2, None, "b", 8),
                                  (2, None, "b", 8)], "doc_id long, text string, leak string, doc long")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = leakage.decontaminate(docs, benchmark)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.leak, r.doc) for r in found.collect()) == [(1, "a", 7), (2, "b", 8), (2, "b", 8)]
