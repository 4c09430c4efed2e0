"""The capacity is the smallest one, and shards are whole, even and without gaps."""

from __future__ import annotations

import itertools
import random

import numpy as np

from rallylog.llm import shards as sh


def test_capacity_equals_trying_every_cut():
    rng = random.Random(1)
    for _ in range(200):
        sizes = np.array([rng.randint(0, 9) for _ in range(rng.randint(1, 8))])
        n = rng.randint(1, 4)
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *cuts), (*cuts, len(sizes))))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), n - 1))
        assert sh.smallest_capacity(sizes, n) == best
        shard = sh.contiguous_shards(sizes, n)
        assert (np.diff(shard) >= 0).all() and shard.max() < n
        assert np.bincount(shard, sizes).max() <= best


def test_a_large_unit_leaves_the_rest_even():
    sizes = np.full(1000, 10)
    sizes[500] = 9000
    found = np.bincount(sh.unit_shards(sizes, 10), sizes)
    assert sorted(found)[-1] <= 9000 and min(found) > 1000


def test_documents(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", "é" * 50000] + ["one text"] * 500 + ["w" * rng.randint(1, 900) + str(i) for i in range(3000)]
    spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    rows = sh.even_shards(spark, str(tmp_path), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.doc_id: r.size for r in rows}[2] == 100016
    size, same = {}, {}
    for r in rows:
        size.setdefault(r.shard, []).append((r.slot, r.size))
        same.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(found) == 1 for found in same.values())
    assert all(sorted(s for s, _ in found) == list(range(len(found))) for found in size.values())
    totals = [sum(b for _, b in found) for found in size.values()]
    assert len(totals) == 7 and max(totals) < 1.25 * min(totals)  # one text is half a shard


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sh.even_shards(spark, str(tmp_path)).count() == 0
