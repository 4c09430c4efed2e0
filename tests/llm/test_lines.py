"""The index finds exactly its own lines, and documents lose what a plain version drops."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from rallylog.llm import lines as ln


def key(line):
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m.group().lower(), line)


def plain(docs):
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        gone = [len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and doc != max(holders[key(x)]) for x in lines]
        most = max([len(holders[key(x)]) for x, dropped in zip(lines, gone) if dropped], default=0)
        found[doc] = "\n".join(x for x, dropped in zip(lines, gone) if not dropped), len(lines), sum(gone), most
    return found


def documents():
    rng = random.Random(3)
    shared = [f"A shared line with the number {i}" for i in range(60)] + ["é" * 20, "é" * 19, "x" * 19, "ÉCLAIR " * 4]
    frames = ["{}", " {}", "{}\t\r", "\x0b{}\x0c", " {}"]
    docs = [(i, "\n".join(rng.choice(frames).format(rng.choice([str.upper, str])(
        rng.choice(shared)) if rng.random() < 0.5 else f"a line that only document {i} has {rng.random()}")
        for _ in range(rng.randint(1, 30)))) for i in range(300)]
    return docs + [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "one line in many copies\n" * 5000),
                   *((2000 + i, "one line in many copies") for i in range(400))]


def test_index_finds_its_own_lines_only():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50000):
        hashes = rng.integers(-1 << 62, 1 << 62, (2 * n, 2)).view(ln.HASH).ravel()
        known = hashes[:n]
        index = ln.LineIndex.build(known, np.arange(n), np.arange(n) * 3)
        slots = index.find(known)
        assert sorted(slots) == list(range(n))
        assert (index.counts[slots] == np.arange(n)).all() and (index.keepers[slots] == np.arange(n) * 3).all()
        assert (index.find(hashes[n:]) == -1).all()
        assert 64 * len(index.bits) <= 6 * n + 64 * 64


def test_documents_equal_a_plain_version(spark):
    """Also where tasks hold none of the index, or only the most frequent lines."""
    docs = documents()
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as key", "2 as far").repartition(5)
    expected = plain(docs)
    for near in (ln.NEAR_LINES, 0, 10):
        found = ln.drop_shared_lines(rows, near_lines=near).collect()
        assert len(found) == len(docs)
        assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_repeated_rows_missing_ids_and_no_documents(spark):
    line = "a line of enough characters"
    docs = [(7, line), (7, line), (None, line), (3, line)]
    found = ln.drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, ""), (3, ""), (7, line), (7, line)]
    assert ln.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
