"""Word probabilities equal sums over all segmentations; documents add up; held-out text is likely."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallylog.llm import lattice

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, score string"


def every_way(word: bytes, pieces: dict[bytes, float]):
    """All segmentations of a word, as lists of pieces."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from ([word[:end], *rest] for rest in every_way(word[end:], pieces))


def test_forward_and_shares_equal_enumeration():
    rng = random.Random(1)
    pieces = {bytes(p, "ascii"): rng.random() for p in (" ", "a", "b", "c", " a", "ab", "ba", "bc", "abc", " ab", "aa")}
    pieces |= {bytes([byte]): 1e-9 for byte in range(256) if bytes([byte]) not in pieces}
    names, scores = list(pieces), np.log(list(pieces.values()))
    words = [bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 7))) for _ in range(40)]
    net = lattice.Lattice(names)
    for rows, same in lattice.by_length(words):
        total = net.forward(same, scores[:, None])[-1, :, 0]
        expected = np.zeros(len(names))
        for place, row in enumerate(rows):
            ways = [(way, math.prod(pieces[p] for p in way)) for way in every_way(b" " + words[row], pieces)]
            whole = sum(weight for _, weight in ways)
            assert math.isclose(total[place], math.log(whole))
            for way, weight in ways:
                for piece in way:
                    expected[names.index(piece)] += weight / whole
        assert np.allclose(net.shares(same, scores), expected)


def plain_counts(docs, training):
    tokens = Counter()
    for i, text, *_ in docs:
        if training(i):
            tokens.update([*(text or "").encode().lower().split(), None])
    return tokens


@pytest.mark.parametrize("frequent", [1 << 17, 3])
def test_counts_and_base(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice.frequent, "__defaults__", (frequent,))
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(["the", "The", "of", "été", f"w{rng.randint(0, 99)}"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "fr", None]), "x") for i in range(80)]
    docs += [(80, None, "en", "x"), (81, "", "en", "x"), (82, "z" * 3000, "de", "x"), (83, "漢字\x00 new word", "en", "x")]
    counts = plain_counts(docs, lambda i: i % 5)
    total, kinds = sum(counts.values()), len(counts)
    rows = lattice.score_documents(spark.createDataFrame(docs, SCHEMA), F.col("doc_id") % 5 != 0, MODEL, 1).collect()
    assert len(rows) == len(docs)
    for r in rows:
        tokens = [*(docs[r.doc_id][1] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.train_tokens) == (len(tokens), total)
        assert r.n_known == sum(t in counts for t in tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert -1e6 < r.score < 0


def test_held_out_documents(spark, data_root):
    total = lattice.document_likelihood(spark, str(data_root / "sf0.1")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    row = lattice.score_documents(docs, F.lit(False), MODEL, 1).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.base_score == 0 and row.score < 0
    assert lattice.score_documents(docs.limit(0), F.lit(True), MODEL, 1).count() == 0
