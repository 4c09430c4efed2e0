"""Components and link counts equal those of comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rallylog.llm import similarity
from rallylog.llm.components import connected_components


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def every_pair(docs):
    sets = {i: shingles(t) for i, t in docs}
    component, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
                links[a] += 1
                links[b] += 1
    return {i: (len(sets[i]), component[i], links[i]) for i in sets}


def corpus(rng):
    """Unrelated texts, chains of edits, a shared passage, copies and odd texts."""
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyzuvw") + str(rng.randint(0, 40))
    shared = [word() for _ in range(30)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(base))
            if rng.random() < 0.8:
                base = list(base)
                base[rng.randrange(len(base))] = word()
        texts.append(" ".join(shared + base[:rng.randint(1, 60)]))
    texts.append(" ".join(word() for _ in range(20000)))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("chunk", [similarity.CHUNK, 600])
def test_equals_comparing_every_pair(spark, chunk):
    docs = corpus(random.Random(chunk))
    df = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, class int, component int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
             for r in similarity.similar_documents(df, chunk).collect()}
    assert found == every_pair(docs)


def test_many_short_documents_in_one_task():
    """Work grows with the n-grams that documents share, not with all pairs of documents."""
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 40, 9)) for _ in range(30_000)]
    sets += [np.array([*s[1:], 7]) for s in sets[:100]]
    sizes = np.array([len(s) for s in sets])
    counts, pairs = similarity.count_links(sets, sizes, np.ones(len(sets), np.int64))
    assert sorted(pairs) == [(i, 30_000 + i) for i in range(100)] and counts.sum() == 200


def test_empty_table(spark):
    assert similarity.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    nodes = list(range(200))
    random.Random(4).shuffle(nodes)
    edges = [*zip(nodes[:120], nodes[1:120]), *zip(nodes[120:], nodes[121:]), (5, 5), *zip(nodes[:9], nodes[1:9])]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {n: min(part) for part in (nodes[:120], nodes[120:]) for n in part}
