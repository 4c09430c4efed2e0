"""Collocations equal those of a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from rallylog.llm import phrases as ph


def plain(docs, least, most):
    count, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                count.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    chosen = {}
    for phrase, a in count.items():
        lang, *words = phrase
        if a < least or len(words) < 2:
            continue
        longer = [n for other, n in count.items() if n >= least and len(other) > len(phrase) and other[0] == lang
                  and any(other[i:i + len(words)] == phrase[1:] for i in range(1, len(other) - len(words) + 1))]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = count[lang, *words[:k]], count[lang, *words[k:]]
            cuts.append((2000000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        chosen.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, found in chosen.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1))


def test_equals_a_plain_count(spark):
    rng = random.Random(4)
    vocabulary = ["new", "York", "CITY", "hall", "é", "the", "of", "É", "x\x00y", "ｗ", "𝒳", "a-b"]
    fixed = ["New York city hall", "the of", "aha aha aha aha aha", "x\x00y é"]
    docs = [("".join(rng.choice([rng.choice(fixed), rng.choice(vocabulary), f"rare{rng.random()}"])
                     + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\x0b", "."]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "de", None, ""])) for _ in range(300)]
    docs += [(None, "en"), ("", "fr"), (" ,\n", "fr"), ("one two three four five " * 3000, "en"), ("new york", "en")]
    rows = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 as count", "2 as w1").repartition(3)
    for most in (2000, 5):
        expected = plain(docs, 12, most)
        assert len({x[0] for x in expected}) == 4
        assert sorted(map(tuple, ph.collocations(rows, 12, most).collect())) == expected


def test_scores_stay_exact_beyond_64_bits(spark):
    """Counts made up to be larger than any corpus gives."""
    a, l, r = 4 * 10**18 + 7, 4 * 10**18 + 9, 5 * 10**18
    counts = spark.createDataFrame([("en", ["a", "b"], a), ("en", ["a"], l), ("en", ["b"], r)],
                                   "lang string, words array<string>, count long")
    assert ph._weakest_cuts(counts).first().score == 2000000 * a // (l + r)


def test_no_documents(spark):
    assert ph.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
