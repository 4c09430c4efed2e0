"""Block scans equal a straightforward per-key scan, for any block size."""

from __future__ import annotations

import random

import pytest

from rallylog.operators.ordered import ordered_scan


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for key, n in (("big", 120), ("small", 7), ("one", 1)):
        seq = 0
        for _ in range(n):
            seq += rng.choice([1, 1, 2, 5])  # gaps in the order column
            v = rng.choice([None, None, rng.randint(0, 9)])
            rows.append((key, seq, v, rng.random() < 0.3))
    return rows


def _brute(rows):
    out = {}
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        total = sum(1 for r in rs if r[3])
        for i, r in enumerate(rs):
            before = [x[2] for x in rs[:i + 1] if x[2] is not None]
            strictly = [x[2] for x in rs[:i] if x[2] is not None]
            after = [x[2] for x in rs[i:] if x[2] is not None]
            out[(key, r[1])] = (
                before[-1] if before else None,
                strictly[-1] if strictly else None,
                after[0] if after else None,
                sum(1 for x in rs[:i] if x[3]),
                total,
                rs[i - 1][2] if i > 0 else None,
                rs[i + 1][2] if i + 1 < len(rs) else None,
            )
    return out


@pytest.mark.parametrize("block", [1, 3, 16, 1000])
def test_scan_matches_brute_force(spark, block):
    rows = _rows(block)
    df = spark.createDataFrame(rows, "k string, s int, v int, f boolean")
    got = ordered_scan(df, ["k"], "s", ffill={"ff": "v"}, ffill_before={"fb": "v"}, bfill={"bf": "v"},
                       before={"n": "f"}, totals={"t": "f"}, prev={"p": "v"}, after={"a": "v"},
                       rows=block).collect()
    expected = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.ff, r.fb, r.bf, r.n, r.t, r.p, r.a) == expected[(r.k, r.s)], (block, r)
