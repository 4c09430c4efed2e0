"""Outcomes of repaired files, restored rosters, and what double substitutions win."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from rallylog.operators import stats as sx
from rallylog.plans import landed, reports, uploads
from rallylog.schemas import FILES, ROSTER
from rallylog.sources import tables as tb


def test_match_outcomes(spark):
    """The newest upload counts; a failed match has no repairs and no lines."""
    day = lambda n: dt.datetime(2026, 1, n)
    files = spark.createDataFrame([(f"/in/{n}/{name}", day(n), 1, b"x") for n, name in (
        (1, "fine.dvw"), (2, "fine.dvw"), (1, "bad.dvw"), (1, "same.dvw"), (1, "other.txt"))], FILES)
    lines = spark.createDataFrame([("fine", 0, "a"), ("fine", 1, "b"), ("same", 0, "a")],
                                  "match_id string, line_no int, line string")
    rejects = spark.createDataFrame([("bad", "err_stop"), ("bad", "bad_row")], "match_id string, reason string")
    plan = spark.createDataFrame([("fine", "repair"), ("fine", "ok"), ("bad", "repair")], "match_id string, status string")
    found = uploads.match_outcomes(files, uploads.FileRepair(lines, None, rejects, plan), lines)
    assert sorted(map(tuple, found.collect())) == [
        ("bad", "/in/1/bad.dvw", "failed", "bad_row", 0, 0), ("fine", "/in/2/fine.dvw", "repaired", None, 1, 2),
        ("same", "/in/1/same.dvw", "repaired", None, 0, 1)]


def test_rosters_with_restored_roles(spark):
    line = lambda match, no, jersey, role: (match, no, "home", jersey, f"Name{jersey}", None, None, role)
    rows = [line("m1", 0, 4, 5), line("m1", 1, 7, None), line("m2", 0, 4, None), line("m2", 1, 7, None),
            line("m2", 2, 9, 2), line("m3", 0, 4, None)]
    roster = spark.createDataFrame([dict(zip(
        ["match_id", "line_no", "team", "jersey", "last_name", "first_name", "nickname", "role"], row))
        for row in rows + rows[:2]], ROSTER)
    catalog = spark.createDataFrame([(m, 1, 10, 20) for m in ("m1", "m2")],
                                    "match_id string, competition_id long, home_team_id long, guest_team_id long")
    found = sx.with_restored_roles(roster, catalog).select("match_id", "line_no", "role").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("m1", 0, 5), ("m1", 1, None), ("m2", 0, 5), ("m2", 1, None), ("m2", 2, 2), ("m3", 0, None)], key=str)


def test_double_sub_payoff_equals_a_plain_count(spark, sf_small):
    serves, doubles, starts, counts = {}, {}, {}, Counter()
    served = landed.classify_codes(spark, sf_small).where(r"code rlike '^[*a][0-9]{2}S'")
    for r in served.select("match_id", "seq").collect():
        serves.setdefault(r.match_id, []).append(r.seq)
    for r in reports.detect_double_subs(spark, sf_small).collect():
        doubles.setdefault((r.match_id, r.team), []).append(r.seq)
    rallies = reports.rally_table(spark, sf_small).collect()
    for r in rallies:
        key = r.match_id, r.set_index
        starts[key] = min(r.first_seq, starts.get(key, r.first_seq))
    teams = {r.match_id: {"home": r.home_team_id, "guest": r.guest_team_id}
             for r in tb.match_catalog(spark, sf_small).collect()}
    for r in rallies:
        if r.serve_team is None or r.winner is None or r.match_id not in teams:
            continue
        serve = min(seq for seq in serves[r.match_id] if r.first_seq <= seq <= r.last_seq)
        for team, team_id in teams[r.match_id].items():
            made = sum(starts[r.match_id, r.set_index] < seq <= serve for seq in doubles.get((r.match_id, team), []))
            counts[team_id, made % 2 == 1, r.serve_team == team, r.winner == team] += 1
    found = reports.double_sub_payoff(spark, sf_small).collect()
    assert {(r.team_id, r.in_force, r.serving): (r.rallies, r.won) for r in found} == {
        key[:3]: (counts[*key[:3], True] + counts[*key[:3], False], counts[*key[:3], True]) for key in counts}
    assert sum(r.rallies for r in found) == 2 * sum(r.won for r in found) > 0
    assert any(r.in_force for r in found)
