"""Restored roles, upload revisions, near-duplicate files and long codes, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rallylog.operators import repair, similarity, stats
from rallylog.schemas import FILES, ROSTER
from rallylog.sources import files as fs

T0 = dt.datetime(2026, 1, 1)


def test_roles_come_from_the_players_other_rosters(spark):
    line = lambda match, no, jersey, name, role, team="home": (match, no, team, jersey, name, None, None, role)
    roster = [
        line("m1", 0, 7, " Rossi\t", None), line("m2", 0, 7, "ROSSI", 5), line("m3", 0, 7, "Rossi", 5),
        line("m4", 0, 7, "Rossi", 2), line("m4", 0, 7, "Rossi", 2),  # the same line twice
        line("m1", 1, 8, "Bianchi", None), line("m2", 1, 8, "Bianchi", 3), line("m3", 1, 8, "Bianchi", 4),  # a tie
        line("m1", 2, 7, "Rossi", None, "guest"), line("m9", 0, 7, "Rossi", None)]  # another team; no catalog row
    catalog = spark.createDataFrame([(f"m{i}", 1, 10, 20) for i in range(1, 5)],
                                    "match_id string, competition_id long, home_team_id long, guest_team_id long")
    found = {(r.match_id, r.line_no): (r.role, r.n_lines) for r in
             stats.restore_missing_roles(spark.createDataFrame(roster, ROSTER), catalog).collect()}
    assert found == {("m1", 0): (5, 2), ("m1", 1): (None, 0), ("m1", 2): (None, 0), ("m9", 0): (None, 0)}


def test_revisions_compare_with_the_upload_before(spark):
    def upload(path, day, text):
        content = text if isinstance(text, bytes) else text.encode()
        return path, T0 + dt.timedelta(days=day), len(content), content

    files = spark.createDataFrame([
        upload("a/m.dvw", 1, "one\ntwo\ntwo\n"), upload("b/m.dvw", 2, "﻿one\r\ntwo \r\n\r\nthree"),
        upload("c/m.dvw", 3, b"\xff\xfe"), upload("d/m.dvw", 4, "three\none\ntwo"), upload("e/n.dvw", 5, "alone")], FILES)
    found = {tuple(r) for r in fs.revision_changes(files).collect()}
    assert found == {("m", "b/m.dvw", "a/m.dvw", "two", 2, 1), ("m", "b/m.dvw", "a/m.dvw", "three", 0, 1)}


def test_short_files_are_compared_only_if_alike(spark):
    rng = random.Random(1)
    sets = {f"u{i:03}": {f"line {rng.random()}" for _ in range(rng.choice([1, 12, 40]))} for i in range(100)}
    sets["v1"] = {f"line {i}" for i in range(40)}
    sets["v2"] = sets["v1"] - {"line 0"} | {"other"}
    sets["v3"] = sets["v4"] = {"only line"}
    rows = spark.createDataFrame([(p, x) for p, lines in sets.items() for x in lines], "path string, line string")
    found = {(r.a, r.b): r.similarity for r in similarity.near_duplicates(rows).collect()}
    assert set(found) == {("v1", "v2"), ("v3", "v4")}
    assert abs(found["v1", "v2"] - 39 / 41) < 0.1 and found["v3", "v4"] == 1


def test_long_set_codes_keep_their_end(spark):
    fields = {"from_seq": 1, "rot": 4, "anchor_seq": 0, "assign_seq": 0, "old_setter": 14, "new_setter": 3,
              "until_seq": 0, "carry_rot": 0}
    tail = "x" * 1_100_000
    row = spark.range(1).select(F.lit(2).alias("seq"), F.concat(F.lit("*14EM#"), F.lit(tail)).alias("code"),
                                F.lit(1).alias("home_rot"), *(F.lit(v).alias(f"_ehome_{k}") for k, v in fields.items()))
    code = row.select(repair._team_rewrite("home", False)[1].alias("code")).first().code
    assert code == "*03EM#" + tail
