"""Scout-file decoding, section index, parsing and round trips on made-up files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rallylog.schemas import FILES
from rallylog.sources import files as fs
from tests import golden

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)


def _text() -> str:
    return golden.HEADER + golden.BODY


def _files(spark):
    # Every file below is made up for the test: a clean copy, a CRLF copy with a
    # byte order mark uploaded later, an undecodable one, one without a body,
    # one with a wrong extension and an empty upload.
    good = _text().encode("utf-8")
    crlf = ("﻿" + _text().replace("\n", "\r\n") + "\n\n").encode("utf-8")
    latin = _text().replace("d'amico", "d'àmico").encode("latin-1")
    nobody = golden.HEADER.replace("[3SCOUT]\n", "").encode("utf-8")
    rows = [
        ("file:/landing/a/m1.dvw", T0, len(good), good),
        ("file:/landing/b/m1.dvw", T0 + dt.timedelta(days=1), len(crlf), crlf),
        ("file:/landing/a/m2.dvw", T0, len(latin), latin),
        ("file:/landing/a/m3.dvw", T0, len(nobody), nobody),
        ("file:/landing/a/m4.txt", T0, len(good), good),
        ("file:/landing/a/m5 (1).dvw", T0, len(good), good),
        ("file:/landing/a/empty.dvw", T0, 0, b""),
    ]
    return spark.createDataFrame(rows, FILES)


def test_scan_and_choose(spark):
    files = _files(spark)
    scanned = {r.path: r for r in fs.scan_match_files(files).collect()}
    assert "file:/landing/a/m4.txt" not in scanned
    assert scanned["file:/landing/a/m2.dvw"].valid is False
    assert scanned["file:/landing/a/empty.dvw"].valid is True
    assert scanned["file:/landing/a/m5 (1).dvw"].match_id == "m5 (1)"
    chosen = {r.match_id: r.path for r in fs.chosen_files(files).collect()}
    assert chosen == {"m1": "file:/landing/b/m1.dvw", "m5 (1)": "file:/landing/a/m5 (1).dvw"}


def test_body_parses_like_the_golden_rows(spark):
    body = fs.parse_body(fs.chosen_files(_files(spark)))
    got = sorted((r.match_id, r.seq, *[r[c] for c in body.columns[2:-1]]) for r in body.collect())
    expected = sorted((m, *row[1:-1]) for m in ("m1", "m5 (1)") for row in golden.event_rows(m))
    assert got == expected
    assert body.filter("bad_row").count() == 0  # rotation 0 is a value, not a fault


def test_faulty_body_lines_are_flagged(spark):
    # Made-up faulty lines: text in an integer field, too few fields, no code.
    body = "*z1;;;;;;;;1;x;2;1;10;;4;21;22;9;24;25;25;7;21;22;9;24;\n*p01:00;;;\n;;;;;;;;1;1;2;1;12;;4;\n"
    text = (golden.HEADER + body).encode("utf-8")
    files = spark.createDataFrame([("file:/l/bad.dvw", T0, len(text), text)], FILES)
    rows = {r.seq: r for r in fs.parse_body(fs.chosen_files(files)).collect()}
    assert rows[0].bad_row and rows[0].home_rot is None
    assert rows[1].bad_row and rows[1].code == "*p01:00" and rows[1].trailer is None
    assert rows[2].bad_row and rows[2].code is None and rows[2].h1 == 4 and rows[2].h2 is None


def test_rosters(spark):
    r = fs.parse_rosters(fs.chosen_files(_files(spark))).filter(F.col("match_id") == "m1")
    rows = sorted((x.line_no, x.team, x.jersey, x.last_name, x.role) for x in r.collect())
    assert rows == [(0, "home", 4, "rossi", 5), (1, "home", 12, " BIANCHI ", 5), (2, "home", 14, "verdi", 3),
                    (3, "guest", 14, "gallo", 3), (4, "guest", 3, "d'amico", 5)]


def test_sections(spark):
    s = fs.split_sections(fs.chosen_files(_files(spark), need_body=False)).filter(F.col("match_id") == "m1")
    rows = {x.line_no: (x.line, x.is_marker, x.section) for x in s.collect()}
    assert rows[0] == ("[3DATAVOLLEYSCOUT]", True, "[3DATAVOLLEYSCOUT]")
    assert rows[3] == ("4;rossi;anna;ann;5", False, "[ROSTER-HOME]")
    assert rows[11][2] == "[3SCOUT]"
    assert len(rows) == 10 + 19 + 2  # header, body, two trailing blank lines of the CRLF upload


def test_normalized_lines_round_trip(spark):
    chosen = fs.chosen_files(_files(spark))
    lines = fs.normalized_lines(chosen, fs.parse_body(chosen)).filter(F.col("match_id") == "m1")
    text = "\n".join(r.line for r in lines.orderBy("line_no").collect()) + "\n"
    again = spark.createDataFrame([("file:/x/m1.dvw", T0, len(text), text.encode())], FILES)
    a = fs.parse_body(fs.chosen_files(again)).drop("match_id").collect()
    b = fs.parse_body(chosen).filter(F.col("match_id") == "m1").drop("match_id").collect()
    assert sorted(a) == sorted(b)


def test_quarantine_and_uploads(spark):
    files = _files(spark)
    reasons = {r.path: r.reason for r in fs.quarantine_reasons(files).collect()}
    assert reasons == {"file:/landing/a/m4.txt": "wrong_name", "file:/landing/a/m2.dvw": "bad_encoding",
                       "file:/landing/a/m3.dvw": "no_body", "file:/landing/a/empty.dvw": "no_body",
                       "file:/landing/a/m1.dvw": "superseded"}
    up = {r.match_id: (r.n_uploads, r.n_versions) for r in fs.latest_match_uploads(files).collect()}
    assert up["m1"] == (2, 2)
    dup = {r.path: (r.group_path, r.group_size) for r in fs.duplicate_file_contents(files).collect()}
    assert dup["file:/landing/a/m1.dvw"] == ("file:/landing/a/m1.dvw", 3)
