"""Setter labels equal Python's own strip-and-title-case of every roster name."""

from __future__ import annotations

from rallylog.plans import landed
from rallylog.sources import tables as tb


def _part(x):
    return (x or "").strip().title()


def test_labels_match_python_title_case(spark, sf_mid):
    got = {(r.match_id, r.line_no): r.label for r in landed.label_setters(spark, sf_mid).collect()}
    rows = tb.roster_players(spark, sf_mid).filter("role = 5").distinct().collect()
    expected = {(r.match_id, r.line_no): f"#{r.jersey} {_part(r.last_name)} {_part(r.first_name)} "
                                         f"({_part(r.nickname)})" for r in rows}
    assert got == expected
