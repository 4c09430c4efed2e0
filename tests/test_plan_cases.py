"""Every outcome of the repair decision, each as a small made-up change to the golden match.

All variants are repaired together, so each rejected match stands beside intact ones."""

from __future__ import annotations

import pytest

from rallylog.operators.events import add_timecode
from rallylog.operators.repair import KIND_ORDER
from rallylog.plans.repair import repair_tables
from rallylog.schemas import BODY_COLUMNS, EVENTS
from tests import golden


def edited(rows: range | list[int], **values) -> list[str]:
    """The golden lines with some fields of some rows replaced."""
    lines = [line.split(";") for line in golden.body_lines()]
    for row in rows:
        for name, value in values.items():
            lines[row][BODY_COLUMNS.index(name)] = str(value)
    return [";".join(line) for line in lines]


def without(row: int) -> list[str]:
    return [line for i, line in enumerate(golden.body_lines()) if i != row]


def repeated(row: int) -> list[str]:
    lines = golden.body_lines()
    return [*lines[:row], lines[row], *lines[row:]]


def moved(row: int, after: int) -> list[str]:
    lines = golden.body_lines()
    line = lines.pop(row)
    lines.insert(after, line)
    return lines


NO_LINEUP = {f"{side}{i}": "" for side in "hg" for i in range(1, 7)}
STATUS = {  # match: lines, home rally, its status, and the reason for rejecting the match
    "intact": (golden.body_lines(), 1, "repair", None),
    "two_setters": (edited(range(5, 11), h1=4), 1, "repair", None),
    "no_serve": (without(8), 1, "serve_count", None),
    "two_serves": (repeated(8), 1, "serve_count", None),
    "setter_gone": (edited([8], h4=9), 1, "err_position", "err_position"),
    "right_at_serve": (edited([8], home_rot=4), 1, "serve_ok", None),
    "no_anchor": (without(6), 1, "no_anchor", None),
    "two_anchors": (repeated(6), 1, "err_anchor", "err_anchor"),
    "no_stop": (without(12), 1, "err_stop", "err_stop"),
    "two_assignments": (repeated(5), 1, "err_assignment", "err_assignment"),
    "open_tail": ([*golden.body_lines(), golden.body_lines()[16]], None, "err_open_rally", "err_open_rally"),
    "carry": (moved(12, 14), 2, "serve_ok", None),
    "anchor_suffix": (edited([6], code="*z1>X"), 1, "repair", None),
    "embedded_end": (edited([3], code="x*p01:00"), 1, "repair", "bad_terminator"),
    "leading_zero": (edited([0], home_rot=0), 1, "repair", "unfillable"),
    "no_last_lineup": (edited([18], **NO_LINEUP), 1, "repair", "unfillable"),
}


@pytest.fixture(scope="module")
def result(spark):
    rows = [row for match, (lines, *_) in STATUS.items() for row in golden.event_rows(match, lines)]
    return repair_tables(spark.createDataFrame(rows, EVENTS), golden.roster_df(spark, tuple(STATUS)))


def test_statuses(result):
    found = {(r.match_id, r.rally): r for r in result.plan.where("team = 'home'").collect()}
    assert {m: found[m, rally].status for m, (_, rally, _, _) in STATUS.items() if m != "no_last_lineup"} == \
        {m: status for m, (_, _, status, _) in STATUS.items() if m != "no_last_lineup"}
    assert found["two_setters", 1].old_setter == 4
    assert found["carry", 2].carried


def test_rejects_stand_beside_repaired_matches(result):
    reasons = {}
    for r in result.rejects.collect():
        reasons.setdefault(r.match_id, set()).add(r.reason)
    expected = {m: reason for m, (*_, reason) in STATUS.items() if reason}
    assert set(reasons) == set(expected)
    assert all(reason in reasons[m] for m, reason in expected.items())
    assert {r.match_id for r in result.events.select("match_id").distinct().collect()} == set(STATUS) - set(expected)


def test_codes(result):
    codes = {(r.match_id, r.seq): r.code for r in result.events.collect()}
    assert codes["anchor_suffix", 6] == "*z4"
    assert codes["no_anchor", 5] == "*P14"
    assert codes["carry", 14] == "*z1"


def test_audit_order(result):
    rank = {"home": 0, "guest": 1, None: 2}
    logs = {}
    for r in result.audit.collect():
        place = r.line_no if r.seq is None else r.seq
        key = (r.timecode, rank[r.team], r.rally, KIND_ORDER.index(r.kind), -1 if place is None else place)
        logs.setdefault(r.match_id, []).append((r.entry_no, key))
    for entries in logs.values():
        entries.sort()
        assert [n for n, _ in entries] == list(range(len(entries)))
        assert [key for _, key in entries] == sorted(key for _, key in entries)


def test_timecode_wraps_after_a_day(spark):
    row = add_timecode(spark.createDataFrame([(90_061,)], "elapsed_s int")).first()
    assert row.timecode == "01:01:01" and row.elapsed.total_seconds() == 90_061
