"""The hand-derived repair of the golden match, row by row."""

from __future__ import annotations

from rallylog.plans import landed
from rallylog.plans.repair import repair_tables, wrong_rotations
from rallylog.schemas import EVENTS
from tests import golden


def _plan_rows(result):
    rows = wrong_rotations(result.plan).collect()
    return sorted((r.team, r.rally, r.old_rot, r.new_rot, r.old_setter, r.new_setter,
                   r.start_seq, r.end_seq) for r in rows)


def test_plan(spark):
    result = repair_tables(golden.events_df(spark), golden.roster_df(spark))
    assert _plan_rows(result) == [
        ("guest", 2, 2, 5, 14, 3, 13, 18),
        ("home", 1, 1, 4, 14, 12, 6, 12),
        ("home", 2, 1, 4, 14, 12, 12, 18),
    ]
    statuses = {(r.team, r.rally): r.status for r in result.plan.collect()}
    assert statuses[("guest", 0)] == "no_setter"
    assert statuses[("guest", 1)] == "no_setter"
    assert statuses[("home", 0)] == "ok"
    assert statuses[("home", 3)] == "set_end"


def test_changes(spark):
    result = repair_tables(golden.events_df(spark), golden.roster_df(spark))
    changes = {(r.seq, r.column): (r.before, r.after) for r in result.changes.collect()}
    expected = {
        (5, "code"): ("*P14", "*P12"),
        (6, "code"): ("*z1", "*z4"),
        (12, "code"): ("*z1", "*z4"),
        (9, "code"): ("*14EH#~14", "*12EH#~14"),
        (11, "code"): ("aP14", "aP3"),
        (13, "code"): ("az2", "az5"),
        (15, "code"): ("a14ET+", "a03ET+"),
    }
    expected.update({(s, "home_rot"): ("1", "4") for s in range(6, 18)})
    expected.update({(s, "guest_rot"): ("2", "5") for s in range(13, 18)})
    assert changes == expected
    assert result.rejects.count() == 0
    assert result.events.count() == 19


def test_replace_all_set_codes(spark):
    result = repair_tables(golden.events_df(spark), golden.roster_df(spark), replace_all=True)
    codes = {r.seq: r.code for r in result.events.collect()}
    assert codes[9] == "*12EH#~12"
    assert codes[15] == "a03ET+"


def test_audit(spark):
    result = repair_tables(golden.events_df(spark), golden.roster_df(spark))
    audit = result.audit.collect()
    kinds = sorted(r.kind for r in audit)
    assert len(audit) == 18
    assert kinds.count("heading") == 2
    assert kinds.count("setter") == 3
    assert kinds.count("rally_count") == 1
    assert kinds.count("rotation_before") == 3
    assert kinds.count("rotation_after") == 3
    assert kinds.count("assignment") == 2
    assert kinds.count("set_code") == 2
    assert kinds.count("no_setter") == 2
    labels = sorted(r.notes for r in audit if r.kind == "setter")
    assert labels == ["#12 Bianchi Bea (Bee)", "#3 D'Amico Eva (Evi)", "#4 Rossi Anna (Ann)"]
    assert sorted(r.entry_no for r in audit) == list(range(18))
    count = [r.notes for r in audit if r.kind == "rally_count"]
    assert count == ["Number of rallies: 4"]
    after = sorted(r.notes for r in audit if r.kind == "rotation_after")
    assert after[0] == "Change guest rotation to: 5, Setter: 3 d'amico eva (evi)"
    assignment = sorted((r.code, r.notes) for r in audit if r.kind == "assignment")
    assert assignment == [("*P12", "Changed setter assignment code from *P14 to *P12"),
                          ("aP3", "Changed setter assignment code from aP14 to aP3")]


def test_scout_tables_return_every_output(spark, tmp_path):
    # The golden match twice; the second copy lacks a rotation, which makes it unrepairable.
    broken = [list(row) for row in golden.event_rows("m2")]
    broken[3][EVENTS.fieldNames().index("home_rot")] = None
    spark.createDataFrame([*golden.event_rows("m1"), *broken], EVENTS).write.parquet(f"{tmp_path}/scout_events.parquet")
    golden.roster_df(spark, ("m1", "m2")).write.parquet(f"{tmp_path}/roster_players.parquet")
    counts = {(r.output, r.match_id): r["count"] for r in
              landed.repair_scout_tables(spark, str(tmp_path)).groupBy("output", "match_id").count().collect()}
    assert counts.pop(("rejects", "m2")) >= 1
    assert counts == {("events", "m1"): len(golden.event_rows("m1")), ("audit", "m1"): 18, ("changes", "m1"): 24}
