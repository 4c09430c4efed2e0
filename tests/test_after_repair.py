"""What repaired matches tell: results by setter, and rallies that are still wrong."""

from __future__ import annotations

from rallylog.operators import stats as sx
from rallylog.plans import landed


def test_attacks_belong_to_the_last_touch_if_it_is_a_set(spark):
    rows = [  # a made-up match: rally, code, rotation of each team
        (0, "*04SM+", 1, 2), (0, "a07EH#", 1, 2), (0, "*z1", 1, 2), (0, "a09AH#", 1, 2),    # a kill
        (1, "*04EH#", 3, 2), (1, "*10AH=", 3, 2), (1, "*10AH#", 3, 2),                      # an error; then no set
        (2, "*04EH#", 3, 2), (2, "a09AH#", 3, 2), (2, "*04EH#", 3, 2),                      # the other team's set
        (3, "*10AH#", 3, 2), (3, "*04EQ+", 3, 2), (3, "*11AQ/", 3, 2), (3, "*04ET-", 3, 2), (3, "*11AT+", 3, 2),
        (None, "*04EH#", 3, 2), (None, "*10AH#", 3, 2)]
    events = spark.createDataFrame([("m", i, *row) for i, row in enumerate(rows)] + [("x", 0, 0, "*04EH#", 1, 1), (
        "x", 1, 0, "*10AH#", 1, 1)], "match_id string, seq int, rally int, code string, home_rot int, guest_rot int")
    catalog = spark.createDataFrame([("m", 1, 10, 20)],
                                    "match_id string, competition_id long, home_team_id long, guest_team_id long")
    found = sx.attack_results_by_setter(events, catalog).collect()
    assert sorted(map(tuple, found)) == [(10, 4, 3, 3, 0, 2, -2 / 3), (20, 7, 2, 1, 1, 0, 1.0)]


def test_rallies_left_to_fix_equal_a_plain_count(spark, sf_small):
    repaired = {(r.match_id, r.seq): r for r in landed.apply_rotation_intervals(spark, sf_small).collect()}
    rally = {(r.match_id, r.seq): r.rally for r in landed.assign_rallies(spark, sf_small).collect()}
    left, suspect = {}, set()
    for r in landed.locate_setter(spark, sf_small).collect():
        row = repaired.get((r.match_id, r.seq))
        if row:
            key = r.match_id, r.team, rally[r.match_id, r.seq]
            if r.rot != r.setter_pos:
                suspect.add(key)
            if row[f"{r.team}_rot"] != r.setter_pos:
                left.setdefault(key, []).append(r.seq)
    found = landed.rallies_left_to_fix(spark, sf_small).collect()
    assert {(r.match_id, r.team, r.rally): (r.n_left, r.first_seq) for r in found} == {
        key: (len(seqs), min(seqs)) for key, seqs in left.items()}
    assert len(found) == len(left) > 0
    assert all((r.reason == "previous_repair") == ((r.match_id, r.team, r.rally) not in suspect) for r in found)
    assert {r.reason for r in found} <= {"previous_repair", "no_setter", "set_end", "serve_count", "serve_ok",
                                         "no_anchor", "repaired"}
