"""A jersey's name comes from its lowest roster line; one without a line has none."""

from __future__ import annotations

from rallylog.operators import setters as st
from rallylog.schemas import ROSTER


def test_jerseys_with_no_line_one_and_two(spark):
    names = ["match_id", "line_no", "team", "jersey", "last_name", "first_name", "nickname", "role"]
    rows = [("m", 0, "home", 4, " Moreau", "Lia", "Li", 5), ("m", 3, "home", 7, "SECOND", None, None, 3),
            ("m", 2, "home", 7, "d'Arc", "Eva", None, 5), ("m", 5, "guest", 9, "Other", None, None, 5)]
    roster = spark.createDataFrame([dict(zip(names, row)) for row in rows], ROSTER)
    jerseys = spark.createDataFrame([("m", "home", n) for n in (4, 7, 9)], "match_id string, team string, jersey int")
    found = jerseys.join(st.player_names(roster), ["match_id", "team", "jersey"], "left").collect()
    assert {r.jersey: r.name for r in found} == {4: "Moreau Lia (Li)", 7: "d'Arc Eva", 9: None}
