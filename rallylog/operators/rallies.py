"""Per-team rally summaries: what the repair decision needs to know about a rally.

Summaries are plain grouped aggregates over (match_id, rally).  All
aggregates are algebraic (counts, min/max, min_by), so Spark combines
them map-side and a long rally, or a long tail without terminators, never
gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.functions import codes
from rallylog.operators.ordered import ordered_scan
from rallylog.operators.setters import mismatch
from rallylog.schemas import LINEUP_GUEST, LINEUP_HOME

TEAM_RALLY = ["match_id", "team", "rally"]


def summarize_team_rallies(events: DataFrame) -> DataFrame:
    """One row per (match_id, team, rally), the null rally (events after the
    last terminator) included, with everything the repair decision reads.

    ``events`` are cleaned events with rallies and setter positions.  Both teams are
    summarized at once.  Only numbers and flags are aggregated, which Spark does in a
    hash table as wide as its result; texts or arrays would make it sort every event."""
    seq, lineups = F.col("seq"), {codes.HOME: LINEUP_HOME, codes.GUEST: LINEUP_GUEST}
    tagged = events.withColumns({
        "_serve": codes.matches("code", codes.SERVE), "_marker": codes.matches("code", codes.MARKER),
        "_set_end": codes.is_set_end("code"), "_side": codes.side_of("code"),
        "_place": F.when(codes.matches("code", codes.ROTATION), F.substring("code", 3, 1).cast("int")),
        "_assigns": codes.matches("code", codes.ASSIGNMENT)})

    def served(column: str) -> Column:
        """The value at the serve, if there is only one."""
        return F.max(F.when(F.col("_serve"), F.col(column)))

    sums = [F.count(F.lit(1)).alias("n_events"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
            F.bool_or("_marker").alias("has_marker"), F.count_if("_serve").alias("n_serves"),
            served("seq").alias("serve_seq"), served("elapsed_s").alias("serve_elapsed_s")]
    sides = []
    for team, lineup in lineups.items():
        rot, position = f"{team}_rot", f"{team}_setter_pos"
        own = F.coalesce(F.col("_side") == team, F.lit(False))
        turn, assign = own & F.col("_place").isNotNull(), own & F.col("_assigns")
        stop = turn | F.col("_set_end")
        found = {
            "n_mismatches": F.count_if(mismatch(rot, position)), "first_setter_pos": F.min_by(position, "seq"),
            "rot": served(rot), "setter_pos": served(position), "n_rotation_codes": F.count_if(turn),
            "n_stops": F.count_if(stop), "stop_seq": F.max(F.when(stop, seq)),
            "n_assignments": F.count_if(assign), "assignment_seq": F.max(F.when(assign, seq))}
        for i, column in enumerate(lineup, 1):
            anchor = turn & (F.col("_place") == i)
            found |= {f"p{i}": served(column), f"an{i}": F.count_if(anchor), f"as{i}": F.max(F.when(anchor, seq))}
        sums += [value.alias(f"_{team}_{name}") for name, value in found.items()]
        sides.append(F.struct(F.lit(team).alias("team"), *(F.col(f"_{team}_{name}").alias(name) for name in found)))
    rallies = tagged.groupBy("match_id", "rally").agg(*sums)
    each = rallies.select("match_id", "rally", "n_events", "first_seq", "last_seq", "has_marker", "n_serves",
                          "serve_seq", "serve_elapsed_s", F.inline(F.array(*sides)))
    places = lambda name: F.array(*[F.col(f"{name}{i}") for i in range(1, 7)])
    serve = F.struct(F.col("serve_seq").alias("seq"), "rot", "setter_pos", places("p").alias("lineup"),
                     F.col("serve_elapsed_s").alias("elapsed_s"))
    return each.select(
        *TEAM_RALLY, "n_events", "n_mismatches",
        (F.col("n_mismatches") > 0).alias("has_mismatch"),
        "first_seq", "last_seq", "first_setter_pos", "has_marker", "n_serves",
        F.when(F.col("n_serves") == 1, serve).alias("serve"),
        "n_rotation_codes", "n_stops",
        F.when(F.col("n_stops") == 1, F.col("stop_seq")).alias("stop_seq"),
        "n_assignments",
        F.when(F.col("n_assignments") == 1, F.col("assignment_seq")).alias("assignment_seq"),
        places("an").alias("anchor_counts"), places("as").alias("anchor_seqs"))


def serve_codes(events: DataFrame, code: str = "code") -> DataFrame:
    """``match_id``, ``serve_seq`` and ``serve_code`` of every serve."""
    return events.filter(codes.matches(code, codes.SERVE)).select(
        "match_id", F.col("seq").alias("serve_seq"), F.col(code).alias("serve_code"))


def with_neighbours(summary: DataFrame) -> DataFrame:
    """Numbered rallies with the next one's stops and the previous one's setter position.

    ``next_stops`` counts the next rally's stops (this team's rotation codes
    and set ends), null when there is no next rally; ``end_seq`` is the stop's
    seq when there is exactly one.  ``prev_new_rot`` is the setter position at
    the previous rally's serve (when it had one serve).  Every rally up to a match's
    last has a terminator, so neighbours in order are neighbours in number.  The
    block tag is kept for later scans.
    """
    numbered = summary.filter(F.col("rally").isNotNull()).withColumn("_serve_pos", F.col("serve.setter_pos"))
    return ordered_scan(numbered, ["match_id", "team"], "rally", prev={"prev_new_rot": "_serve_pos"},
                        after={"next_stops": "n_stops", "end_seq": "stop_seq"}, keep_block=True).drop("_serve_pos")


def find_stops(summary: DataFrame) -> DataFrame:
    """For each numbered team rally: stops in the next rally and the stop's seq."""
    return (with_neighbours(summary)
            .select("match_id", "team", "rally", F.col("next_stops").cast("long").alias("next_stops"),
                    F.when(F.col("next_stops") == 1, F.col("end_seq")).alias("end_seq")))


def lineup_at(lineup: Column, position: Column) -> Column:
    """Jersey at a court position 1-6 of a lineup array; null outside 1-6."""
    return F.when(position.between(1, 6), F.get(lineup, position - 1))


def resolve_setters(summary: DataFrame) -> DataFrame:
    """For each numbered rally with one serve: the recorded rotation and the
    setter's actual position at the serve, and the jerseys standing there."""
    s = summary.filter(F.col("rally").isNotNull() & (F.col("n_serves") == 1))
    return s.select(
        "match_id", "team", "rally", F.col("serve.seq").alias("serve_seq"),
        F.col("serve.rot").alias("old_rot"), F.col("serve.setter_pos").alias("new_rot"),
        lineup_at(F.col("serve.lineup"), F.col("serve.rot")).alias("old_setter"),
        lineup_at(F.col("serve.lineup"), F.col("serve.setter_pos")).alias("new_setter"))


def rallies_without_setter(summary: DataFrame, events: DataFrame) -> DataFrame:
    """Suspect rallies with no rostered setter on court at their first event and
    exactly one serve: reported, never repaired."""
    return (summary.filter(F.col("rally").isNotNull() & F.col("has_mismatch")
                           & (F.col("first_setter_pos") == 0) & (F.col("n_serves") == 1))
            .select("match_id", "team", "rally", F.col("serve.seq").alias("serve_seq"))
            .join(serve_codes(events), ["match_id", "serve_seq"])
            .select("match_id", "team", "rally", "serve_seq", "serve_code"))
