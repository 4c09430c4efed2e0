"""Match statistics read from scouting logs: scores, results, rotations, players.

Per-match facts are aggregated before anything is joined to the match
catalog, so joins see one small row per match (or per match and side) rather
than every event, and a long match never concentrates in one join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylog.functions import codes, text
from rallylog.operators.ordered import BLOCK, ordered_scan
from rallylog.schemas import LINEUP_GUEST, LINEUP_HOME


def _catalog_sides(catalog: DataFrame) -> DataFrame:
    """(match_id, competition_id, side, team_id): one row per catalogued match side."""
    return catalog.select("match_id", "competition_id", F.inline(F.array(
        F.struct(F.lit(codes.HOME).alias("side"), F.col("home_team_id").alias("team_id")),
        F.struct(F.lit(codes.GUEST).alias("side"), F.col("guest_team_id").alias("team_id")))))


def point_rows(events: DataFrame) -> DataFrame:
    """Point codes with their winner and the score after them."""
    winner, home, guest = codes.point_scores("code")
    return (events.filter(codes.is_point("code"))
                  .withColumns({"winner": winner, "home_score": home, "guest_score": guest}))


def set_scores(events: DataFrame) -> DataFrame:
    """Final score and winner of each set that holds a point code.

    ``events`` are current events with ``set_index``."""
    p = point_rows(events)
    last = F.max_by(F.struct("home_score", "guest_score"), "seq")
    agg = p.groupBy("match_id", "set_index").agg(F.count(F.lit(1)).alias("n_points"), last.alias("_last"))
    h, g = F.col("_last.home_score"), F.col("_last.guest_score")
    return agg.select("match_id", "set_index", "n_points", h.alias("home_points"), g.alias("guest_points"),
                      F.when(h > g, codes.HOME).when(g > h, codes.GUEST).alias("winner"))


def match_results(sets: DataFrame) -> DataFrame:
    """Sets won by each side and the match winner (null on a tie)."""
    agg = sets.groupBy("match_id").agg(
        F.count_if(F.col("winner") == codes.HOME).cast("int").alias("home_sets"),
        F.count_if(F.col("winner") == codes.GUEST).cast("int").alias("guest_sets"))
    h, g = F.col("home_sets"), F.col("guest_sets")
    return agg.withColumn("winner", F.when(h > g, codes.HOME).when(g > h, codes.GUEST))


def competition_standings(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """League table per competition and team from scouted match results."""
    sides = _catalog_sides(catalog).join(results, "match_id")
    own = F.when(F.col("side") == codes.HOME, F.col("home_sets")).otherwise(F.col("guest_sets"))
    other = F.when(F.col("side") == codes.HOME, F.col("guest_sets")).otherwise(F.col("home_sets"))
    return sides.groupBy("competition_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("side")).alias("won"),
        F.count_if(F.col("winner").isNotNull() & (F.col("winner") != F.col("side"))).alias("lost"),
        F.sum(own).cast("long").alias("sets_won"),
        F.sum(other).cast("long").alias("sets_lost"))


def score_progression_errors(events: DataFrame) -> DataFrame:
    """Point codes whose score is not the previous score plus one for the scorer.

    ``events`` are current events with ``set_index``; the previous score is the
    preceding point code's in the same set, 0:0 for the set's first."""
    p = point_rows(events)
    p = ordered_scan(p, ["match_id", "set_index"], "seq",
                     prev={"prev_home": "home_score", "prev_guest": "guest_score"})
    ph, pg = F.coalesce(F.col("prev_home"), F.lit(0)), F.coalesce(F.col("prev_guest"), F.lit(0))
    ok = F.when(F.col("winner") == codes.HOME,
                (F.col("home_score") == ph + 1) & (F.col("guest_score") == pg)) \
          .otherwise((F.col("guest_score") == pg + 1) & (F.col("home_score") == ph))
    return (p.filter(~F.coalesce(ok, F.lit(False)))
             .select("match_id", "seq", "code", ph.cast("int").alias("prev_home"),
                     pg.cast("int").alias("prev_guest")))


def serve_outcomes_by_rotation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Serves by grade per team and the serving side's recorded rotation.

    ``events`` are cleaned events."""
    side = codes.side_of("code")
    rot = F.when(side == codes.HOME, F.col("home_rot")).otherwise(F.col("guest_rot"))
    serves = (events.filter(codes.matches("code", codes.SERVE))
                    .select("match_id", side.alias("side"), rot.alias("rot"),
                            F.substring("code", 6, 1).alias("grade"))
                    .filter(F.col("rot").isNotNull())
                    .groupBy("match_id", "side", "rot", "grade").agg(F.count(F.lit(1)).alias("n")))
    return (serves.join(_catalog_sides(catalog), ["match_id", "side"])
                  .groupBy("team_id", "rot", "grade").agg(F.sum("n").cast("long").alias("n_serves")))


def side_out_rate_by_rotation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of rallies each team wins while receiving, per its rotation at the serve.

    ``events`` are cleaned events with ``rally`` and ``is_end``."""
    serve = codes.matches("code", codes.SERVE)
    row = F.struct(codes.side_of("code").alias("side"), F.col("home_rot").alias("home_rot"),
                   F.col("guest_rot").alias("guest_rot"))
    rallies = (events.filter(F.col("rally").isNotNull())
                     .groupBy("match_id", "rally")
                     .agg(F.min_by(row, F.when(serve, F.col("seq"))).alias("serve"),
                          F.max_by(F.col("code"), F.when(F.col("is_end"), F.col("seq"))).alias("term")))
    winner = F.when(codes.is_point("term"), codes.side_of("term"))
    recv = F.when(F.col("serve.side") == codes.HOME, F.lit(codes.GUEST)).otherwise(F.lit(codes.HOME))
    recv_rot = F.when(recv == codes.HOME, F.col("serve.home_rot")).otherwise(F.col("serve.guest_rot"))
    per_match = (rallies.filter(F.col("serve").isNotNull() & winner.isNotNull())
                        .select("match_id", recv.alias("side"), recv_rot.alias("rot"),
                                (winner == recv).alias("won"))
                        .filter(F.col("rot").isNotNull())
                        .groupBy("match_id", "side", "rot")
                        .agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("w")))
    out = (per_match.join(_catalog_sides(catalog), ["match_id", "side"])
                    .groupBy("team_id", "rot")
                    .agg(F.sum("n").cast("long").alias("receptions"), F.sum("w").cast("long").alias("side_outs")))
    return out.withColumn("rate", F.col("side_outs") / F.col("receptions"))


def _player_code(events: DataFrame, pattern: str) -> DataFrame:
    return (events.filter(codes.matches("code", pattern))
                  .withColumns({"team": codes.side_of("code"), "jersey": codes.two_digits("code", 2)}))


def attack_efficiency_by_player(events: DataFrame) -> DataFrame:
    """Attacks, kills, errors and efficiency per player and match."""
    grade = F.substring("code", 6, 1)
    agg = _player_code(events, codes.ATTACK).groupBy("match_id", "team", "jersey").agg(
        F.count(F.lit(1)).alias("attacks"), F.count_if(grade == "#").alias("kills"),
        F.count_if(grade.isin("=", "/")).alias("errors"))
    return agg.withColumn("efficiency", (F.col("kills") - F.col("errors")) / F.col("attacks"))


def setter_distribution(events: DataFrame) -> DataFrame:
    """How often each setting player used each set type in a match, and its share."""
    agg = (_player_code(events, codes.SET).withColumn("set_type", F.substring("code", 5, 1))
           .groupBy("match_id", "team", "jersey", "set_type").agg(F.count(F.lit(1)).alias("n_sets")))
    # At most 99 jerseys x 7 types per (match, team): a bounded window.
    total = F.sum("n_sets").over(Window.partitionBy("match_id", "team"))
    return agg.withColumn("share", F.col("n_sets") / total)


def player_event_counts_named(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Touches per player and match with the player's roster name."""
    touches = (_player_code(events, codes.TOUCH).groupBy("match_id", "team", "jersey")
               .agg(F.count(F.lit(1)).alias("touches")))
    name = F.concat_ws(" ", text.strip("last_name"), text.strip("first_name"))
    names = (roster.groupBy("match_id", "team", "jersey")
                   .agg(F.min_by(name, F.col("line_no")).alias("name")))
    return touches.join(names, ["match_id", "team", "jersey"], "left")


def substitution_log(events: DataFrame) -> DataFrame:
    """Every scouted substitution: side, player in and player out."""
    return (events.filter(codes.matches("code", codes.SUBSTITUTION))
                  .select("match_id", "seq", codes.side_of("code").alias("team"), "set_no",
                          codes.two_digits("code", 3).alias("jersey_in"),
                          codes.two_digits("code", 6).alias("jersey_out")))


def double_sub_rows(events: DataFrame) -> DataFrame:
    """Double substitutions with the team's recorded rotations around them.

    A double substitution is a row where a team's lineup differs from the previous
    row's in exactly two positions three apart (1-4, 2-5, 3-6).  ``rot_before`` is the
    rotation on the previous row, and ``served.rot`` that on the next serve; ``served``
    is null if none follows.  ``events`` are cleaned events, best with their block tag."""
    recorded = [*LINEUP_HOME, *LINEUP_GUEST, "home_rot", "guest_rot"]
    serve = F.when(codes.matches("code", codes.SERVE), F.struct("home_rot", "guest_rot"))
    rows = events.select("match_id", "seq", *recorded, serve.alias("_serve"), *({BLOCK} & {*events.columns}))
    near = ordered_scan(rows, ["match_id"], "seq", prev={f"p_{c}": c for c in recorded},
                        bfill={"_next_serve": "_serve"})

    def side(team: str, cols: list[str], rot: str) -> Column:
        cur, old = F.array(*cols), F.array(*(f"p_{c}" for c in cols))
        diff = F.filter(F.sequence(F.lit(1), F.lit(6)), lambda i: F.get(cur, i - 1) != F.get(old, i - 1))
        a, b = F.get(diff, 0), F.get(diff, 1)
        double = ~F.exists(F.concat(cur, old), lambda x: x.isNull()) & (F.size(diff) == 2) & (b - a == 3)
        served = F.when(F.col("_next_serve").isNotNull(), F.struct(F.col(f"_next_serve.{rot}").alias("rot")))
        return F.when(double, F.struct(
            F.lit(team).alias("team"), a.alias("pos_a"), b.alias("pos_b"), F.get(old, a - 1).alias("out_a"),
            F.get(cur, a - 1).alias("in_a"), F.get(old, b - 1).alias("out_b"), F.get(cur, b - 1).alias("in_b"),
            F.col(f"p_{rot}").alias("rot_before"), served.alias("served")))

    sides = F.array(side(codes.HOME, LINEUP_HOME, "home_rot"), side(codes.GUEST, LINEUP_GUEST, "guest_rot"))
    return near.select("match_id", "seq", F.inline(F.array_compact(sides)))


def detect_double_subs(events: DataFrame) -> DataFrame:
    """Double substitutions: the two positions, and the players going out and coming in."""
    return double_sub_rows(events).drop("rot_before", "served")


def double_sub_convention_by_scout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How each scout records rotations after double substitutions: kept as they were,
    swapped to the opposite position, or otherwise."""
    rows = double_sub_rows(events).where("served is not null").join(catalog.select("match_id", "scouted_by"), "match_id")
    before, after = F.col("rot_before"), F.col("served.rot")
    kept, swapped = (F.coalesce(x, F.lit(False)) for x in (before == after, F.abs(before - after) == 3))
    return rows.groupBy("scouted_by").agg(
        F.count("*").alias("double_subs"), F.count_if(kept).alias("kept"), F.count_if(swapped).alias("swapped"),
        F.count_if(~kept & ~swapped).alias("other"))


def double_subs_by_competition(doubles: DataFrame, matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Double substitutions per competition and team.  ``matches`` lists the
    match ids that have event rows."""
    per_side = doubles.groupBy("match_id", F.col("team").alias("side")).agg(F.count(F.lit(1)).alias("n"))
    sides = _catalog_sides(catalog).join(matches, "match_id", "left_semi")
    out = (sides.join(per_side, ["match_id", "side"], "left")
                .groupBy("competition_id", "team_id")
                .agg(F.count(F.lit(1)).alias("matches"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("double_subs")))
    return out.withColumn("per_match", F.col("double_subs") / F.col("matches"))


def double_sub_payoff(events: DataFrame, doubles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of rallies that each team wins with its second setter and opposite on court, and without.

    ``events`` are filled and numbered by rally and set.  Within a set, a team's first, third
    and so on double substitution brings the second pair in, the others the first pair back.
    A change of lineup on a set's first row is none."""
    rows = events.select("match_id", F.col("set_index").cast("int").alias("set_index"), "seq")
    starts = rows.groupBy("match_id", "set_index").agg(F.min("seq").alias("seq"))
    made = doubles.select("match_id", "seq", "team").join(rows, ["match_id", "seq"]) \
        .join(starts, ["match_id", "set_index", "seq"], "left_anti")
    spans = rally_spans(events)
    rallies = rally_table(spans).join(spans.select("match_id", "rally", F.col("_serve_seq").alias("seq")),
                                      ["match_id", "rally"]).where("serve_team is not null and winner is not null")
    sides = rallies.select("match_id", "set_index", "seq", "serve_team", "winner",
                           F.explode(F.lit([codes.HOME, codes.GUEST])).alias("team"))
    served = sides.select("match_id", "set_index", "seq", "team", (F.col("serve_team") == F.col("team")).alias("serving"),
                          (F.col("winner") == F.col("team")).alias("won"))
    # A set is short, so its rows fit a window; the serve's own row counts too.
    so_far = Window.partitionBy("match_id", "set_index", "team").orderBy("seq")
    counted = served.unionByName(made, allowMissingColumns=True) \
        .withColumn("in_force", F.count_if(F.col("won").isNull()).over(so_far) % 2 == 1).where("won is not null")
    teams = _catalog_sides(catalog).withColumnRenamed("side", "team")
    return counted.join(teams, ["match_id", "team"]).groupBy("team_id", "in_force", "serving").agg(
        F.count("*").alias("rallies"), F.count_if("won").alias("won")).withColumn("rate", F.col("won") / F.col("rallies"))


def rally_firsts(team_events: DataFrame) -> DataFrame:
    """Per (match_id, team, rally): the rotation on the rally's first row and its set."""
    return (team_events.filter(F.col("rally").isNotNull())
                       .groupBy("match_id", "team", "rally")
                       .agg(F.min_by("rot", "seq").alias("rot"), F.min("set_index").alias("set_index")))


def rotation_sequence_errors(firsts: DataFrame) -> DataFrame:
    """Rallies whose first rotation neither equals the previous rally's nor is
    one less (1 goes to 6), within the same set."""
    prev = firsts.select("match_id", "team", (F.col("rally") + 1).alias("rally"),
                         F.col("rot").alias("prev_rot"), F.col("set_index").alias("prev_set"))
    j = firsts.join(prev, ["match_id", "team", "rally"])
    step = F.when(F.col("prev_rot") == 1, F.lit(6)).otherwise(F.col("prev_rot") - 1)
    return (j.filter((F.col("set_index") == F.col("prev_set")) & F.col("rot").isNotNull()
                     & F.col("prev_rot").isNotNull() & (F.col("rot") != F.col("prev_rot"))
                     & (F.col("rot") != step))
             .select("match_id", "team", "rally", "prev_rot", "rot"))


def rally_spans(events: DataFrame) -> DataFrame:
    """Per numbered rally: first and last seq, row count, elapsed seconds at both
    ends, first serving side, terminator code and set."""
    serve = codes.matches("code", codes.SERVE)
    return (events.filter(F.col("rally").isNotNull())
                  .groupBy("match_id", "rally")
                  .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                       F.count(F.lit(1)).alias("n_events"),
                       F.min_by("elapsed_s", "seq").alias("_e0"), F.max_by("elapsed_s", "seq").alias("_e1"),
                       F.min_by(codes.side_of("code"), F.when(serve, F.col("seq"))).alias("serve_team"),
                       F.min(F.when(serve, F.col("seq"))).alias("_serve_seq"),
                       F.max_by("code", F.when(F.col("is_end"), F.col("seq"))).alias("_term"),
                       F.min("set_index").alias("set_index")))


def rally_table(spans: DataFrame) -> DataFrame:
    winner, home, guest = codes.point_scores("_term")
    return spans.select("match_id", "rally", F.col("set_index").cast("int").alias("set_index"),
                        "first_seq", "last_seq", "n_events", "serve_team", winner.alias("winner"),
                        home.alias("home_score"), guest.alias("guest_score"),
                        (F.col("_e1") - F.col("_e0")).cast("int").alias("duration_s"))


def rally_duration_stats(spans: DataFrame) -> DataFrame:
    d = (F.col("_e1") - F.col("_e0"))
    return (spans.filter(codes.is_point("_term") & d.isNotNull())
                 .groupBy("match_id")
                 .agg(F.count(F.lit(1)).alias("n_rallies"), F.avg(d).alias("avg_duration_s"),
                      F.max(d).cast("int").alias("max_duration_s")))


def point_streaks(events: DataFrame) -> DataFrame:
    """Longest run of consecutive points per side and set, and the number of runs."""
    p = point_rows(events).select("match_id", "set_index", "seq", "winner")
    p = ordered_scan(p, ["match_id", "set_index"], "seq", prev={"_prev": "winner"})
    p = p.withColumn("_start", F.col("_prev").isNull() | (F.col("_prev") != F.col("winner")))
    p = ordered_scan(p, ["match_id", "set_index"], "seq", before={"_run": "_start"})
    runs = (p.withColumn("_run", F.col("_run") + F.col("_start").cast("long"))
             .groupBy("match_id", "set_index", "_run")
             .agg(F.first("winner").alias("team"), F.count(F.lit(1)).alias("length")))
    return runs.groupBy("match_id", "set_index", "team").agg(
        F.max("length").cast("int").alias("longest"), F.count(F.lit(1)).alias("runs"))


def roster_anomalies(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Setter count, jerseys listed twice and unrostered players on court, per match side."""
    r = roster.distinct()
    per_jersey = r.groupBy("match_id", "team", "jersey").agg(F.count(F.lit(1)).alias("lines"))
    roster_side = r.groupBy("match_id", "team").agg(
        F.count_distinct(F.when(F.col("role") == 5, F.col("jersey"))).alias("n_setters"))
    dups = per_jersey.groupBy("match_id", "team").agg(F.count_if(F.col("lines") > 1).alias("n_dup_jerseys"))
    # A side has 99 jersey numbers at most, so a match's sets stay small.
    seen = lambda cols: F.array_distinct(F.flatten(F.array(*(F.collect_set(c) for c in cols))))
    courts = events.groupBy("match_id").agg(seen(LINEUP_HOME).alias("home"), seen(LINEUP_GUEST).alias("guest"))
    on_court = courts.select("match_id", F.inline(F.array(
        F.struct(F.lit(codes.HOME).alias("team"), F.col("home").alias("jerseys")),
        F.struct(F.lit(codes.GUEST).alias("team"), F.col("guest").alias("jerseys"))))) \
        .select("match_id", "team", F.explode("jerseys").alias("jersey"))
    unrostered = (on_court.join(per_jersey, ["match_id", "team", "jersey"], "left_anti")
                          .groupBy("match_id", "team").agg(F.count(F.lit(1)).alias("n_unrostered")))
    sides = (r.select("match_id", "team")
              .unionByName(courts.select(
                  "match_id", F.explode(F.array(F.lit(codes.HOME), F.lit(codes.GUEST))).alias("team")))
              .distinct())
    out = (sides.join(roster_side, ["match_id", "team"], "left").join(dups, ["match_id", "team"], "left")
                .join(unrostered, ["match_id", "team"], "left")
                .fillna(0, ["n_setters", "n_dup_jerseys", "n_unrostered"]))
    return out.withColumn("ok", F.col("n_setters").between(1, 2) & (F.col("n_dup_jerseys") == 0)
                          & (F.col("n_unrostered") == 0)).select(
        "match_id", "team", F.col("n_setters").cast("long"), F.col("n_dup_jerseys").cast("long"),
        F.col("n_unrostered").cast("long"), "ok")


KNOWN_FORMS = [codes.GRADED_TOUCH, codes.ROTATION, codes.ASSIGNMENT, codes.POINT,
               codes.SUBSTITUTION, codes.MARKER]
TIMEOUT_CODES = ["*T", "aT"]


def unknown_code_report(events: DataFrame) -> DataFrame:
    """Codes that fit no known form (or are null), counted per match."""
    known = F.lit(False)
    for pattern in KNOWN_FORMS:
        known = known | codes.matches("code", pattern)
    known = known | F.coalesce(F.col("code").isin(*TIMEOUT_CODES), F.lit(False))
    return (events.filter(~known)
                  .groupBy("match_id", "code")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")))


def catalog_reconciliation(catalog: DataFrame, event_ids: DataFrame, roster_ids: DataFrame,
                           file_ids: DataFrame) -> DataFrame:
    """Where each match id appears: catalog, events, rosters, files."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("match_id").distinct().withColumn(name, F.lit(True))
    sources = {"in_catalog": catalog, "in_events": event_ids, "in_rosters": roster_ids,
               "in_files": file_ids}
    out = None
    for name, df in sources.items():
        f = flag(df, name)
        out = f if out is None else out.join(f, "match_id", "full")
    out = out.fillna(False, list(sources))
    return out.withColumn("complete", F.col("in_catalog") & (F.col("in_events") | F.col("in_files")))


def team_mismatch_rates(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of each team's rallies whose recorded rotation contradicts the setter."""
    per_side = (summary.filter(F.col("rally").isNotNull())
                       .groupBy("match_id", F.col("team").alias("side"))
                       .agg(F.count(F.lit(1)).alias("r"), F.count_if("has_mismatch").alias("s")))
    out = (per_side.join(_catalog_sides(catalog), ["match_id", "side"])
                   .groupBy("team_id").agg(F.sum("r").cast("long").alias("rallies"),
                                           F.sum("s").cast("long").alias("suspect")))
    return out.withColumn("rate", F.col("suspect") / F.col("rallies"))


def late_loaded_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matches with rows loaded more than seven days after the match started.

    The match start is attached through the scan's per-block table, so the
    event rows are not shuffled by match id."""
    start = catalog.select("match_id", F.coalesce(
        F.col("start_time"), F.col("match_date").cast("timestamp_ntz")).alias("_start"))
    e = ordered_scan(events.select("match_id", "seq", "loaded_at"), ["match_id"], "seq",
                     per_key=start.select("match_id", "_start"))
    late = F.col("loaded_at") > F.col("_start") + F.expr("INTERVAL 7 DAYS")
    agg = (e.filter(F.col("_start").isNotNull())
            .groupBy("match_id")
            .agg(F.count_if(late).alias("n_late"), F.count(F.lit(1)).alias("n_rows"),
                 F.min(F.when(late, F.col("seq"))).alias("first_late_seq")))
    return agg.filter(F.col("n_late") > 0)


def approx_distinct_codes_by_competition(events: DataFrame, catalog: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct codes per competition (all rows, exact text).

    Each match is reduced to one sketch before the catalog is joined."""
    per_match = events.filter(F.col("code").isNotNull()).groupBy("match_id").agg(
        F.hll_sketch_agg("code", lg_buckets).alias("sketch"))
    return (per_match.join(catalog.select("match_id", "competition_id"), "match_id")
                     .groupBy("competition_id")
                     .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_codes")))


def rally_length_quantiles(spans: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of events per rally, per competition."""
    q = F.percentile_approx("n_events", [0.5, 0.9, 0.99], accuracy)
    out = (spans.select("match_id", "n_events").join(catalog.select("match_id", "competition_id"), "match_id")
                .groupBy("competition_id").agg(q.alias("q")))
    return out.select("competition_id", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def top_serve_codes(events: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k most used serve stems ('S' with type and grade) per competition."""
    per_match = (events.filter(codes.matches("code", codes.SERVE))
                       .groupBy("match_id", F.substring("code", 4, 3).alias("stem"))
                       .agg(F.count(F.lit(1)).alias("n")))
    per_comp = (per_match.join(catalog.select("match_id", "competition_id"), "match_id")
                         .groupBy("competition_id", "stem").agg(F.sum("n").cast("long").alias("n_serves")))
    # At most 7 x 7 stems per competition: a bounded window.
    w = Window.partitionBy("competition_id").orderBy(F.col("n_serves").desc(), F.col("stem"))
    return (per_comp.withColumn("rank", F.row_number().over(w).cast("int"))
                    .filter(F.col("rank") <= k).select("competition_id", "rank", "stem", "n_serves"))


def setter_credit_changes(events: DataFrame, rewritten: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set codes that name each player before and after the repair, over catalogued matches.

    ``events`` are repaired events, ``rewritten`` the codes that the repair changed."""
    before = rewritten.select("match_id", "seq", "code_before", F.lit(True).alias("changed"))
    both = events.select("match_id", "seq", "code").join(before, ["match_id", "seq"], "left").select(
        "match_id", F.inline(F.array(
            F.struct(F.lit(0).alias("after"), F.when(F.col("changed"), F.col("code_before")).otherwise(F.col("code"))
                     .alias("code")),
            F.struct(F.lit(1).alias("after"), F.col("code").alias("code")))))
    named = codes.classify("code")
    sets = both.select("match_id", "after", named["kind"].alias("kind"), named["code_team"].alias("side"),
                       named["jersey"].alias("jersey")).where("kind = 'set'")
    return (sets.groupBy("match_id", "side", "jersey").agg(F.count_if(F.col("after") == 0).alias("before"),
                                                           F.count_if(F.col("after") == 1).alias("after"))
                .join(_catalog_sides(catalog), ["match_id", "side"]).groupBy("team_id", "jersey")
                .agg(F.sum("before").alias("sets_before"), F.sum("after").alias("sets_after")))


def attack_results_by_setter(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How attacks end off each player's sets, per team and rotation, over catalogued matches.

    An attack counts if the last touch before it in its rally is a set by its own team.
    ``events`` are repaired events with ``rally``."""
    touches = events.where(codes.matches("code", codes.TOUCH) & F.col("rally").isNotNull()) \
        .select("match_id", "rally", "seq", "code", "home_rot", "guest_rot")
    near = ordered_scan(touches, ["match_id", "rally"], "seq", prev={"before": "code"})
    side, grade, ball = codes.side_of("code"), F.substring("code", 6, 1), codes.classify("before")
    attacks = near.where(codes.matches("code", codes.ATTACK) & (ball["kind"] == "set") & (ball["code_team"] == side)) \
        .select("match_id", side.alias("side"), ball["jersey"].alias("jersey"), grade.alias("grade"),
                F.when(side == codes.HOME, F.col("home_rot")).otherwise(F.col("guest_rot")).alias("rot"))
    per_match = attacks.groupBy("match_id", "side", "jersey", "rot").agg(
        F.count("*").alias("attacks"), F.count_if(F.col("grade") == "#").alias("kills"),
        F.count_if(F.col("grade").isin("=", "/")).alias("errors"))
    totals = per_match.join(_catalog_sides(catalog), ["match_id", "side"]).groupBy("team_id", "jersey", "rot").agg(
        *(F.sum(name).alias(name) for name in ("attacks", "kills", "errors")))
    return totals.withColumn("efficiency", (F.col("kills") - F.col("errors")) / F.col("attacks"))


def with_restored_roles(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rosters, with missing roles filled from the team's other rosters where these tell them."""
    restored = restore_missing_roles(roster, catalog).select("match_id", "line_no", F.col("role").alias("restored"))
    return roster.distinct().join(restored, ["match_id", "line_no"], "left") \
        .withColumn("role", F.coalesce("role", "restored")).select(*roster.columns)


def restore_missing_roles(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every roster line without a role, with the role that the same player has most often.

    A player is a team's jersey and last name.  When two roles tie, no line gives one or
    the match isn't catalogued, the role stays null."""
    name = F.lower(text.strip("last_name"))
    lines = roster.distinct().withColumnRenamed("team", "side").join(_catalog_sides(catalog), ["match_id", "side"], "left")
    player = ["team_id", "jersey", "name"]
    given = lines.select("team_id", "jersey", name.alias("name"), "role").where("role is not null and team_id is not null")
    counts = given.groupBy(*player, "role").agg(F.count("*").alias("n"))
    # A player has a handful of roles at most.
    best = counts.groupBy(*player).agg(F.sort_array(F.collect_list(F.struct("n", "role")), asc=False).alias("roles"))
    first, second = F.get("roles", 0), F.get("roles", 1)
    clear = best.where(second.isNull() | (first["n"] > second["n"])).select(
        *player, first["role"].alias("restored"), first["n"].alias("n"))
    return (lines.where("role is null").withColumn("name", name).join(clear, player, "left")
                 .select("match_id", "line_no", F.col("side").alias("team"), "jersey", F.col("restored").alias("role"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n_lines")))
