"""Apply a repair plan to events, and build the audit log, rejects and changes.

A repair of team T in rally j rewrites, inside rally j:

* the anchor code ``Tz{old_rot}`` (whatever follows) to ``Tz{new_rot}``;
* the setter-assignment code ``TP...``, if any, to ``TP{new_setter}``;
* every set code of T by ``old_setter`` to name ``new_setter`` (two digits);

and sets T's recorded rotation to ``new_rot`` from the anchor to the end of
rally j and on into rally j+1 up to (not including) its stop.

The plan is turned into one small row per affected (match_id, rally) and
joined to the events on (match_id, rally): rally numbers spread a long match
evenly, and Spark's adaptive execution broadcasts the small side when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylog.functions import codes
from rallylog.operators.events import add_timecode
from rallylog.operators.plan import repairs
from rallylog.operators.rallies import serve_codes
from rallylog.session import materialize

SALT_BUCKETS = 4096


def rally_join_key(rally: Column, seq: Column) -> Column:
    """Join key for a rally: the rally number, or a negative salt for the open
    tail after the last terminator (which no repair touches), so a long tail
    is spread over many partitions instead of one."""
    return F.coalesce(rally.cast("long"), -1 - F.pmod(seq, F.lit(SALT_BUCKETS)).cast("long"))


def rally_edits(plan: DataFrame) -> DataFrame:
    """One row per (match_id, rally) touched by a repair, with each team's edits.

    For team t (columns ``_e{t}_...``): ``from_seq``/``rot``: rows at or after
    the anchor get the new rotation; ``until_seq``/``carry_rot``: rows before
    the stop get the previous rally's new rotation; ``anchor_seq``,
    ``assign_seq``: rows to rewrite; ``old_setter``/``new_setter``: jerseys for
    the set-code rewrite.
    """
    rep = repairs(plan)
    own = rep.select("match_id", "team", "rally",
                     F.col("start_seq").alias("from_seq"), F.col("new_rot").alias("rot"),
                     F.col("start_seq").alias("anchor_seq"), F.col("assignment_seq").alias("assign_seq"),
                     F.col("old_setter").alias("old_setter"), F.col("new_setter").alias("new_setter"),
                     F.lit(None).cast("int").alias("until_seq"), F.lit(None).cast("int").alias("carry_rot"))
    nxt = rep.select("match_id", "team", (F.col("rally") + 1).alias("rally"),
                     F.lit(None).cast("int").alias("from_seq"), F.lit(None).cast("int").alias("rot"),
                     F.lit(None).cast("int").alias("anchor_seq"), F.lit(None).cast("int").alias("assign_seq"),
                     F.lit(None).cast("int").alias("old_setter"), F.lit(None).cast("int").alias("new_setter"),
                     F.col("end_seq").alias("until_seq"), F.col("new_rot").alias("carry_rot"))
    pieces = own.unionByName(nxt)
    aggs = []
    for team in (codes.HOME, codes.GUEST):
        t = F.col("team") == team
        for field in ("from_seq", "rot", "anchor_seq", "assign_seq", "old_setter",
                      "new_setter", "until_seq", "carry_rot"):
            aggs.append(F.max(F.when(t, F.col(field))).alias(f"_e{team}_{field}"))
    return (pieces.groupBy("match_id", "rally").agg(*aggs)
                  .withColumn("_rkey", F.col("rally").cast("long")).drop("rally"))


def _team_rewrite(team: str, replace_all: bool) -> tuple[Column, Column, Column]:
    """(new rotation, new code, rewrite kind) for one team's edits on a row."""
    p = codes.PREFIX[team]
    seq, code = F.col("seq"), F.col("code")

    def c(field: str) -> Column:
        return F.col(f"_e{team}_{field}")

    rot_col = "home_rot" if team == codes.HOME else "guest_rot"
    new_rot = (F.when(seq >= c("from_seq"), c("rot"))
                .when(seq < c("until_seq"), c("carry_rot"))
                .otherwise(F.col(rot_col)))
    old2 = F.format_string("%02d", c("old_setter"))
    new2 = F.format_string("%02d", c("new_setter"))
    is_set = (codes.matches(code, codes.SET) & (F.substring(code, 1, 1) == p)
              & (F.substring(code, 2, 2) == old2) & c("old_setter").isNotNull())
    set_code = (F.replace(code, old2, new2) if replace_all
                else F.concat(F.lit(p), new2, F.substr(code, F.lit(4))))
    kind = (F.when(seq == c("anchor_seq"), F.lit("rotation"))
             .when(seq == c("assign_seq"), F.lit("assignment"))
             .when(is_set & c("new_setter").isNotNull(), F.lit("set_code")))
    new_code = (F.when(kind == "rotation", F.concat(F.lit(p + "z"), c("rot").cast("string")))
                 .when(kind == "assignment", F.concat(F.lit(p + "P"), c("new_setter").cast("string")))
                 .when(kind == "set_code", set_code))
    return new_rot, new_code, kind


def apply_repairs(events: DataFrame, plan: DataFrame, replace_all: bool = False) -> DataFrame:
    """Repaired events: ``code``, ``home_rot`` and ``guest_rot`` rewritten, with the
    values before in ``code_before``, ``home_rot_before``, ``guest_rot_before`` and
    the kind of code rewrite in ``rewrite`` and its team in ``rewrite_team``.

    ``events`` are cleaned events with ``rally``; ``replace_all`` replaces the old
    setter's digits everywhere in a set code rather than only its jersey."""
    # Once written, their size is known: if it is small, the events needn't be shuffled to meet them.
    edits = materialize(rally_edits(plan))
    keyed = events.withColumn("_rkey", rally_join_key(F.col("rally"), F.col("seq")))
    j = keyed.join(edits, ["match_id", "_rkey"], "left")
    h_rot, h_code, h_kind = _team_rewrite(codes.HOME, replace_all)
    g_rot, g_code, g_kind = _team_rewrite(codes.GUEST, replace_all)
    j = j.withColumns({
        "code_before": F.col("code"), "home_rot_before": F.col("home_rot"),
        "guest_rot_before": F.col("guest_rot"),
        "rewrite": F.coalesce(h_kind, g_kind),
        "rewrite_team": F.when(h_kind.isNotNull(), F.lit(codes.HOME))
                         .when(g_kind.isNotNull(), F.lit(codes.GUEST)),
        "_new_code": F.coalesce(h_code, g_code, F.col("code")),
        "_h_rot": h_rot, "_g_rot": g_rot})
    j = j.withColumns({"code": F.col("_new_code"), "home_rot": F.col("_h_rot"),
                       "guest_rot": F.col("_g_rot")})
    return j.drop("_rkey", "_new_code", "_h_rot", "_g_rot",
                  *[c for c in edits.columns if c.startswith("_e")])


def list_changes(repaired: DataFrame) -> DataFrame:
    """(match_id, seq, column, before, after) for every changed value."""
    def s(name: str) -> Column:
        return F.col(name).cast("string")

    cells = F.array(
        F.struct(F.lit("code").alias("column"), s("code_before").alias("before"), s("code").alias("after")),
        F.struct(F.lit("home_rot").alias("column"), s("home_rot_before").alias("before"),
                 s("home_rot").alias("after")),
        F.struct(F.lit("guest_rot").alias("column"), s("guest_rot_before").alias("before"),
                 s("guest_rot").alias("after")))
    return (repaired.select("match_id", "seq", F.inline(cells))
                    .filter(~F.col("before").eqNullSafe(F.col("after"))))


KIND_ORDER = ["heading", "setter", "rally_count", "no_setter", "rotation_before",
              "rotation_after", "assignment", "set_code"]
AUDIT_COLUMNS = ["match_id", "kind", "timecode", "code", "rally", "notes", "team", "seq", "line_no"]


def build_audit(labels: DataFrame, rally_counts: DataFrame, plan: DataFrame,
                names: DataFrame, repaired: DataFrame) -> DataFrame:
    """Each match's change log as rows.

    ``labels``: labelled setters; ``rally_counts``: (match_id, n_rallies);
    ``plan``: the repair plan; ``names``: (match_id, team, jersey, name);
    ``repaired``: repaired events carrying ``rewrite`` and ``code_before``; matches
    without any have no entries for their rallies.
    """
    zero = F.lit("00:00:00")
    none = F.lit(None).cast("string")
    nint = F.lit(None).cast("int")
    matches = rally_counts.select("match_id")
    headings = matches.select("match_id", F.inline(F.array(
        F.struct(F.lit("home").alias("team"), F.lit("Home Setters").alias("notes")),
        F.struct(F.lit("guest").alias("team"), F.lit("Guest Setters").alias("notes")))))
    headings = headings.select("match_id", F.lit("heading").alias("kind"), zero.alias("timecode"),
                               none.alias("code"), F.lit(0).alias("rally"), "notes", "team",
                               nint.alias("seq"), nint.alias("line_no"))
    setters = labels.select("match_id", F.lit("setter").alias("kind"), zero.alias("timecode"),
                            none.alias("code"), F.lit(0).alias("rally"), F.col("label").alias("notes"),
                            "team", nint.alias("seq"), "line_no")
    counts = rally_counts.select("match_id", F.lit("rally_count").alias("kind"), zero.alias("timecode"),
                                 none.alias("code"), F.lit(0).alias("rally"),
                                 F.format_string("Number of rallies: %d", F.col("n_rallies")).alias("notes"),
                                 none.alias("team"), nint.alias("seq"), nint.alias("line_no"))
    unset = (F.col("status") == "no_setter") & (F.col("n_serves") == 1)
    listed = plan.filter(unset | (F.col("status") == "repair")).join(
        serve_codes(repaired, "code_before"), ["match_id", "serve_seq"])
    timed = add_timecode(listed.withColumn("elapsed_s", F.col("serve_elapsed_s")))
    no_setter = timed.filter(unset).select(
        "match_id", F.lit("no_setter").alias("kind"), "timecode", F.col("serve_code").alias("code"),
        "rally", F.lit("No setter found").alias("notes"), "team", F.col("serve_seq").alias("seq"),
        nint.alias("line_no"))
    rep = repairs(timed)
    old_n = names.select("match_id", "team", F.col("jersey").alias("old_setter"), F.col("name").alias("old_name"))
    new_n = names.select("match_id", "team", F.col("jersey").alias("new_setter"), F.col("name").alias("new_name"))
    rep = (rep.join(old_n, ["match_id", "team", "old_setter"], "left")
              .join(new_n, ["match_id", "team", "new_setter"], "left"))
    team_title = F.initcap(F.col("team"))
    before = rep.select("match_id", F.lit("rotation_before").alias("kind"), "timecode",
                        F.col("serve_code").alias("code"), "rally",
                        F.trim(F.format_string("%s rotation: %d, Setter: %d %s", team_title, F.col("old_rot"),
                                               F.col("old_setter"), F.coalesce(F.col("old_name"), F.lit("")))
                               ).alias("notes"),
                        "team", F.col("serve_seq").alias("seq"), nint.alias("line_no"))
    after = rep.select("match_id", F.lit("rotation_after").alias("kind"), "timecode",
                       F.col("serve_code").alias("code"), "rally",
                       F.trim(F.format_string("Change %s rotation to: %d, Setter: %d %s", F.col("team"),
                                              F.col("new_rot"), F.col("new_setter"),
                                              F.coalesce(F.col("new_name"), F.lit("")))).alias("notes"),
                       "team", F.col("serve_seq").alias("seq"), nint.alias("line_no"))
    rewritten = add_timecode(repaired.filter(F.col("rewrite").isin("assignment", "set_code")))
    assign = rewritten.filter(F.col("rewrite") == "assignment").select(
        "match_id", F.lit("assignment").alias("kind"), "timecode", "code", "rally",
        F.format_string("Changed setter assignment code from %s to %s", F.col("code_before"),
                        F.col("code")).alias("notes"),
        F.col("rewrite_team").alias("team"), "seq", nint.alias("line_no"))
    set_codes = rewritten.filter(F.col("rewrite") == "set_code").select(
        "match_id", F.lit("set_code").alias("kind"), "timecode", F.col("code_before").alias("code"), "rally",
        F.format_string("Changed setter number to %s", F.col("code")).alias("notes"),
        F.col("rewrite_team").alias("team"), "seq", nint.alias("line_no"))
    parts = [headings, setters, counts, no_setter, before, after, assign, set_codes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*AUDIT_COLUMNS)


def order_audit(audit: DataFrame) -> DataFrame:
    """Number each match's entries (``entry_no`` from 0) by timecode, then team
    (home, guest, none), rally, entry kind, and event or roster order.

    Entries are numbered inside each (match, timecode) group, and each group's
    offset is the running count of entries at earlier timecodes of the match.
    A timecode is one second of a 24-hour clock, so no group holds more than
    that second's entries, however long the match's log."""
    kind_rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    team_rank = F.when(F.col("team") == "home", 0).when(F.col("team") == "guest", 1).otherwise(2)
    ranked = audit.withColumn("_tc", F.coalesce(F.col("timecode"), F.lit("~")))
    local = Window.partitionBy("match_id", "_tc").orderBy(
        team_rank, F.col("rally").asc_nulls_last(), kind_rank,
        F.coalesce(F.col("seq"), F.col("line_no")), F.col("notes"))
    ranked = ranked.withColumn("_local", F.row_number().over(local) - 1)
    groups = ranked.groupBy("match_id", "_tc").agg(F.count(F.lit(1)).alias("_n"))
    offsets = groups.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy("match_id").orderBy("_tc")
              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    return (ranked.join(offsets, ["match_id", "_tc"], "left")
                  .withColumn("entry_no", (F.col("_offset") + F.col("_local")).cast("int"))
                  .drop("_tc", "_local", "_offset"))
