"""Event-table operators: current versions, gap filling, rallies and sets.

All per-match ordered work runs through :func:`ordered.ordered_scan`, so a
match of any length is split over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.functions import codes
from rallylog.operators.ordered import latest_per_key, ordered_scan
from rallylog.schemas import BODY_COLUMNS, EVENT_COLUMNS, LINEUP

KEY = ["match_id"]
ORDER = "seq"


def latest_events(events: DataFrame) -> DataFrame:
    """The current version of each (match_id, seq): the row with the greatest
    ``loaded_at``.  Exact repeats count once and a later re-send replaces an
    earlier row whatever its content.  Keeps the internal block tag."""
    return latest_per_key(events, KEY, ORDER, "loaded_at")


def scan_events(latest: DataFrame, *, fill: bool = True, rallies: bool = False,
                sets: bool = False, per_match: DataFrame | None = None) -> DataFrame:
    """Fill gaps and number rallies and sets of current event rows in one scan.

    * ``fill``: lineups (h1..h6, g1..g6) take the nearest later non-null value;
      ``elapsed_s`` the nearest earlier one; rotations treat 0 as missing and
      take the nearest earlier value that is neither null nor 0.
    * ``rallies``: ``is_end`` marks terminators (point or set-end codes at the
      start of the code); ``rally`` counts terminators before the row and is
      null after the match's last terminator.
    * ``sets``: ``set_index`` counts set-end codes before the row.
    * ``per_match``: one row per match_id whose columns are attached to every row.
    """
    df = latest
    ffill, bfill, before, totals = {}, {}, {}, {}
    if fill:
        df = df.withColumns({"_hr": F.nullif(F.col("home_rot"), F.lit(0)),
                             "_gr": F.nullif(F.col("guest_rot"), F.lit(0))})
        ffill = {"elapsed_s": "elapsed_s", "home_rot": "_hr", "guest_rot": "_gr"}
        bfill = {c: c for c in LINEUP}
    if rallies:
        df = df.withColumn("is_end", codes.is_terminator("code"))
        before["rally"] = "is_end"
        totals["_n_ends"] = "is_end"
    if sets:
        df = df.withColumn("_is_set_end", codes.is_set_end("code"))
        before["set_index"] = "_is_set_end"
    out = ordered_scan(df, KEY, ORDER, ffill=ffill, bfill=bfill, before=before,
                       totals=totals, per_key=per_match, keep_block=True)
    casts = {}
    if rallies:
        casts["rally"] = F.when(F.col("rally") < F.col("_n_ends"), F.col("rally")).cast("int")
    if sets:
        casts["set_index"] = F.col("set_index").cast("int")
    out = out.withColumns(casts) if casts else out
    return out.drop("_hr", "_gr", "_n_ends", "_is_set_end")


def clean_events(events: DataFrame) -> DataFrame:
    """The cleaned event table the repair works on, one row per (match_id, seq)."""
    return scan_events(latest_events(events)).select(*EVENT_COLUMNS)


def segment_events(events: DataFrame, *, fill: bool = True, sets: bool = False,
                   per_match: DataFrame | None = None) -> DataFrame:
    """Current, optionally cleaned, events with ``is_end`` and ``rally``
    (and ``set_index``); keeps the block tag for later scans."""
    return scan_events(latest_events(events), fill=fill, rallies=True, sets=sets,
                       per_match=per_match)


def add_timecode(df: DataFrame) -> DataFrame:
    """``elapsed`` as a day-time interval and ``timecode`` as HH:MM:SS of the
    elapsed seconds modulo one day (so it wraps at 24 hours)."""
    s = F.pmod(F.col("elapsed_s"), F.lit(86400))
    return df.withColumns({
        "elapsed": F.make_dt_interval(secs=F.col("elapsed_s").cast("decimal(18,6)")),
        "timecode": F.when(F.col("elapsed_s").isNotNull(), F.format_string(
            "%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"),
            (s % 60).cast("int"))),
    })


def classify_codes(df: DataFrame) -> DataFrame:
    """Tag each code with its kind and parts (team, jersey, position, type, grade)."""
    return df.withColumns(codes.classify("code"))


def render_line(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``line``: the 27 body fields joined with ';', nulls written as nothing,
    strings exactly as stored."""
    cols = columns or BODY_COLUMNS
    return df.withColumn("line", F.concat_ws(
        ";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]))


def count_rallies(latest: DataFrame) -> DataFrame:
    """Rallies per match as implied by terminator forms found anywhere in codes."""
    return (latest.groupBy("match_id")
                  .agg(F.sum(codes.terminator_count("code")).cast("long").alias("n_rallies")))


def lacks_values() -> Column:
    """The row as recorded has no code or lacks a rotation."""
    return F.col("code").isNull() | F.col("home_rot").isNull() | F.col("guest_rot").isNull()


def validate_events(events: DataFrame) -> DataFrame:
    """Matches that cannot be repaired, one row per (match_id, reason).

    ``bad_row``: a null code or rotation.  ``unfillable``: with rotation 0 as
    missing, the first row lacks a rotation or elapsed seconds, or the last row
    lacks a lineup value.  ``bad_terminator``: terminator forms counted anywhere
    in codes differ from the codes that start with one.

    ``events`` are current events, or cleaned ones whose column ``bad_row`` says which
    rows lacked values: filling changes neither end of a match.
    """
    bad_row = F.col("bad_row") if "bad_row" in events.columns else lacks_values()
    missing = lambda *columns: reduce(Column.__or__, [F.col(c).isNull() for c in columns])
    no_start = missing("elapsed_s") | F.nullif("home_rot", F.lit(0)).isNull() | F.nullif("guest_rot", F.lit(0)).isNull()
    per_match = events.groupBy("match_id").agg(
        F.bool_or(bad_row).alias("bad_row"),
        (F.min_by(no_start, "seq") | F.max_by(missing(*LINEUP), "seq")).alias("unfillable"),
        F.sum(codes.terminator_count("code")).alias("n_anywhere"),
        F.count_if(codes.is_terminator("code")).alias("n_start"))
    reasons = F.array(
        F.when(F.col("bad_row"), F.lit("bad_row")),
        F.when(F.col("unfillable"), F.lit("unfillable")),
        F.when(F.col("n_anywhere") != F.col("n_start"), F.lit("bad_terminator")))
    return (per_match.select("match_id", F.explode(F.array_compact(reasons)).alias("reason")))
