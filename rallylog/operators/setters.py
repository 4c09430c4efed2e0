"""Rosters and setters: who sets for each team, and where the setter stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.functions import codes, text
from rallylog.schemas import LINEUP_GUEST, LINEUP_HOME, ROSTER_COLUMNS, SETTER_ROLE


def select_setters(roster: DataFrame, role: int = SETTER_ROLE) -> DataFrame:
    """Roster lines whose role is the setter role; exact repeated lines count once."""
    return roster.select(*ROSTER_COLUMNS).distinct().filter(F.col("role") == role)


def label_setters(setters: DataFrame) -> DataFrame:
    """Add ``label``: '#jersey Last First (Nickname)', each name part stripped
    and title-cased, a missing part written as empty text."""
    label = F.format_string(
        "#%s %s %s (%s)", F.col("jersey").cast("string"),
        text.display_name_part("last_name"), text.display_name_part("first_name"),
        text.display_name_part("nickname"))
    return setters.withColumn("label", label)


def setter_sets(setters: DataFrame) -> DataFrame:
    """One row per match: the distinct setter jerseys of each team.

    A set holds at most one entry per jersey number, so its size is bounded
    by the number of distinct jerseys, not by the match's length."""
    return setters.groupBy("match_id").agg(
        F.collect_set(F.when(F.col("team") == codes.HOME, F.col("jersey"))).alias("home_setters"),
        F.collect_set(F.when(F.col("team") == codes.GUEST, F.col("jersey"))).alias("guest_setters"))


def setter_position(lineup_cols: list[str], setters: Column | str) -> Column:
    """Highest court position (1-6) whose jersey is a rostered setter, else 0."""
    s = F.col(setters) if isinstance(setters, str) else setters
    hits = [F.when(F.array_contains(s, F.col(c)), F.lit(i + 1)) for i, c in enumerate(lineup_cols)]
    return F.coalesce(F.greatest(*hits), F.lit(0))


def locate_setters(events: DataFrame) -> DataFrame:
    """Add ``home_setter_pos`` and ``guest_setter_pos`` to events carrying the
    ``home_setters``/``guest_setters`` jersey sets (null sets find no setter)."""
    return events.withColumns({
        "home_setter_pos": setter_position(LINEUP_HOME, "home_setters"),
        "guest_setter_pos": setter_position(LINEUP_GUEST, "guest_setters"),
    })


def unpivot_teams(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per event and team: ``team``, ``prefix``, ``rot`` and ``lineup``
    of that team, plus ``setter_pos`` when the events carry setter positions.

    Runs row by row (a generator), so it keeps the input's partitioning."""
    keep = [c for c in ["match_id", "seq", "rally", "code", "elapsed_s", "set_index", "is_end",
                        "_blk", *(extra or [])] if c in events.columns]
    has_pos = "home_setter_pos" in events.columns

    def side(team: str, rot: str, cols: list[str], pos: str) -> Column:
        fields = [F.lit(team).alias("team"), F.lit(codes.PREFIX[team]).alias("prefix"),
                  F.col(rot).alias("rot"), F.array(*[F.col(c) for c in cols]).alias("lineup")]
        if has_pos:
            fields.append(F.col(pos).alias("setter_pos"))
        return F.struct(*fields)

    both = F.array(side(codes.HOME, "home_rot", LINEUP_HOME, "home_setter_pos"),
                   side(codes.GUEST, "guest_rot", LINEUP_GUEST, "guest_setter_pos"))
    return events.select(*keep, F.inline(both))


def mismatch(rot: str = "rot", position: str = "setter_pos") -> Column:
    """The recorded rotation contradicts the setter's position (a null rotation
    always does, and so does a missing setter)."""
    return F.col(rot).isNull() | (F.col(position) != F.col(rot))


def player_names(roster: DataFrame) -> DataFrame:
    """One name per (match_id, team, jersey): 'last first (nickname)' in the
    roster's own casing, from the lowest roster line of that jersey."""
    parts = F.concat_ws(" ", F.col("last_name"), F.col("first_name"),
                        F.when(F.col("nickname").isNotNull(), F.format_string("(%s)", F.col("nickname"))))
    return (roster.groupBy("match_id", "team", "jersey")
                  .agg(F.min_by(text.strip(parts), F.col("line_no")).alias("name")))
