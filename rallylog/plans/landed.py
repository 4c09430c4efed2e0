"""Jobs over the landed event and roster tables.

Each function takes a session and the folder holding the landed Parquet
tables (``scout_events``, ``roster_players``, ``match_catalog``,
``scout_files``) and returns a lazy DataFrame; the jobs that must leave a
table behind write it under the session's shared checkpoint folder first and
return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.operators import events as ev
from rallylog.operators import plan as pl
from rallylog.operators import rallies as ra
from rallylog.operators import repair as rp
from rallylog.operators import setters as st
from rallylog.operators import stats as sx
from rallylog.plans import repair as job
from rallylog.schemas import EVENTS, EVENT_COLUMNS, LINEUP, REPAIR_COLUMNS
from rallylog.session import fresh_folder, materialize
from rallylog.sources import files as fs
from rallylog.sources import sinks
from rallylog.sources import tables as tb
from rallylog.sources.releases import Releases


def _latest(spark: SparkSession, d: str) -> DataFrame:
    return ev.latest_events(tb.scout_events(spark, d))


def merge_event_reloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated events: the current version of each (match_id, seq), merged into a
    table that lasts.  Merging any part of the input again changes nothing."""
    curated = Releases(spark, fresh_folder(spark, "curated_events"))
    merge_events(tb.scout_events(spark, tables_dir), curated)
    return curated.rows("events", EVENTS)


def merge_events(arrivals: DataFrame, curated: Releases,
                 derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Merge landed event rows into the curated ``events`` of the matches that they touch.

    Per (match_id, seq), the row with the greatest ``loaded_at`` stays.  ``derived`` names
    further tables, each worked out from these matches' events and released with them."""
    touched = arrivals.select("match_id").distinct()
    current = curated.rows("events", EVENTS, touched)
    merged = materialize(ev.latest_events(current.unionByName(arrivals.select(*EVENT_COLUMNS))).select(*EVENT_COLUMNS))
    curated.publish(touched, {"events": merged} | {name: work_out(merged) for name, work_out in (derived or {}).items()})


def clean_scout_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned event table, written partitioned by match."""
    cleaned = ev.clean_events(tb.scout_events(spark, tables_dir))
    path = fresh_folder(spark, "clean_events")
    sinks.write_by_match(cleaned, path)
    return sinks.read_by_match(spark, path, EVENTS)


def _filled(spark: SparkSession, d: str) -> DataFrame:
    return ev.scan_events(_latest(spark, d), fill=True)


def backfill_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineups filled from the nearest later row that records them."""
    latest = _latest(spark, tables_dir)
    return ev.scan_events(latest, fill=True).select("match_id", "seq", *LINEUP)


def fill_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filled(spark, tables_dir).select("match_id", "seq", "elapsed_s")


def fill_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filled(spark, tables_dir).select("match_id", "seq", "home_rot", "guest_rot")


def add_timecode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.add_timecode(_filled(spark, tables_dir)).select(
        "match_id", "seq", "elapsed_s", "elapsed", "timecode")


def assign_rallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = ev.segment_events(tb.scout_events(spark, tables_dir), fill=False)
    return seg.select("match_id", "seq", "code", "is_end", "rally")


def count_rallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.count_rallies(_latest(spark, tables_dir))


def classify_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classify_codes(_latest(spark, tables_dir)).select(
        "match_id", "seq", "code", "kind", "code_team", "jersey", "position", "skill_type", "grade")


def render_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.render_line(_latest(spark, tables_dir)).select("match_id", "seq", "line")


def validate_scout_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrepairable matches and why, written as the rejects table that
    downstream jobs anti-join against."""
    rejects = ev.validate_events(_latest(spark, tables_dir))
    path = fresh_folder(spark, "event_rejects")
    sinks.write_table(rejects, path)
    return spark.read.parquet(path).select("match_id", "reason")


def _prepared(spark: SparkSession, d: str, checkpoint: bool = False) -> job.Prepared:
    return job.prepare(tb.scout_events(spark, d), tb.roster_players(spark, d), checkpoint=checkpoint)


def unpivot_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = ev.segment_events(tb.scout_events(spark, tables_dir))
    return st.unpivot_teams(seg).select("match_id", "seq", "team", "prefix", "rally", "code",
                                        "elapsed_s", "rot", "lineup")


def locate_setter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).team_events.select("match_id", "seq", "team", "rot", "setter_pos")


def find_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    te = _prepared(spark, tables_dir).team_events
    return te.filter(st.mismatch()).select("match_id", "seq", "team", "rally", "code", "rot", "setter_pos")


def suspect_rallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _prepared(spark, tables_dir).summary
    return s.filter("has_mismatch").select("match_id", "team", "rally", "n_mismatches")


def summarize_rallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _prepared(spark, tables_dir).summary
    return s.filter(F.col("rally").isNotNull()).select(
        "match_id", "team", "rally", "n_events", "has_mismatch", "first_setter_pos", "has_marker",
        "n_serves", F.col("serve.seq").alias("serve_seq"), "n_rotation_codes", "n_assignments")


def rallies_without_setter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ra.rallies_without_setter(_prepared(spark, tables_dir).summary, _latest(spark, tables_dir))


def find_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ra.find_stops(_prepared(spark, tables_dir).summary)


def resolve_setters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ra.resolve_setters(_prepared(spark, tables_dir).summary)


def plan_rotation_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every team rally, and each repair's rotations, setters and interval."""
    plan = pl.plan_repairs(_prepared(spark, tables_dir, checkpoint=True).summary)
    return plan.select("match_id", "team", "rally", "status", "old_rot", "new_rot", "old_setter",
                       "new_setter", "serve_seq", "start_seq", "end_seq", "carried")


def find_wrong_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rallies recorded with the wrong rotation after a double substitution, and the right one."""
    plan = pl.plan_repairs(_prepared(spark, tables_dir, checkpoint=True).summary)
    return job.wrong_rotations(plan)


def _repair(spark: SparkSession, d: str, with_files: bool = False,
            columns: list[str] = REPAIR_COLUMNS) -> job.RepairResult:
    file_rejects = fs.file_rejects(tb.scout_files(spark, d)) if with_files else None
    return job.repair_tables(tb.scout_events(spark, d).select(*columns), tb.roster_players(spark, d), file_rejects)


def attach_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned repair with the roster names of its old and new setter."""
    p = _prepared(spark, tables_dir, checkpoint=True)
    plan = pl.repairs(pl.plan_repairs(p.summary))
    names = st.player_names(tb.roster_players(spark, tables_dir).distinct())
    old = names.select("match_id", "team", F.col("jersey").alias("old_setter"), F.col("name").alias("old_name"))
    new = names.select("match_id", "team", F.col("jersey").alias("new_setter"), F.col("name").alias("new_name"))
    return (plan.join(old, ["match_id", "team", "old_setter"], "left")
                .join(new, ["match_id", "team", "new_setter"], "left")
                .select("match_id", "team", "rally", "old_setter", "old_name", "new_setter", "new_name"))


def apply_rotation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded rotations after the repair intervals are applied (accepted matches)."""
    r = _repair(spark, tables_dir)
    return r.events.select("match_id", "seq", "home_rot", "guest_rot")


def rewrite_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes rewritten by repairs: anchors, assignments and set codes."""
    return _repair(spark, tables_dir).codes


def build_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repair(spark, tables_dir).audit.select(*rp.AUDIT_COLUMNS)


def order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repair(spark, tables_dir).audit.select(
        "match_id", "entry_no", "timecode", "code", "rally", "notes", "team", "kind")


def reject_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches that cannot be repaired, with every reason (rows, plan and files)."""
    return _repair(spark, tables_dir, with_files=True).rejects


def list_repair_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repair(spark, tables_dir).changes


def repair_scout_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole repair: repaired events, change log, rejected matches and changed values.

    Each is written as a table of its own.  The result shows all four: ``output`` names
    the table, and ``row`` holds one of its rows as JSON."""
    repair, root = _repair(spark, tables_dir, columns=EVENT_COLUMNS), fresh_folder(spark, "repair")
    outputs = []
    for name in ("events", "audit", "rejects", "changes"):
        sinks.write_table(getattr(repair, name), f"{root}/{name}")
        table = spark.read.parquet(f"{root}/{name}")
        outputs.append(table.select(F.lit(name).alias("output"), "match_id", F.to_json(F.struct("*")).alias("row")))
    return reduce(DataFrame.unionByName, outputs)


def rallies_left_to_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A work list for scouts: rallies that are still wrong after the repair, and why."""
    return job.rallies_left_to_fix(_repair(spark, tables_dir), tb.roster_players(spark, tables_dir))


def repair_with_restored_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired events of all matches, with rosters whose missing roles are restored first, so
    that unmarked setters leave no wrong rotation behind.

    The change log and the matches that can't be repaired are written beside the events."""
    roster = sx.with_restored_roles(tb.roster_players(spark, tables_dir), tb.match_catalog(spark, tables_dir))
    repair = job.repair_tables(tb.scout_events(spark, tables_dir), roster)
    root = fresh_folder(spark, "restored_repair")
    for name in ("events", "audit", "rejects"):
        sinks.write_table(getattr(repair, name), f"{root}/{name}")
    return spark.read.schema(EVENTS).parquet(f"{root}/events")


def select_setters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.select_setters(tb.roster_players(spark, tables_dir))


def label_setters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.label_setters(st.select_setters(tb.roster_players(spark, tables_dir))).select(
        "match_id", "line_no", "team", "jersey", "label")


def predict_setter_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted setter position of every rally of teams whose roster marks no
    setter, from a model learned on rallies with a rostered setter on court."""
    from rallylog.operators import predict as pr
    roster = tb.roster_players(spark, tables_dir)
    p = job.prepare(tb.scout_events(spark, tables_dir), roster, checkpoint=False)
    features = pr.rally_features(p.team_events)
    model = pr.train(features)
    with_setter = st.select_setters(roster).select("match_id", "team").distinct()
    lacking = features.join(with_setter, ["match_id", "team"], "left_anti")
    return pr.predict(lacking, model).select("match_id", "team", "rally", "rot", "set_pos",
                                             "predicted_pos", "confidence")
