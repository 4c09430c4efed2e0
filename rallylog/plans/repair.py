"""The whole repair of landed event and roster tables, as one lazy plan.

::

    events -> current versions -> fill -> rallies -+-> per-event setter position
    roster -> setters -> per-match setter sets ----+
    team events -> rally summaries -> plan (status, carry) -> repaired events
    validation + plan errors (+ file faults) -> rejects; audit; changes

Nothing runs until a sink or an action.  Big data moves only in exchanges
keyed by (match_id, block) for the ordered scans, by (match_id, rally) for
applying repairs, and by small aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.operators import events as ev
from rallylog.operators import plan as pl
from rallylog.operators import rallies as ra
from rallylog.operators import repair as rp
from rallylog.operators import setters as st
from rallylog.schemas import EVENT_COLUMNS, ROSTER_COLUMNS
from rallylog.session import materialize


@dataclass
class Prepared:
    """Intermediate tables shared by the detection and repair operators."""
    latest: DataFrame        # current version of each event, raw values
    located: DataFrame       # cleaned events with rally and setter positions
    team_events: DataFrame   # one row per event and team
    summary: DataFrame       # one row per (match_id, team, rally)
    setters: DataFrame       # rostered setters


def prepare(events: DataFrame, roster: DataFrame, sets: bool = False,
            checkpoint: bool = False, keep_events: bool = False) -> Prepared:
    """Current, cleaned, segmented events with setter positions, and their rally
    summaries.  ``checkpoint`` writes the summaries to the checkpoint folder, and
    ``keep_events`` the events, for plans that read them several times."""
    latest = ev.latest_events(events)
    setters = st.select_setters(roster)
    scanned = ev.scan_events(latest.withColumn("bad_row", ev.lacks_values()), fill=True, rallies=True, sets=sets,
                             per_match=st.setter_sets(setters))
    located = st.locate_setters(scanned).drop("home_setters", "guest_setters")
    if keep_events:
        located = materialize(located)
    team_events = st.unpivot_teams(located)
    summary = ra.summarize_team_rallies(located)
    if checkpoint:
        summary = materialize(summary)
    return Prepared(latest, located, team_events, summary, setters)


@dataclass
class RepairResult:
    plan: DataFrame      # status of every team rally
    events: DataFrame    # repaired events of accepted matches
    audit: DataFrame     # ordered change log of accepted matches
    rejects: DataFrame   # (match_id, reason) of matches left as they are
    changes: DataFrame   # (match_id, seq, column, before, after)
    codes: DataFrame     # (match_id, seq, rewrite, code_before, code) of rewritten codes


def reject_matches(events: DataFrame, plan: DataFrame, file_rejects: DataFrame | None = None) -> DataFrame:
    """Every match that cannot be repaired, with each reason: input faults of its
    rows, plan errors, and (optionally) faults of its file."""
    out = ev.validate_events(events).unionByName(pl.plan_errors(plan))
    if file_rejects is not None:
        out = out.unionByName(file_rejects.select("match_id", "reason"))
    return out.distinct()


def repair_tables(events: DataFrame, roster: DataFrame, file_rejects: DataFrame | None = None,
                  replace_all: bool = False) -> RepairResult:
    """Repair both teams of every match; rejected matches appear only in ``rejects``.

    Accepted matches keep their row count and order; only ``code``,
    ``home_rot`` and ``guest_rot`` differ from the cleaned events.  Events may lack columns
    that aren't in ``REPAIR_COLUMNS``; then the repaired ones lack them too."""
    columns = [name for name in EVENT_COLUMNS if name in events.columns]
    # Rosters, cleaned events and rejects feed several outputs each, whose plans stay short this way.
    roster = materialize(roster.select(*ROSTER_COLUMNS).distinct())
    p = prepare(events, roster, checkpoint=True, keep_events=True)
    plan = materialize(pl.plan_repairs(p.summary))
    rejects = materialize(reject_matches(p.located, plan, file_rejects))
    rejected = rejects.select("match_id").distinct()
    repairable = p.located.select(*columns, "rally").join(rejected, "match_id", "left_anti")
    repaired = rp.apply_repairs(repairable, plan, replace_all=replace_all)
    # Every output below reads these rows, so they are worked out once.
    accepted = materialize(repaired.select(
        *columns, "rally", "rewrite", "rewrite_team", "code_before", "home_rot_before", "guest_rot_before"))
    audit = rp.build_audit(st.label_setters(p.setters), ev.count_rallies(p.located), plan,
                           st.player_names(roster), accepted)
    audit = rp.order_audit(audit.join(rejected, "match_id", "left_anti"))
    changes = rp.list_changes(accepted)
    codes = accepted.filter(F.col("rewrite").isNotNull() & ~F.col("code_before").eqNullSafe(F.col("code")))
    return RepairResult(plan=plan, events=accepted.select(*columns), audit=audit, rejects=rejects,
                        changes=changes, codes=codes.select("match_id", "seq", "rewrite", "code_before", "code"))


def wrong_rotations(plan: DataFrame) -> DataFrame:
    """The flagship answer: rallies recorded with the wrong rotation, and the right one."""
    return pl.repairs(plan).select("match_id", "team", "rally", "old_rot", "new_rot", "old_setter",
                                   "new_setter", "serve_seq", "start_seq", "end_seq", "carried")


# Why a rally is still wrong after the repair, where the name of its status doesn't say it.
LEFT_REASONS = {"ok": "previous_repair", "repair": "repaired"}


def rallies_left_to_fix(repair: RepairResult, roster: DataFrame) -> DataFrame:
    """Rallies of accepted matches whose rotation contradicts the setter even after the repair.

    ``reason`` is the condition that kept the rally from being repaired; ``previous_repair``
    if only the repair of the rally before made it wrong, and ``repaired`` if its own
    repair left some events wrong.  ``first_seq`` and ``timecode`` are those of the first of
    the ``n_left`` wrong events."""
    wrong = prepare(repair.events, roster).team_events.where(st.mismatch())
    rallies = wrong.groupBy("match_id", "team", "rally").agg(
        F.count("*").alias("n_left"), F.min("seq").alias("first_seq"), F.min_by("elapsed_s", "seq").alias("elapsed_s"))
    reason = F.col("status")
    for status, name in LEFT_REASONS.items():
        reason = F.when(F.col("status") == status, name).otherwise(reason)
    timed = ev.add_timecode(rallies)
    return timed.join(repair.plan.select("match_id", "team", "rally", reason.alias("reason")), ["match_id", "team", "rally"]) \
        .select("match_id", "team", "rally", "reason", "n_left", "first_seq", "timecode")


__all__ = ["Prepared", "RepairResult", "prepare", "repair_tables", "reject_matches",
           "rallies_left_to_fix", "wrong_rotations"]
