"""The repair plan: a status for every team rally, and each repair's details.

A rally with a rotation mismatch is repaired when it has a setter at its
first event, no set-end marker, exactly one serve, a setter position at the
serve that differs from the recorded rotation, exactly one rotation code for
the recorded rotation (the *anchor*), exactly one stop in the next rally and
at most one setter-assignment code.  The first failing condition gives the
status; ``err_*`` statuses make the whole match unrepairable.

The carry.  A repair also overwrites the recorded rotation of the next rally
up to its stop.  When that rally's serve comes before the stop, its recorded
rotation is the previous repair's new one, so its own decision depends on
whether the previous rally was repaired, which can chain.  Each rally is
decided twice: ``B`` with the recorded rotation and ``A`` with the carried
one.  Where A and B agree the outcome is known; where only A repairs the
outcome copies the previous rally's; where only B repairs it inverts it.  So
``repaired = (base + N) % 2``, with ``N`` the running count of inversions and
``base`` taken from the latest rally where A and B agree.  Both are prefix
scans, done with the block scans of :mod:`rallylog.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.operators.ordered import ordered_scan, spread
from rallylog.operators.rallies import lineup_at, with_neighbours

STATUSES = ["ok", "err_open_rally", "no_setter", "set_end", "serve_count", "err_position",
            "serve_ok", "no_anchor", "err_anchor", "err_stop", "err_assignment", "repair"]
ERROR_STATUSES = [s for s in STATUSES if s.startswith("err_")]


def decide(old_rot: Column) -> Column:
    """The decision table for one choice of ``old_rot``; the first true row wins."""
    new_rot = F.col("serve.setter_pos")
    n_anchor = F.when(old_rot.between(1, 6), F.get(F.col("anchor_counts"), old_rot - 1))
    return (F.when(~F.col("has_mismatch"), "ok")
             .when(F.col("rally").isNull(), "err_open_rally")
             .when(F.col("first_setter_pos") == 0, "no_setter")
             .when(F.col("has_marker"), "set_end")
             .when(F.col("n_serves") != 1, "serve_count")
             .when((new_rot == 0) | old_rot.isNull() | ~old_rot.between(1, 6), "err_position")
             .when(new_rot == old_rot, "serve_ok")
             .when(n_anchor == 0, "no_anchor")
             .when(n_anchor > 1, "err_anchor")
             .when(F.coalesce(F.col("next_stops"), F.lit(0)) != 1, "err_stop")
             .when(F.col("n_assignments") > 1, "err_assignment")
             .otherwise("repair"))


def _decided(rallies: DataFrame) -> DataFrame:
    """Add both decisions: ``_b`` with the recorded rotation, ``_a`` with the carried one."""
    recorded = F.col("serve.rot")
    carried = F.when(F.col("prev_new_rot").isNotNull() & (F.col("n_stops") == 1)
                     & (F.col("serve.seq") < F.col("stop_seq")), F.col("prev_new_rot"))
    s = rallies.withColumns({"_old_b": recorded, "_old_a": F.coalesce(carried, recorded)})
    s = s.withColumns({"_st_b": decide(F.col("_old_b")), "_st_a": decide(F.col("_old_a"))})
    return s.withColumns({"_rep_b": F.col("_st_b") == "repair", "_rep_a": F.col("_st_a") == "repair"})


def plan_repairs(summary: DataFrame) -> DataFrame:
    """Status of every team rally (the null rally included) and, for repairs,
    ``old_rot``, ``new_rot``, ``old_setter``, ``new_setter`` and the seq
    interval ``[start_seq, end_seq)`` whose recorded rotation becomes ``new_rot``."""
    none = F.lit(None).cast
    open_tail = summary.filter(F.col("rally").isNull()).withColumns(
        {"next_stops": none("long"), "end_seq": none("int"), "prev_new_rot": none("int")})
    scan = ["match_id", "team"], "rally"
    # All scans share the block tag, so the rallies are shuffled once.
    numbered = with_neighbours(spread(summary.filter(F.col("rally").isNotNull()), *scan))
    numbered, open_tail = _decided(numbered), _decided(open_tail)
    numbered = numbered.withColumn("_inv", ~F.col("_rep_a") & F.col("_rep_b"))
    numbered = ordered_scan(numbered, *scan, before={"_n_before": "_inv"}, keep_block=True)
    numbered = numbered.withColumn(
        "_reset", F.when(F.col("_rep_a") == F.col("_rep_b"),
                         (F.col("_rep_b").cast("long") + F.col("_n_before")) % 2))
    numbered = ordered_scan(numbered, *scan,
                            ffill={"_base": "_reset"}, ffill_before={"_base_prev": "_reset"})
    prev_repaired = (F.coalesce(F.col("_base_prev"), F.lit(0)) + F.col("_n_before")) % 2 == 1
    numbered = numbered.withColumn("carried", prev_repaired & (F.col("_st_a") != F.col("_st_b")))
    numbered = numbered.withColumns({
        "status": F.when(prev_repaired, F.col("_st_a")).otherwise(F.col("_st_b")),
        "old_rot": F.when(prev_repaired, F.col("_old_a")).otherwise(F.col("_old_b")),
    })
    open_tail = open_tail.withColumns({
        "carried": F.lit(False), "status": F.col("_st_b"), "old_rot": F.col("_old_b")})
    planned = numbered.unionByName(open_tail, allowMissingColumns=True)

    repair = F.col("status") == "repair"
    new_rot = F.col("serve.setter_pos")
    lineup = F.col("serve.lineup")
    return planned.select(
        "match_id", "team", "rally", "status",
        F.col("old_rot").cast("int").alias("old_rot"),
        new_rot.alias("new_rot"),
        lineup_at(lineup, F.col("old_rot")).alias("old_setter"),
        lineup_at(lineup, new_rot).alias("new_setter"),
        F.col("serve.seq").alias("serve_seq"),
        F.col("serve.elapsed_s").alias("serve_elapsed_s"),
        F.when(repair, F.get(F.col("anchor_seqs"), F.col("old_rot") - 1)).alias("start_seq"),
        F.when(repair, F.col("end_seq")).alias("end_seq"),
        "assignment_seq", "first_seq", "last_seq", "n_serves", "carried")


def repairs(plan: DataFrame) -> DataFrame:
    """Only the rallies to repair."""
    return plan.filter(F.col("status") == "repair")


def plan_errors(plan: DataFrame) -> DataFrame:
    """(match_id, reason) for every match whose plan holds an error status."""
    return (plan.filter(F.col("status").isin(*ERROR_STATUSES))
                .select("match_id", F.col("status").alias("reason")).distinct())
