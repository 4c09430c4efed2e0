"""Statistics jobs: scores, results, standings, rotations, players, catalog checks.

Each function takes a session and the folder of landed tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylog.operators import events as ev
from rallylog.operators import setters as st
from rallylog.operators import stats as sx
from rallylog.plans import repair as job
from rallylog.schemas import REPAIR_COLUMNS
from rallylog.sources import files as fs
from rallylog.sources import tables as tb


def _with_sets(spark: SparkSession, d: str, fill: bool = False) -> DataFrame:
    """Current events with ``rally``, ``is_end`` and ``set_index``."""
    return ev.segment_events(tb.scout_events(spark, d), fill=fill, sets=True)


def _spans(spark: SparkSession, d: str) -> DataFrame:
    return sx.rally_spans(_with_sets(spark, d, fill=True))


def rally_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.rally_table(_spans(spark, tables_dir))


def set_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.set_scores(_with_sets(spark, tables_dir))


def match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.match_results(sx.set_scores(_with_sets(spark, tables_dir)))


def competition_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = sx.match_results(sx.set_scores(_with_sets(spark, tables_dir)))
    return sx.competition_standings(results, tb.match_catalog(spark, tables_dir))


def score_progression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.score_progression_errors(_with_sets(spark, tables_dir))


def serve_outcomes_by_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = ev.clean_events(tb.scout_events(spark, tables_dir))
    return sx.serve_outcomes_by_rotation(cleaned, tb.match_catalog(spark, tables_dir))


def side_out_rate_by_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = ev.segment_events(tb.scout_events(spark, tables_dir))
    return sx.side_out_rate_by_rotation(seg, tb.match_catalog(spark, tables_dir))


def _latest(spark: SparkSession, d: str) -> DataFrame:
    return ev.latest_events(tb.scout_events(spark, d))


def attack_efficiency_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.attack_efficiency_by_player(_latest(spark, tables_dir))


def setter_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.setter_distribution(_latest(spark, tables_dir))


def player_event_counts_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.player_event_counts_named(_latest(spark, tables_dir), tb.roster_players(spark, tables_dir))


def substitution_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.substitution_log(_latest(spark, tables_dir))


def detect_double_subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.detect_double_subs(ev.scan_events(_latest(spark, tables_dir)))


def double_sub_convention_by_scout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scouts keep the old rotation after a double substitution, and which swap it."""
    return sx.double_sub_convention_by_scout(ev.scan_events(_latest(spark, tables_dir)),
                                             tb.match_catalog(spark, tables_dir))


def double_sub_payoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether double substitutions win rallies, for each team, serving and receiving."""
    return sx.double_sub_payoff(_with_sets(spark, tables_dir, fill=True), detect_double_subs(spark, tables_dir),
                                tb.match_catalog(spark, tables_dir))


def double_subs_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tb.scout_events(spark, tables_dir)
    doubles = sx.detect_double_subs(ev.scan_events(ev.latest_events(events)))
    matches = events.select("match_id").distinct()
    return sx.double_subs_by_competition(doubles, matches, tb.match_catalog(spark, tables_dir))


def rotation_sequence_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = ev.segment_events(tb.scout_events(spark, tables_dir), sets=True)
    return sx.rotation_sequence_errors(sx.rally_firsts(st.unpivot_teams(seg)))


def rally_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.rally_duration_stats(_spans(spark, tables_dir))


def point_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.point_streaks(_with_sets(spark, tables_dir))


def roster_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.roster_anomalies(tb.roster_players(spark, tables_dir), _latest(spark, tables_dir))


def unknown_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.unknown_code_report(_latest(spark, tables_dir))


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tb.scout_files(spark, tables_dir)
    file_ids = files.filter(fs.is_match_file()).select(fs.match_id_of().alias("match_id"))
    return sx.catalog_reconciliation(tb.match_catalog(spark, tables_dir),
                                     tb.scout_events(spark, tables_dir).select("match_id"),
                                     tb.roster_players(spark, tables_dir).select("match_id"), file_ids)


def team_mismatch_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = job.prepare(tb.scout_events(spark, tables_dir), tb.roster_players(spark, tables_dir))
    return sx.team_mismatch_rates(p.summary, tb.match_catalog(spark, tables_dir))


def late_loaded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.late_loaded_events(_latest(spark, tables_dir), tb.match_catalog(spark, tables_dir))


def approx_distinct_codes_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.approx_distinct_codes_by_competition(tb.scout_events(spark, tables_dir),
                                                   tb.match_catalog(spark, tables_dir))


def rally_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    spans = sx.rally_spans(ev.segment_events(tb.scout_events(spark, tables_dir), fill=False, sets=True))
    return sx.rally_length_quantiles(spans, tb.match_catalog(spark, tables_dir))


def top_serve_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.top_serve_codes(_latest(spark, tables_dir), tb.match_catalog(spark, tables_dir))


def setter_credit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets credited to each player before and after the repair."""
    repair = job.repair_tables(tb.scout_events(spark, tables_dir).select(*REPAIR_COLUMNS), tb.roster_players(spark, tables_dir))
    return sx.setter_credit_changes(repair.events, repair.codes, tb.match_catalog(spark, tables_dir))


def attack_results_by_setter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which setters' balls score in which rotation, read from repaired matches, where codes
    and rotations name the right setter."""
    repair = job.repair_tables(tb.scout_events(spark, tables_dir).select(*REPAIR_COLUMNS), tb.roster_players(spark, tables_dir))
    return sx.attack_results_by_setter(ev.segment_events(repair.events, fill=False), tb.match_catalog(spark, tables_dir))


def restore_missing_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles that rosters leave out, from the player's lines in the team's other rosters."""
    return sx.restore_missing_roles(tb.roster_players(spark, tables_dir), tb.match_catalog(spark, tables_dir))
