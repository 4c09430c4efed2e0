"""Spark jobs paired with their reference SQL."""

from __future__ import annotations

from rallylog.plans import landed, landed_sql, reports, reports_sql

PAIRS = [
    ("merge_event_reloads", landed.merge_event_reloads, landed_sql.MERGE_EVENT_RELOADS_SQL),
    ("clean_scout_events", landed.clean_scout_events, landed_sql.CLEAN_SCOUT_EVENTS_SQL),
    ("backfill_lineups", landed.backfill_lineups, landed_sql.BACKFILL_LINEUPS_SQL),
    ("fill_elapsed", landed.fill_elapsed, landed_sql.FILL_ELAPSED_SQL),
    ("fill_rotations", landed.fill_rotations, landed_sql.FILL_ROTATIONS_SQL),
    ("assign_rallies", landed.assign_rallies, landed_sql.ASSIGN_RALLIES_SQL),
    ("count_rallies", landed.count_rallies, landed_sql.COUNT_RALLIES_SQL),
    ("classify_codes", landed.classify_codes, landed_sql.CLASSIFY_CODES_SQL),
    ("render_event_lines", landed.render_event_lines, landed_sql.RENDER_EVENT_LINES_SQL),
    ("validate_scout_events", landed.validate_scout_events, landed_sql.VALIDATE_SCOUT_EVENTS_SQL),
    ("unpivot_teams", landed.unpivot_teams, landed_sql.UNPIVOT_TEAMS_SQL),
    ("locate_setter", landed.locate_setter, landed_sql.LOCATE_SETTER_SQL),
    ("find_mismatches", landed.find_mismatches, landed_sql.FIND_MISMATCHES_SQL),
    ("suspect_rallies", landed.suspect_rallies, landed_sql.SUSPECT_RALLIES_SQL),
    ("summarize_rallies", landed.summarize_rallies, landed_sql.SUMMARIZE_RALLIES_SQL),
    ("rallies_without_setter", landed.rallies_without_setter, landed_sql.RALLIES_WITHOUT_SETTER_SQL),
    ("find_stops", landed.find_stops, landed_sql.FIND_STOPS_SQL),
    ("resolve_setters", landed.resolve_setters, landed_sql.RESOLVE_SETTERS_SQL),
    ("select_setters", landed.select_setters, landed_sql.SELECT_SETTERS_SQL),
    ("set_scores", reports.set_scores, reports_sql.SET_SCORES_SQL),
    ("match_results", reports.match_results, reports_sql.MATCH_RESULTS_SQL),
    ("competition_standings", reports.competition_standings, reports_sql.COMPETITION_STANDINGS_SQL),
    ("score_progression_errors", reports.score_progression_errors, reports_sql.SCORE_PROGRESSION_ERRORS_SQL),
    ("serve_outcomes_by_rotation", reports.serve_outcomes_by_rotation,
     reports_sql.SERVE_OUTCOMES_BY_ROTATION_SQL),
    ("side_out_rate_by_rotation", reports.side_out_rate_by_rotation, reports_sql.SIDE_OUT_RATE_BY_ROTATION_SQL),
    ("attack_efficiency_by_player", reports.attack_efficiency_by_player,
     reports_sql.ATTACK_EFFICIENCY_BY_PLAYER_SQL),
    ("setter_distribution", reports.setter_distribution, reports_sql.SETTER_DISTRIBUTION_SQL),
    ("player_event_counts_named", reports.player_event_counts_named, reports_sql.PLAYER_EVENT_COUNTS_NAMED_SQL),
    ("substitution_log", reports.substitution_log, reports_sql.SUBSTITUTION_LOG_SQL),
    ("detect_double_subs", reports.detect_double_subs, reports_sql.DETECT_DOUBLE_SUBS_SQL),
    ("double_subs_by_competition", reports.double_subs_by_competition,
     reports_sql.DOUBLE_SUBS_BY_COMPETITION_SQL),
    ("rotation_sequence_errors", reports.rotation_sequence_errors, reports_sql.ROTATION_SEQUENCE_ERRORS_SQL),
    ("rally_table", reports.rally_table, reports_sql.RALLY_TABLE_SQL),
    ("rally_duration_stats", reports.rally_duration_stats, reports_sql.RALLY_DURATION_STATS_SQL),
    ("point_streaks", reports.point_streaks, reports_sql.POINT_STREAKS_SQL),
    ("roster_anomalies", reports.roster_anomalies, reports_sql.ROSTER_ANOMALIES_SQL),
    ("unknown_code_report", reports.unknown_code_report, reports_sql.UNKNOWN_CODE_REPORT_SQL),
    ("catalog_reconciliation", reports.catalog_reconciliation, reports_sql.CATALOG_RECONCILIATION_SQL),
    ("team_mismatch_rates", reports.team_mismatch_rates, reports_sql.TEAM_MISMATCH_RATES_SQL),
    ("late_loaded_events", reports.late_loaded_events, reports_sql.LATE_LOADED_EVENTS_SQL),
    ("top_serve_codes", reports.top_serve_codes, reports_sql.TOP_SERVE_CODES_SQL),
]
