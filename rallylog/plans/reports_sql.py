"""Reference SQL (DuckDB dialect) for the statistics jobs.

Each constant states what the job of the same name returns, over the landed
tables registered as views under their own names.  Approximate jobs
(sketches, quantiles) have none; tests check them against exact counts.
"""

from __future__ import annotations

from rallylog.plans.landed_sql import CLEAN, LATEST, SEGMENTED, TEAM_EVENTS

SETS = LATEST + r""",
s AS (
  SELECT *, coalesce(sum(coalesce(regexp_matches(code, '^\*\*\dset'), false)::INT)
      OVER (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INT
      AS set_index
  FROM latest),
points AS (
  SELECT match_id, seq, code, set_index, CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END AS winner,
         substr(code, 3, 2)::INT AS hs, substr(code, 6, 2)::INT AS gs
  FROM s WHERE coalesce(regexp_matches(code, '^[*a]p\d\d:\d\d'), false)),
set_scores AS (
  SELECT match_id, set_index, count(*)::BIGINT AS n_points, arg_max(hs, seq) AS home_points,
         arg_max(gs, seq) AS guest_points
  FROM points GROUP BY match_id, set_index),
set_scores_w AS (
  SELECT *, CASE WHEN home_points > guest_points THEN 'home'
                 WHEN guest_points > home_points THEN 'guest' END AS winner FROM set_scores),
results AS (
  SELECT match_id, count_if(winner = 'home')::INT AS home_sets, count_if(winner = 'guest')::INT AS guest_sets
  FROM set_scores_w GROUP BY match_id),
results_w AS (
  SELECT *, CASE WHEN home_sets > guest_sets THEN 'home' WHEN guest_sets > home_sets THEN 'guest' END
         AS winner FROM results),
sides AS (
  SELECT match_id, competition_id, 'home' AS side, home_team_id AS team_id FROM match_catalog
  UNION ALL
  SELECT match_id, competition_id, 'guest', guest_team_id FROM match_catalog)"""

SET_SCORES_SQL = "WITH " + SETS + "\nSELECT * FROM set_scores_w"

MATCH_RESULTS_SQL = "WITH " + SETS + "\nSELECT * FROM results_w"

COMPETITION_STANDINGS_SQL = "WITH " + SETS + """
SELECT competition_id, team_id, count(*)::BIGINT AS played,
  count_if(r.winner = side)::BIGINT AS won, count_if(r.winner IS NOT NULL AND r.winner <> side)::BIGINT AS lost,
  sum(CASE WHEN side = 'home' THEN home_sets ELSE guest_sets END)::BIGINT AS sets_won,
  sum(CASE WHEN side = 'home' THEN guest_sets ELSE home_sets END)::BIGINT AS sets_lost
FROM sides JOIN results_w r USING (match_id) GROUP BY competition_id, team_id"""

SCORE_PROGRESSION_ERRORS_SQL = "WITH " + SETS + """,
p AS (SELECT *, coalesce(lag(hs) OVER w, 0) AS ph, coalesce(lag(gs) OVER w, 0) AS pg
      FROM points WINDOW w AS (PARTITION BY match_id, set_index ORDER BY seq))
SELECT match_id, seq, code, ph::INT AS prev_home, pg::INT AS prev_guest FROM p
WHERE NOT coalesce(CASE WHEN winner = 'home' THEN hs = ph + 1 AND gs = pg
                        ELSE gs = pg + 1 AND hs = ph END, false)"""

_SERVE = r"coalesce(regexp_matches(code, '^[*a]\d\dS[HMTQNOU][#+!/=-]'), false)"

SERVE_OUTCOMES_BY_ROTATION_SQL = "WITH " + CLEAN + """,
sv AS (SELECT match_id, CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END AS side,
         CASE WHEN code[1] = '*' THEN home_rot ELSE guest_rot END AS rot, substr(code, 6, 1) AS grade
       FROM cleaned WHERE """ + _SERVE + """),
sides AS (
  SELECT match_id, 'home' AS side, home_team_id AS team_id FROM match_catalog
  UNION ALL SELECT match_id, 'guest', guest_team_id FROM match_catalog)
SELECT team_id, rot, grade, count(*)::BIGINT AS n_serves
FROM sv JOIN sides USING (match_id, side) WHERE rot IS NOT NULL GROUP BY team_id, rot, grade"""

SIDE_OUT_RATE_BY_ROTATION_SQL = "WITH " + SEGMENTED + """,
r AS (SELECT match_id, rally,
        arg_min(struct_pack(side := CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END,
                            hr := home_rot, gr := guest_rot),
                CASE WHEN """ + _SERVE + r""" THEN seq END) AS sv,
        arg_max(code, CASE WHEN is_end THEN seq END) AS term
      FROM seg WHERE rally IS NOT NULL GROUP BY match_id, rally),
x AS (SELECT match_id, CASE WHEN sv.side = 'home' THEN 'guest' ELSE 'home' END AS side,
        CASE WHEN sv.side = 'home' THEN sv.gr ELSE sv.hr END AS rot,
        CASE WHEN term[1] = '*' THEN 'home' ELSE 'guest' END AS winner
      FROM r WHERE sv IS NOT NULL AND coalesce(regexp_matches(term, '^[*a]p\d\d:\d\d'), false)),
sides AS (
  SELECT match_id, 'home' AS side, home_team_id AS team_id FROM match_catalog
  UNION ALL SELECT match_id, 'guest', guest_team_id FROM match_catalog)
SELECT team_id, rot, count(*)::BIGINT AS receptions, count_if(winner = side)::BIGINT AS side_outs,
       count_if(winner = side) / count(*) AS rate
FROM x JOIN sides USING (match_id, side) WHERE rot IS NOT NULL GROUP BY team_id, rot"""

ATTACK_EFFICIENCY_BY_PLAYER_SQL = "WITH " + LATEST + r"""
SELECT match_id, CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END AS team,
  substr(code, 2, 2)::INT AS jersey, count(*)::BIGINT AS attacks,
  count_if(substr(code, 6, 1) = '#')::BIGINT AS kills,
  count_if(substr(code, 6, 1) IN ('=', '/'))::BIGINT AS errors,
  (count_if(substr(code, 6, 1) = '#') - count_if(substr(code, 6, 1) IN ('=', '/'))) / count(*) AS efficiency
FROM latest WHERE coalesce(regexp_matches(code, '^[*a]\d\dA[HMTQNOU][#+!/=-]'), false)
GROUP BY ALL"""

SETTER_DISTRIBUTION_SQL = "WITH " + LATEST + r""",
c AS (SELECT match_id, CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END AS team,
        substr(code, 2, 2)::INT AS jersey, substr(code, 5, 1) AS set_type, count(*)::BIGINT AS n_sets
      FROM latest WHERE coalesce(regexp_matches(code, '^[*a]\d\dE[HMTQNOU][#+!/=-]'), false)
      GROUP BY ALL)
SELECT *, n_sets / sum(n_sets) OVER (PARTITION BY match_id, team) AS share FROM c"""

PLAYER_EVENT_COUNTS_NAMED_SQL = "WITH " + LATEST + r""",
t AS (SELECT match_id, CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END AS team,
        substr(code, 2, 2)::INT AS jersey, count(*)::BIGINT AS touches
      FROM latest WHERE coalesce(regexp_matches(code, '^[*a]\d\d[SREABDF]'), false) GROUP BY ALL),
n AS (SELECT DISTINCT ON (match_id, team, jersey) match_id, team, jersey,
        concat_ws(' ', regexp_replace(last_name, '^\s+|\s+$', '', 'g'),
                       regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS name
      FROM roster_players ORDER BY match_id, team, jersey, line_no)
SELECT t.*, n.name FROM t LEFT JOIN n USING (match_id, team, jersey)"""

SUBSTITUTION_LOG_SQL = "WITH " + LATEST + r"""
SELECT match_id, seq, CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END AS team, set_no,
  substr(code, 3, 2)::INT AS jersey_in, substr(code, 6, 2)::INT AS jersey_out
FROM latest WHERE coalesce(regexp_matches(code, '^[*a]c\d\d:\d\d'), false)"""

_DOUBLE = CLEAN + """,
prev AS (SELECT *, """ + ", ".join(
    f"lag({c}) OVER (PARTITION BY match_id ORDER BY seq) AS p_{c}"
    for c in [f"h{i}" for i in range(1, 7)] + [f"g{i}" for i in range(1, 7)]) + """ FROM cleaned),
sides AS (
  SELECT match_id, seq, 'home' AS team, [h1, h2, h3, h4, h5, h6] AS cur,
         [p_h1, p_h2, p_h3, p_h4, p_h5, p_h6] AS old FROM prev
  UNION ALL
  SELECT match_id, seq, 'guest', [g1, g2, g3, g4, g5, g6], [p_g1, p_g2, p_g3, p_g4, p_g5, p_g6] FROM prev),
d AS (SELECT *, list_filter(range(1, 7), lambda i: cur[i] <> old[i]) AS diff FROM sides
      WHERE list_count(cur) = 6 AND list_count(old) = 6),
doubles AS (SELECT match_id, seq, team, diff[1] AS pos_a, diff[2] AS pos_b, old[diff[1]] AS out_a,
              cur[diff[1]] AS in_a, old[diff[2]] AS out_b, cur[diff[2]] AS in_b
            FROM d WHERE len(diff) = 2 AND diff[2] - diff[1] = 3)"""

DETECT_DOUBLE_SUBS_SQL = "WITH " + _DOUBLE + "\nSELECT * FROM doubles"

DOUBLE_SUBS_BY_COMPETITION_SQL = "WITH " + _DOUBLE + """,
cs AS (
  SELECT match_id, competition_id, 'home' AS side, home_team_id AS team_id FROM match_catalog
  UNION ALL SELECT match_id, competition_id, 'guest', guest_team_id FROM match_catalog),
per AS (SELECT match_id, team AS side, count(*) AS n FROM doubles GROUP BY ALL)
SELECT competition_id, team_id, count(*)::BIGINT AS matches, coalesce(sum(n), 0)::BIGINT AS double_subs,
       coalesce(sum(n), 0) / count(*) AS per_match
FROM cs LEFT JOIN per USING (match_id, side)
WHERE match_id IN (SELECT match_id FROM scout_events)
GROUP BY competition_id, team_id"""

ROTATION_SEQUENCE_ERRORS_SQL = "WITH " + TEAM_EVENTS + """,
f AS (SELECT match_id, team, rally, arg_min(rot, seq) AS rot, min(set_index) AS set_index
      FROM team_events WHERE rally IS NOT NULL GROUP BY ALL)
SELECT a.match_id, a.team, a.rally, b.rot AS prev_rot, a.rot
FROM f a JOIN f b ON a.match_id = b.match_id AND a.team = b.team AND b.rally = a.rally - 1
WHERE a.set_index = b.set_index AND a.rot IS NOT NULL AND b.rot IS NOT NULL
  AND a.rot <> b.rot AND a.rot <> CASE WHEN b.rot = 1 THEN 6 ELSE b.rot - 1 END"""

_SPANS = SEGMENTED + r""",
spans AS (SELECT match_id, rally, min(set_index) AS set_index, min(seq) AS first_seq, max(seq) AS last_seq,
            count(*)::BIGINT AS n_events, arg_max(elapsed_s, seq) - arg_min(elapsed_s, seq) AS duration_s,
            arg_min(CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END,
                    CASE WHEN """ + _SERVE + r""" THEN seq END) AS serve_team,
            arg_max(code, CASE WHEN is_end THEN seq END) AS term
          FROM seg WHERE rally IS NOT NULL GROUP BY match_id, rally)"""

RALLY_TABLE_SQL = "WITH " + _SPANS + r"""
SELECT match_id, rally, set_index, first_seq, last_seq, n_events, serve_team,
  CASE WHEN regexp_matches(term, '^[*a]p\d\d:\d\d') THEN CASE WHEN term[1] = '*' THEN 'home' ELSE 'guest' END
  END AS winner,
  CASE WHEN regexp_matches(term, '^[*a]p\d\d:\d\d') THEN substr(term, 3, 2)::INT END AS home_score,
  CASE WHEN regexp_matches(term, '^[*a]p\d\d:\d\d') THEN substr(term, 6, 2)::INT END AS guest_score,
  duration_s::INT AS duration_s
FROM spans"""

RALLY_DURATION_STATS_SQL = "WITH " + _SPANS + r"""
SELECT match_id, count(*)::BIGINT AS n_rallies, avg(duration_s) AS avg_duration_s,
       max(duration_s)::INT AS max_duration_s
FROM spans WHERE regexp_matches(term, '^[*a]p\d\d:\d\d') AND duration_s IS NOT NULL GROUP BY match_id"""

POINT_STREAKS_SQL = "WITH " + SETS + """,
p AS (SELECT *, CASE WHEN lag(winner) OVER w IS DISTINCT FROM winner THEN 1 ELSE 0 END AS start
      FROM points WINDOW w AS (PARTITION BY match_id, set_index ORDER BY seq)),
q AS (SELECT *, sum(start) OVER (PARTITION BY match_id, set_index ORDER BY seq) AS run FROM p),
runs AS (SELECT match_id, set_index, run, any_value(winner) AS team, count(*) AS len FROM q GROUP BY ALL)
SELECT match_id, set_index, team, max(len)::INT AS longest, count(*)::BIGINT AS runs
FROM runs GROUP BY match_id, set_index, team"""

ROSTER_ANOMALIES_SQL = "WITH " + LATEST + """,
r AS (SELECT DISTINCT * FROM roster_players),
pj AS (SELECT match_id, team, jersey, count(*) AS lines FROM r GROUP BY ALL),
court AS (SELECT DISTINCT match_id, team, jersey FROM (
  """ + "\n  UNION ALL ".join(
    [f"SELECT match_id, 'home' AS team, h{i} AS jersey FROM latest" for i in range(1, 7)]
    + [f"SELECT match_id, 'guest', g{i} FROM latest" for i in range(1, 7)]) + """) WHERE jersey IS NOT NULL),
sides AS (SELECT match_id, team FROM r UNION SELECT match_id, 'home' FROM latest
          UNION SELECT match_id, 'guest' FROM latest),
a AS (SELECT s.match_id, s.team,
  (SELECT count(DISTINCT jersey) FROM r WHERE r.match_id = s.match_id AND r.team = s.team AND role = 5)
    AS n_setters,
  (SELECT count(*) FROM pj WHERE pj.match_id = s.match_id AND pj.team = s.team AND lines > 1) AS n_dup_jerseys,
  (SELECT count(*) FROM court c WHERE c.match_id = s.match_id AND c.team = s.team
     AND NOT EXISTS (SELECT 1 FROM pj WHERE pj.match_id = c.match_id AND pj.team = c.team
                     AND pj.jersey = c.jersey)) AS n_unrostered
  FROM sides s)
SELECT match_id, team, n_setters::BIGINT AS n_setters, n_dup_jerseys::BIGINT AS n_dup_jerseys,
  n_unrostered::BIGINT AS n_unrostered,
  n_setters BETWEEN 1 AND 2 AND n_dup_jerseys = 0 AND n_unrostered = 0 AS ok
FROM a"""

UNKNOWN_CODE_REPORT_SQL = "WITH " + LATEST + r"""
SELECT match_id, code, count(*)::BIGINT AS n, min(seq) AS first_seq FROM latest
WHERE NOT coalesce(regexp_matches(code, '^[*a]\d\d[SREABDF][HMTQNOU][#+!/=-]')
   OR regexp_matches(code, '^[*a]z\d') OR regexp_matches(code, '^[*a]P')
   OR regexp_matches(code, '^[*a]p\d\d:\d\d') OR regexp_matches(code, '^[*a]c\d\d:\d\d')
   OR starts_with(code, '**') OR code IN ('*T', 'aT'), false)
GROUP BY match_id, code"""

CATALOG_RECONCILIATION_SQL = r"""
WITH ids AS (
  SELECT match_id, 'c' AS src FROM match_catalog
  UNION ALL SELECT DISTINCT match_id, 'e' FROM scout_events
  UNION ALL SELECT DISTINCT match_id, 'r' FROM roster_players
  UNION ALL SELECT regexp_extract(path, '([^/]*)\.dvw$', 1), 'f' FROM scout_files
            WHERE regexp_matches(path, '[^/]*\.dvw$'))
SELECT match_id, bool_or(src = 'c') AS in_catalog, bool_or(src = 'e') AS in_events,
  bool_or(src = 'r') AS in_rosters, bool_or(src = 'f') AS in_files,
  bool_or(src = 'c') AND (bool_or(src = 'e') OR bool_or(src = 'f')) AS complete
FROM ids GROUP BY match_id"""

TEAM_MISMATCH_RATES_SQL = "WITH " + TEAM_EVENTS + """,
r AS (SELECT match_id, team AS side, rally, bool_or(mism) AS s FROM te WHERE rally IS NOT NULL GROUP BY ALL),
sides AS (
  SELECT match_id, 'home' AS side, home_team_id AS team_id FROM match_catalog
  UNION ALL SELECT match_id, 'guest', guest_team_id FROM match_catalog)
SELECT team_id, count(*)::BIGINT AS rallies, count_if(s)::BIGINT AS suspect, count_if(s) / count(*) AS rate
FROM r JOIN sides USING (match_id, side) GROUP BY team_id"""

LATE_LOADED_EVENTS_SQL = "WITH " + LATEST + """,
x AS (SELECT l.match_id, l.seq,
        l.loaded_at > coalesce(c.start_time, c.match_date::TIMESTAMP) + INTERVAL 7 DAY AS late
      FROM latest l JOIN match_catalog c USING (match_id))
SELECT match_id, count_if(late)::BIGINT AS n_late, count(*)::BIGINT AS n_rows,
       min(CASE WHEN late THEN seq END) AS first_late_seq
FROM x GROUP BY match_id HAVING count_if(late) > 0"""

TOP_SERVE_CODES_SQL = "WITH " + LATEST + """,
s AS (SELECT competition_id, substr(code, 4, 3) AS stem, count(*)::BIGINT AS n_serves
      FROM latest JOIN match_catalog USING (match_id) WHERE """ + _SERVE + """ GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY competition_id ORDER BY n_serves DESC, stem)::INT AS rank
      FROM s)
SELECT competition_id, rank, stem, n_serves FROM r WHERE rank <= 5"""
