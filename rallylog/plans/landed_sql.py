"""Reference SQL (DuckDB dialect) for the landed-table jobs.

Each constant states, over the landed tables registered as views under their
own names, what the job of the same name returns.  Tests run them on DuckDB
and compare with the Spark jobs.  They are written independently of the Spark
code: whole-match windows, no blocks.
"""

from __future__ import annotations

LINEUP = [f"h{i}" for i in range(1, 7)] + [f"g{i}" for i in range(1, 7)]

LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, seq ORDER BY loaded_at DESC) AS rn
    FROM scout_events) WHERE rn = 1)"""

_BFILL = ",\n  ".join(
    f"first_value({c} IGNORE NULLS) OVER (PARTITION BY match_id ORDER BY seq "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {c}" for c in LINEUP)

CLEAN = LATEST + f""",
cleaned AS (
  SELECT match_id, seq, code, cp, attack_id, spare_1, start_xy, direction, end_xy, clock, set_no,
    last_value(nullif(home_rot, 0) IGNORE NULLS) OVER w AS home_rot,
    last_value(nullif(guest_rot, 0) IGNORE NULLS) OVER w AS guest_rot,
    video_no, last_value(elapsed_s IGNORE NULLS) OVER w AS elapsed_s, spare_2,
  {_BFILL},
    trailer, loaded_at
  FROM latest
  WINDOW w AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

TERM = r"coalesce(regexp_matches(code, '^([*a]p\d\d:\d\d|\*\*\dset)'), false)"
SET_END = r"coalesce(regexp_matches(code, '^\*\*\dset'), false)"

SEGMENTED = CLEAN + f""",
flagged AS (SELECT *, {TERM} AS is_end, {SET_END} AS is_set_end FROM cleaned),
counted AS (
  SELECT *,
    coalesce(sum(is_end::INT) OVER (PARTITION BY match_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_before,
    sum(is_end::INT) OVER (PARTITION BY match_id) AS n_total,
    coalesce(sum(is_set_end::INT) OVER (PARTITION BY match_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INT AS set_index
  FROM flagged),
seg AS (SELECT *, CASE WHEN n_before < n_total THEN n_before::INT END AS rally FROM counted)"""

SETTERS = """
setters AS (SELECT DISTINCT match_id, team, jersey FROM roster_players WHERE role = 5)"""


def _pos(prefix: str, team: str) -> str:
    hits = " ".join(
        f"WHEN {prefix}{i} IN (SELECT jersey FROM setters s WHERE s.match_id = seg.match_id "
        f"AND s.team = '{team}') THEN {i}" for i in range(6, 0, -1))
    return f"CASE {hits} ELSE 0 END"


TEAM_EVENTS = SEGMENTED + "," + SETTERS + f""",
located AS (
  SELECT seg.*, {_pos('h', 'home')} AS home_setter_pos, {_pos('g', 'guest')} AS guest_setter_pos
  FROM seg),
team_events AS (
  SELECT match_id, seq, 'home' AS team, '*' AS prefix, rally, code, elapsed_s, home_rot AS rot,
         [h1, h2, h3, h4, h5, h6] AS lineup, home_setter_pos AS setter_pos, set_index
  FROM located
  UNION ALL
  SELECT match_id, seq, 'guest', 'a', rally, code, elapsed_s, guest_rot,
         [g1, g2, g3, g4, g5, g6], guest_setter_pos, set_index
  FROM located),
te AS (SELECT *, (rot IS NULL OR setter_pos <> rot) AS mism,
         coalesce(regexp_matches(code, '^[*a]\\d\\dS[HMTQNOU][#+!/=-]'), false) AS is_serve
       FROM team_events)"""

MERGE_EVENT_RELOADS_SQL = "WITH " + LATEST + "\nSELECT * FROM latest"

CLEAN_SCOUT_EVENTS_SQL = "WITH " + CLEAN + "\nSELECT * FROM cleaned"

BACKFILL_LINEUPS_SQL = "WITH " + CLEAN + f"\nSELECT match_id, seq, {', '.join(LINEUP)} FROM cleaned"

FILL_ELAPSED_SQL = "WITH " + CLEAN + "\nSELECT match_id, seq, elapsed_s FROM cleaned"

FILL_ROTATIONS_SQL = "WITH " + CLEAN + "\nSELECT match_id, seq, home_rot, guest_rot FROM cleaned"

ASSIGN_RALLIES_SQL = "WITH " + SEGMENTED + "\nSELECT match_id, seq, code, is_end, rally FROM seg"

COUNT_RALLIES_SQL = "WITH " + LATEST + r"""
SELECT match_id, coalesce(sum(len(regexp_extract_all(code, '[*a]p\d\d:\d\d|\*\*\dset'))), 0)::BIGINT
       AS n_rallies
FROM latest GROUP BY match_id"""

CLASSIFY_CODES_SQL = "WITH " + LATEST + r""",
k AS (
  SELECT match_id, seq, code, CASE
    WHEN code IS NULL THEN NULL
    WHEN regexp_matches(code, '^[*a]\d\dS[HMTQNOU][#+!/=-]') THEN 'serve'
    WHEN regexp_matches(code, '^[*a]\d\dE[HMTQNOU][#+!/=-]') THEN 'set'
    WHEN regexp_matches(code, '^[*a]z\d') THEN 'rotation'
    WHEN regexp_matches(code, '^[*a]P') THEN 'assignment'
    WHEN regexp_matches(code, '^[*a]p\d\d:\d\d') THEN 'point'
    WHEN regexp_matches(code, '^\*\*\dset') THEN 'set_end'
    WHEN regexp_matches(code, '^\*\*') THEN 'marker'
    ELSE 'other' END AS kind
  FROM latest)
SELECT match_id, seq, code, kind,
  CASE WHEN kind IN ('serve', 'set', 'rotation', 'assignment', 'point')
       THEN CASE WHEN code[1] = '*' THEN 'home' ELSE 'guest' END END AS code_team,
  CASE WHEN kind IN ('serve', 'set') THEN substr(code, 2, 2)::INT
       WHEN kind = 'assignment' THEN TRY_CAST(nullif(regexp_extract(code, '^[*a]P(\d*)', 1), '') AS INT)
  END AS jersey,
  CASE WHEN kind = 'rotation' THEN substr(code, 3, 1)::INT END AS position,
  CASE WHEN kind IN ('serve', 'set') THEN substr(code, 5, 1) END AS skill_type,
  CASE WHEN kind IN ('serve', 'set') THEN substr(code, 6, 1) END AS grade
FROM k"""

RENDER_EVENT_LINES_SQL = "WITH " + LATEST + """
SELECT match_id, seq, concat_ws(';', """ + ", ".join(
    f"coalesce({c}::VARCHAR, '')" for c in
    ["code", "cp", "attack_id", "spare_1", "start_xy", "direction", "end_xy", "clock", "set_no",
     "home_rot", "guest_rot", "video_no", "elapsed_s", "spare_2", *LINEUP, "trailer"]) + """) AS line
FROM latest"""

VALIDATE_SCOUT_EVENTS_SQL = "WITH " + LATEST + r""",
firsts AS (SELECT DISTINCT ON (match_id) match_id, nullif(home_rot, 0) AS h, nullif(guest_rot, 0) AS g,
             elapsed_s AS e FROM latest ORDER BY match_id, seq),
lasts AS (SELECT DISTINCT ON (match_id) match_id, """ + ", ".join(LINEUP) + r""" FROM latest
          ORDER BY match_id, seq DESC),
per AS (SELECT match_id,
          bool_or(code IS NULL OR home_rot IS NULL OR guest_rot IS NULL) AS bad_row,
          coalesce(sum(len(regexp_extract_all(code, '[*a]p\d\d:\d\d|\*\*\dset'))), 0) AS n_any,
          count_if(coalesce(regexp_matches(code, '^([*a]p\d\d:\d\d|\*\*\dset)'), false)) AS n_start
        FROM latest GROUP BY match_id)
SELECT match_id, 'bad_row' AS reason FROM per WHERE bad_row
UNION ALL
SELECT f.match_id, 'unfillable' FROM firsts f JOIN lasts l USING (match_id)
WHERE f.h IS NULL OR f.g IS NULL OR f.e IS NULL OR """ + " OR ".join(f"l.{c} IS NULL" for c in LINEUP) + r"""
UNION ALL
SELECT match_id, 'bad_terminator' FROM per WHERE n_any <> n_start"""

UNPIVOT_TEAMS_SQL = "WITH " + TEAM_EVENTS + """
SELECT match_id, seq, team, prefix, rally, code, elapsed_s, rot, lineup FROM team_events"""

LOCATE_SETTER_SQL = "WITH " + TEAM_EVENTS + """
SELECT match_id, seq, team, rot, setter_pos FROM team_events"""

FIND_MISMATCHES_SQL = "WITH " + TEAM_EVENTS + """
SELECT match_id, seq, team, rally, code, rot, setter_pos FROM te WHERE mism"""

SUSPECT_RALLIES_SQL = "WITH " + TEAM_EVENTS + """
SELECT match_id, team, rally, count(*)::BIGINT AS n_mismatches FROM te WHERE mism
GROUP BY match_id, team, rally"""

SUMMARIZE_RALLIES_SQL = "WITH " + TEAM_EVENTS + r"""
SELECT match_id, team, rally, count(*)::BIGINT AS n_events, bool_or(mism) AS has_mismatch,
  arg_min(setter_pos, seq) AS first_setter_pos,
  bool_or(coalesce(starts_with(code, '**'), false)) AS has_marker,
  count_if(is_serve)::BIGINT AS n_serves,
  CASE WHEN count_if(is_serve) = 1 THEN max(CASE WHEN is_serve THEN seq END) END AS serve_seq,
  count_if(coalesce(code[1] = prefix AND regexp_matches(code, '^.z\d'), false))::BIGINT AS n_rotation_codes,
  count_if(coalesce(starts_with(code, prefix || 'P'), false))::BIGINT AS n_assignments
FROM te WHERE rally IS NOT NULL GROUP BY match_id, team, rally"""

RALLIES_WITHOUT_SETTER_SQL = "WITH " + TEAM_EVENTS + """,
r AS (SELECT match_id, team, rally, bool_or(mism) AS m, arg_min(setter_pos, seq) AS first_pos,
        count_if(is_serve) AS n_serves, max(CASE WHEN is_serve THEN seq END) AS serve_seq,
        max(CASE WHEN is_serve THEN code END) AS serve_code
      FROM te WHERE rally IS NOT NULL GROUP BY match_id, team, rally)
SELECT match_id, team, rally, serve_seq, serve_code FROM r
WHERE m AND first_pos = 0 AND n_serves = 1"""

FIND_STOPS_SQL = "WITH " + TEAM_EVENTS + r""",
r AS (SELECT match_id, team, rally,
        count_if(coalesce((code[1] = prefix AND regexp_matches(code, '^.z\d'))
                          OR regexp_matches(code, '^\*\*\dset'), false)) AS n_stops,
        max(CASE WHEN coalesce((code[1] = prefix AND regexp_matches(code, '^.z\d'))
                          OR regexp_matches(code, '^\*\*\dset'), false) THEN seq END) AS stop_seq
      FROM te WHERE rally IS NOT NULL GROUP BY match_id, team, rally)
SELECT a.match_id, a.team, a.rally, b.n_stops::BIGINT AS next_stops,
       CASE WHEN b.n_stops = 1 THEN b.stop_seq END AS end_seq
FROM r a LEFT JOIN r b ON a.match_id = b.match_id AND a.team = b.team AND b.rally = a.rally + 1"""

RESOLVE_SETTERS_SQL = "WITH " + TEAM_EVENTS + """,
r AS (SELECT match_id, team, rally, count_if(is_serve) AS n_serves,
        arg_max(struct_pack(seq := seq, rot := rot, pos := setter_pos, lineup := lineup),
                CASE WHEN is_serve THEN seq END) AS s
      FROM te WHERE rally IS NOT NULL GROUP BY match_id, team, rally)
SELECT match_id, team, rally, s.seq AS serve_seq, s.rot AS old_rot, s.pos AS new_rot,
  CASE WHEN s.rot BETWEEN 1 AND 6 THEN s.lineup[s.rot] END AS old_setter,
  CASE WHEN s.pos BETWEEN 1 AND 6 THEN s.lineup[s.pos] END AS new_setter
FROM r WHERE n_serves = 1"""

SELECT_SETTERS_SQL = """
SELECT DISTINCT * FROM roster_players WHERE role = 5"""
