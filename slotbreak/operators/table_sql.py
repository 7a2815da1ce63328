"""Reference SQL (DuckDB dialect) for the per-table and display jobs, used by the tests.

Single-play statements pick the same play as the jobs: the one with the most slot
feature rows, ties to the smallest ids (``SHOWCASE`` below, built on the feature SQL).
"""

from slotbreak.operators import feature_sql as fs

_NORM = """
norm AS (
  SELECT gameId, playId, nflId, frameId, frameType, club, playDirection, event,
    CASE WHEN playDirection = 'left' THEN CAST(160 AS DOUBLE) / 3 - ry WHEN playDirection = 'right' THEN ry END AS x,
    CASE WHEN playDirection = 'left' THEN CAST(120 AS DOUBLE) - rx WHEN playDirection = 'right' THEN rx END AS y,
    s,
    CASE WHEN playDirection = 'left' THEN (CASE WHEN ro + 180 > 360 THEN ro + 180 - 360 ELSE ro + 180 END)
         WHEN playDirection = 'right' THEN ro END AS o,
    CASE WHEN playDirection = 'left' THEN (CASE WHEN rd + 180 > 360 THEN rd + 180 - 360 ELSE rd + 180 END)
         WHEN playDirection = 'right' THEN rd END AS dir
  FROM (SELECT *, x AS rx, y AS ry, o AS ro, dir AS rd FROM tracking) t0
)"""

NORMALIZE_DIRECTION_SQL = "WITH" + _NORM + """
SELECT gameId, playId, nflId, frameId, frameType, club, playDirection, event, x, y, s, o, dir FROM norm"""

HALF_SECOND_LAGS_SQL = "WITH" + _NORM + """,
n2 AS (SELECT gameId, playId, nflId, frameId, x, y, s FROM norm)
SELECT gameId, playId, nflId, frameId, x, y, s,
  lag(x, 5) OVER w AS lag_x, lag(y, 5) OVER w AS lag_y, lag(s, 5) OVER w AS lag_s
FROM n2 WINDOW w AS (PARTITION BY gameId, playId, nflId ORDER BY frameId)"""

SNAP_FRAMES_SQL = """
SELECT s.gameId, s.playId, s.nflId, s.snap_frame,
       CAST(s.snap_frame + ceil(p.timeInTackleBox * CAST(10 AS DOUBLE)) AS BIGINT) AS window_end
FROM (SELECT gameId, playId, nflId, max(frameId) AS snap_frame FROM tracking WHERE frameType = 'SNAP'
      GROUP BY gameId, playId, nflId) s
LEFT JOIN plays p ON p.gameId = s.gameId AND p.playId = s.playId"""

TRACKING_WITH_ROLES_SQL = """
SELECT t.gameId, t.playId, t.nflId, t.frameId, t.club, t.x, t.y, r.wasRunningRoute, r.routeRan,
       r.pff_defensiveCoverageAssignment, r.pff_primaryDefensiveCoverageMatchupNflId
FROM tracking t LEFT JOIN (SELECT DISTINCT * FROM player_play) r
  ON r.gameId = t.gameId AND r.playId = t.playId AND r.nflId = t.nflId"""

PLAYS_COLUMN_CLEANUP_SQL = """
SELECT gameId, playId, playDescription, quarter, down, yardsToGo, possessionTeam, defensiveTeam, yardlineSide,
  yardlineNumber, gameClock, absoluteYardlineNumber, offenseFormation, receiverAlignment, playClockAtSnap,
  passResult, passLength, playAction, dropbackType, timeToThrow, timeInTackleBox, qbSpike,
  prePenaltyYardsGained, isDropback, pff_passCoverage, pff_manZone
FROM plays"""

TRACKING_QUALITY_REPORT_SQL = """
WITH ent AS (
  SELECT gameId, playId, nflId, count(DISTINCT frameId) AS nf, min(frameId) AS lo, max(frameId) AS hi
  FROM tracking GROUP BY ALL
),
play AS (
  SELECT gameId, playId, bool_or(nflId IS NULL) AS ball, bool_or(event = 'ball_snap') AS bs,
         bool_or(frameType = 'SNAP') AS sf
  FROM tracking GROUP BY ALL
)
SELECT 'repeated_row' AS "check", CAST((SELECT count(*) FROM tracking) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracking)) AS BIGINT) AS n
UNION ALL SELECT 'null_play_direction', (SELECT count(*) FROM tracking WHERE playDirection IS NULL)
UNION ALL SELECT 'nan_measure', (SELECT count(*) FROM tracking WHERE coalesce(isnan(x), false) OR coalesce(isnan(y), false)
  OR coalesce(isnan(s), false) OR coalesce(isnan(a), false) OR coalesce(isnan(dis), false)
  OR coalesce(isnan(o), false) OR coalesce(isnan(dir), false))
UNION ALL SELECT 'play_without_ball', (SELECT count(*) FROM play WHERE NOT ball)
UNION ALL SELECT 'play_without_ball_snap', (SELECT count(*) FROM play WHERE NOT coalesce(bs, false))
UNION ALL SELECT 'play_without_snap_frame', (SELECT count(*) FROM play WHERE NOT coalesce(sf, false))
UNION ALL SELECT 'frame_gap', (SELECT count(*) FROM ent WHERE nf <> hi - lo + 1)"""

TRACKING_CLEAN_SQL = """
SELECT gameId, playId, nflId, displayName, frameId, frameType, time, jerseyNumber, club, playDirection, x, y, s, a,
  dis, CASE WHEN isnan(o) THEN NULL ELSE o END AS o, CASE WHEN isnan(dir) THEN NULL ELSE dir END AS dir, event
FROM (SELECT DISTINCT * FROM tracking)
WHERE playDirection IN ('left', 'right') AND frameType IN ('BEFORE_SNAP', 'SNAP', 'AFTER_SNAP')
  AND x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)"""

TRACKING_INGEST_SQL = """
SELECT t.gameId, t.playId, t.nflId, t.displayName, t.frameId, t.frameType, t.time, t.jerseyNumber, t.club,
  t.playDirection,
  CASE WHEN isnan(t.x) THEN NULL ELSE t.x END AS x, CASE WHEN isnan(t.y) THEN NULL ELSE t.y END AS y,
  CASE WHEN isnan(t.s) THEN NULL ELSE t.s END AS s, CASE WHEN isnan(t.a) THEN NULL ELSE t.a END AS a,
  CASE WHEN isnan(t.dis) THEN NULL ELSE t.dis END AS dis, CASE WHEN isnan(t.o) THEN NULL ELSE t.o END AS o,
  CASE WHEN isnan(t.dir) THEN NULL ELSE t.dir END AS dir, t.event, g.week
FROM tracking t LEFT JOIN (SELECT DISTINCT gameId, week FROM games) g ON g.gameId = t.gameId"""

_BOUNDS = """
st AS (SELECT gameId, playId, min(frameId) AS start_frame FROM tracking
       WHERE event IN ('ball_snap', 'autoevent_ballsnap', 'snap_direct') GROUP BY ALL),
ef AS (SELECT gameId, playId, frameId, count(DISTINCT event) AS k FROM tracking
       WHERE event IN ('fumble', 'fumble_defense_recovered', 'fumble_offense_recovered', 'out_of_bounds', 'safety',
                       'tackle', 'touchdown', 'pass_outcome_incomplete', 'pass_outcome_touchdown') GROUP BY ALL),
en AS (SELECT gameId, playId, arg_min(frameId, frameId) AS end_frame, arg_min(k, frameId) AS k FROM ef GROUP BY ALL),
bounds AS (
  SELECT coalesce(st.gameId, en.gameId) AS gameId, coalesce(st.playId, en.playId) AS playId, st.start_frame,
         en.end_frame, coalesce(en.k, 1) AS k
  FROM st FULL OUTER JOIN en ON st.gameId = en.gameId AND st.playId = en.playId
)"""

FRAME_BOUNDS_SQL = "WITH" + _BOUNDS + """
SELECT gameId, playId, start_frame, end_frame FROM (SELECT *, unnest(range(k)) AS r FROM bounds)"""

PLAY_CAPTION_SQL = """
SELECT gameId, playId,
  'Q' || CAST(quarter AS VARCHAR) || ': ' ||
  CASE WHEN strpos(playDescription, ').') > 0
       THEN substr(playDescription, 1, strpos(playDescription, ').') - 1) || ')' ||
            substr(playDescription, strpos(playDescription, ').') + 2)
       ELSE playDescription END AS caption
FROM plays"""

# The play shown by the single-play jobs.
_SHOWCASE = fs._with(*fs._CHAIN, fs._ROUTES, fs._COVERAGE, fs._FEATURES) + """,
showcase AS (SELECT gameId AS sg, playId AS sp FROM slots GROUP BY gameId, playId
             ORDER BY count(DISTINCT nflId) DESC, gameId, playId LIMIT 1)"""

PLAY_SLICE_SQL = _SHOWCASE + """
SELECT t.gameId, t.playId, t.nflId, t.frameId, t.club, t.x, t.y, t.event, p.quarter, p.possessionTeam,
       p.absoluteYardlineNumber, p.playDescription
FROM tracking t JOIN showcase ON t.gameId = sg AND t.playId = sp
LEFT JOIN plays p ON p.gameId = t.gameId AND p.playId = t.playId"""

ANIMATION_FRAMES_SQL = _SHOWCASE + "," + _BOUNDS + "," + _NORM + """
SELECT n.gameId, n.playId, n.nflId, n.frameId, n.club, CAST(160 AS DOUBLE) / 3 - n.x AS x_display, n.y AS y_display,
       CAST(b.end_frame - b.start_frame + 1 + 8 + 0 AS INTEGER) AS length
FROM norm n JOIN showcase ON n.gameId = sg AND n.playId = sp
JOIN (SELECT DISTINCT gameId, playId, start_frame, end_frame FROM bounds) b ON b.gameId = n.gameId AND b.playId = n.playId
WHERE n.frameId BETWEEN least(b.start_frame, b.end_frame) AND greatest(b.start_frame, b.end_frame)"""

MARKER_STYLE_SQL = _SHOWCASE + """
SELECT t.gameId, t.playId, t.nflId, t.frameId,
  CASE WHEN s.nflId IS NOT NULL THEN 'gold' WHEN t.club = p.possessionTeam THEN '#0080C6'
       WHEN t.club = p.defensiveTeam THEN '#03202F' WHEN t.club = 'football' THEN '#D3D3D3' END AS colour,
  CASE WHEN t.club = p.possessionTeam OR t.club = p.defensiveTeam THEN CAST(3.8 AS DOUBLE) WHEN t.club = 'football' THEN CAST(2.5 AS DOUBLE) END AS size
FROM tracking t JOIN showcase ON t.gameId = sg AND t.playId = sp
JOIN plays p ON p.gameId = t.gameId AND p.playId = t.playId
LEFT JOIN (SELECT DISTINCT gameId, playId, nflId FROM slots) s
  ON s.gameId = t.gameId AND s.playId = t.playId AND s.nflId = t.nflId"""

FRAME_ANNOTATIONS_SQL = _SHOWCASE + """,
nt AS (
  SELECT gameId, playId, nflId, frameId,
    CASE WHEN playDirection = 'left' THEN CAST(160 AS DOUBLE) / 3 - ry WHEN playDirection = 'right' THEN ry END AS x,
    CASE WHEN playDirection = 'left' THEN CAST(120 AS DOUBLE) - rx WHEN playDirection = 'right' THEN rx END AS y
  FROM (SELECT *, CASE WHEN isnan(x) THEN NULL ELSE x END AS rx, CASE WHEN isnan(y) THEN NULL ELSE y END AS ry
        FROM tracking) t0 JOIN showcase ON gameId = sg AND playId = sp
)
SELECT n.gameId, n.playId, n.nflId, n.frameId, n.x, n.y, tu.turn, l.direction_break AS route,
       s.nflId IS NOT NULL AS highlight
FROM nt n
LEFT JOIN turns tu ON tu.gameId = n.gameId AND tu.playId = n.playId AND tu.nflId = n.nflId AND tu.frameId = n.frameId
LEFT JOIN labels l ON l.gameId = n.gameId AND l.playId = n.playId AND l.nflId = n.nflId
LEFT JOIN (SELECT DISTINCT gameId, playId, nflId FROM slots) s
  ON s.gameId = n.gameId AND s.playId = n.playId AND s.nflId = n.nflId"""
