"""Reference SQL (DuckDB dialect) for the feature build, used by the tests.

Each constant states one query's result over the source tables registered as views
under their own names.  The SQL follows the definitions in the operator modules
step by step, in plain set-based form, so that the Spark plans can be checked
against an independent engine.
"""

# Distinct tracking rows, NaN measures as NULL, positions normalised so the offence moves up.
_TRK = """
trk_raw AS (
  SELECT DISTINCT gameId, playId, nflId, displayName, frameId, frameType, club, playDirection, event,
    CASE WHEN isnan(x) THEN NULL ELSE x END AS rx,
    CASE WHEN isnan(y) THEN NULL ELSE y END AS ry,
    CASE WHEN isnan(s) THEN NULL ELSE s END AS s
  FROM tracking
),
trk AS (
  SELECT gameId, playId, nflId, displayName, frameId, frameType, club, playDirection, event, s,
    CASE WHEN playDirection = 'left' THEN CAST(160 AS DOUBLE) / 3 - ry WHEN playDirection = 'right' THEN ry END AS x,
    CASE WHEN playDirection = 'left' THEN CAST(120 AS DOUBLE) - rx WHEN playDirection = 'right' THEN rx END AS y
  FROM trk_raw
)"""

_BRIDGE = """
bridge AS (
  SELECT c.nflverse_game_id, c.nflverse_play_id, c.ftn_play_id,
    CASE WHEN regexp_full_match(trim(p.old_game_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.old_game_id) AS BIGINT) END AS gameId,
    c.is_screen_pass, c.is_trick_play, c.is_motion, c.is_qb_out_of_pocket, c.starting_hash, c.qb_location
  FROM (SELECT DISTINCT * FROM charting) c
  LEFT JOIN pbp p ON c.nflverse_game_id = p.game_id AND c.nflverse_play_id = p.play_id
)"""

_SCOPE = """
scope AS (
  SELECT gameId, playId, possessionTeam, absoluteYardlineNumber, yardsToGo, quarter, offenseFormation,
         receiverAlignment, timeInTackleBox, playDescription
  FROM plays pl
  WHERE isDropback = true AND pff_manZone = 'Man' AND qbSpike = false
    AND EXISTS (
      SELECT 1 FROM bridge b WHERE b.gameId = pl.gameId AND b.nflverse_play_id = pl.playId
      GROUP BY b.gameId, b.nflverse_play_id
      HAVING bool_and(coalesce(NOT b.is_screen_pass AND NOT b.is_trick_play, false)))
)"""

_SLOTS = """
roles AS (SELECT DISTINCT * FROM player_play),
snaprows AS (
  SELECT t.gameId, t.playId, t.nflId, t.frameId, t.club, t.playDirection, t.x, t.y,
         s.absoluteYardlineNumber, s.timeInTackleBox
  FROM trk t JOIN scope s ON t.gameId = s.gameId AND t.playId = s.playId
  WHERE t.event = 'ball_snap' AND (t.club = s.possessionTeam OR t.club = 'football')
),
ext AS (
  SELECT gameId, playId, min(x) AS lft, max(x) AS rgt, max(CASE WHEN club = 'football' THEN x END) AS ball_x
  FROM snaprows GROUP BY gameId, playId
),
cand AS (
  SELECT r.*, e.lft, e.rgt, coalesce(e.ball_x, CAST('-inf' AS DOUBLE)) AS bx, ro.wasRunningRoute,
    CASE WHEN r.playDirection = 'right' THEN CAST(r.absoluteYardlineNumber AS DOUBLE)
         WHEN r.playDirection = 'left' THEN CAST(120 AS DOUBLE) - r.absoluteYardlineNumber END AS yl
  FROM snaprows r JOIN ext e ON r.gameId = e.gameId AND r.playId = e.playId
  LEFT JOIN roles ro ON ro.gameId = r.gameId AND ro.playId = r.playId AND ro.nflId = r.nflId
),
slots AS (
  SELECT gameId, playId, nflId, frameId, club, x, y, yl, timeInTackleBox,
         abs(x - bx) AS dist_football, least(abs(x - lft), abs(x - rgt)) AS dist_outside
  FROM cand
  WHERE lft < x AND x < rgt AND wasRunningRoute = true AND (x < bx - 5 OR x > bx + 5) AND NOT (yl - y > 3)
)"""

_ROUTES = """
ents AS (SELECT gameId, playId, nflId, max(yl) AS yl, max(timeInTackleBox) AS tib FROM slots GROUP BY ALL),
ftr AS (
  SELECT t.gameId, t.playId, t.nflId, t.frameId, t.frameType, t.x, t.y, e.yl, e.tib,
    lag(t.x, 5) OVER w AS lag_x, lag(t.y, 5) OVER w AS lag_y, lag(t.s, 5) OVER w AS lag_s,
    max(CASE WHEN t.frameType = 'SNAP' THEN t.frameId END) OVER (PARTITION BY t.gameId, t.playId, t.nflId) AS snap_frame
  FROM trk t JOIN ents e ON t.gameId = e.gameId AND t.playId = e.playId AND t.nflId = e.nflId
  WINDOW w AS (PARTITION BY t.gameId, t.playId, t.nflId ORDER BY t.frameId)
),
turns0 AS (
  SELECT *, degrees(atan2(y - lag_y, x - lag_x)) AS ang_deg FROM ftr
  WHERE frameType = 'AFTER_SNAP' AND frameId < snap_frame + ceil(tib * CAST(10 AS DOUBLE))
),
turns AS (
  SELECT *, CASE
    WHEN ((ang_deg > -45 AND ang_deg < 45) OR ang_deg > 135 OR ang_deg < -135) AND lag_s > 1
         AND abs(CAST(26 AS DOUBLE) - x) < abs(CAST(26 AS DOUBLE) - lag_x) THEN 'inside'
    WHEN ((ang_deg > -45 AND ang_deg < 45) OR ang_deg > 135 OR ang_deg < -135) AND lag_s > 1
         AND abs(CAST(157 AS DOUBLE) / 6 - x) > abs(CAST(157 AS DOUBLE) / 6 - lag_x) THEN 'outside'
    ELSE 'vert' END AS turn
  FROM turns0
),
lab0 AS (
  SELECT gameId, playId, nflId, bool_or(turn = 'inside') AS has_in, bool_or(turn = 'outside') AS has_out,
         arg_min(y, frameId) FILTER (WHERE turn = 'inside') AS y_in,
         arg_min(y, frameId) FILTER (WHERE turn = 'outside') AS y_out, max(yl) AS yl
  FROM turns GROUP BY gameId, playId, nflId
),
labels AS (
  SELECT gameId, playId, nflId,
    CASE WHEN has_in AND has_out THEN 'both' WHEN has_in THEN 'inside' WHEN has_out THEN 'outside' ELSE 'vert' END AS direction_break,
    CASE WHEN has_in AND NOT has_out THEN y_in - yl WHEN has_out AND NOT has_in THEN y_out - yl END AS start_break_play
  FROM lab0
)"""

_COVERAGE = """
defenders AS (
  SELECT gameId, playId, nflId AS defender_nflId, pff_primaryDefensiveCoverageMatchupNflId AS covered
  FROM roles WHERE pff_defensiveCoverageAssignment = 'MAN' AND pff_primaryDefensiveCoverageMatchupNflId IS NOT NULL
),
placed AS (
  SELECT d.gameId, d.playId, d.covered, d.defender_nflId, t.x AS cb_x, t.y AS cb_y,
    row_number() OVER (PARTITION BY d.gameId, d.playId, d.covered ORDER BY d.defender_nflId, t.frameId) AS rn
  FROM defenders d JOIN trk t ON t.gameId = d.gameId AND t.playId = d.playId AND t.nflId = d.defender_nflId
  WHERE t.frameType = 'SNAP'
),
cov AS (
  SELECT s.gameId, s.playId, s.nflId, s.club, s.x, s.y, s.dist_football, s.dist_outside,
    p.defender_nflId, p.cb_x, p.cb_y,
    CASE WHEN p.cb_x > CAST(157 AS DOUBLE) / 6 THEN p.cb_x - s.x
         WHEN NOT (p.cb_x > CAST(157 AS DOUBLE) / 6) THEN s.x - p.cb_x END AS cb_align_x,
    p.cb_y - s.y AS cb_align_y
  FROM slots s LEFT JOIN placed p ON p.gameId = s.gameId AND p.playId = s.playId AND p.covered = s.nflId AND p.rn = 1
)"""

_FEATURES = """
features AS (
  SELECT c.gameId, c.playId, c.nflId, g.week, l.direction_break, l.start_break_play, c.club, sc.yardsToGo,
    sc.absoluteYardlineNumber, sc.offenseFormation, sc.receiverAlignment, c.dist_football, c.dist_outside,
    c.cb_align_x, c.cb_align_y
  FROM cov c
  JOIN labels l ON l.gameId = c.gameId AND l.playId = c.playId AND l.nflId = c.nflId
  JOIN scope sc ON sc.gameId = c.gameId AND sc.playId = c.playId
  LEFT JOIN (SELECT DISTINCT gameId, week FROM games) g ON g.gameId = c.gameId
),
fperiod AS (
  SELECT *, CASE WHEN week BETWEEN 1 AND 7 THEN 'train' WHEN week BETWEEN 8 AND 9 THEN 'test' END AS period
  FROM features
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_CHAIN = (_TRK, _BRIDGE, _SCOPE, _SLOTS)

CHARTING_ID_BRIDGE_SQL = _with(_BRIDGE) + "\nSELECT * FROM bridge"

PLAY_SCOPE_SQL = _with(_BRIDGE, _SCOPE) + "\nSELECT * FROM scope"

SNAP_FORMATION_EXTENT_SQL = _with(_TRK, _BRIDGE, _SCOPE, _SLOTS) + (
    "\nSELECT gameId, playId, lft AS \"left\", rgt AS \"right\", ball_x FROM ext")

DETECT_SLOTS_SQL = _with(*_CHAIN) + (
    "\nSELECT gameId, playId, nflId, club, x, y, dist_football, dist_outside FROM slots")

FRAME_TURNS_SQL = _with(*_CHAIN, _ROUTES) + (
    "\nSELECT gameId, playId, nflId, frameId, ang_deg, turn FROM turns")

ROUTE_DIRECTION_SQL = _with(*_CHAIN, _ROUTES) + (
    "\nSELECT gameId, playId, nflId, direction_break FROM labels")

BREAK_DEPTH_SQL = _with(*_CHAIN, _ROUTES) + (
    "\nSELECT gameId, playId, nflId, direction_break, start_break_play FROM labels")

COVERAGE_ALIGNMENT_SQL = _with(*_CHAIN, _COVERAGE) + (
    "\nSELECT gameId, playId, nflId, defender_nflId, cb_x, cb_y, cb_align_x, cb_align_y FROM cov")

SLOT_FEATURES_SQL = _with(*_CHAIN, _ROUTES, _COVERAGE, _FEATURES) + "\nSELECT * FROM features"

# Slot receivers of the seasons with recorded snaps: the same rules on one row per player.
SEASON_FEATURES_SQL = _with(*_CHAIN, _ROUTES, _COVERAGE, _FEATURES) + """,
recorded AS (
  SELECT s.gameId, s.playId, s.nflId, s.club, s.wasRunningRoute, s.direction_break, s.start_break_play, p.season, p.week, p.yardsToGo,
    p.absoluteYardlineNumber, p.offenseFormation, p.receiverAlignment,
    CASE playDirection WHEN 'left' THEN CAST(160 AS DOUBLE) / 3 - s.y WHEN 'right' THEN s.y END AS x,
    CASE playDirection WHEN 'left' THEN CAST(120 AS DOUBLE) - s.x WHEN 'right' THEN s.x END AS y,
    CASE playDirection WHEN 'left' THEN CAST(160 AS DOUBLE) / 3 - defender_y WHEN 'right' THEN defender_y END AS dx,
    CASE playDirection WHEN 'left' THEN CAST(120 AS DOUBLE) - defender_x WHEN 'right' THEN defender_x END AS dy,
    CASE playDirection WHEN 'left' THEN CAST(120 AS DOUBLE) - absoluteYardlineNumber WHEN 'right' THEN absoluteYardlineNumber END AS line
  FROM (SELECT DISTINCT * FROM season_snaps) s JOIN season_plays p ON p.gameId = s.gameId AND p.playId = s.playId
  WHERE isDropback AND pff_manZone = 'Man' AND NOT is_screen_pass AND NOT is_trick_play AND NOT qbSpike
    AND s.club IN (p.possessionTeam, 'football')
),
recorded_plays AS (
  SELECT *, min(x) OVER play AS lft, max(x) OVER play AS rgt,
    coalesce(max(CASE WHEN club = 'football' THEN x END) OVER play, CAST('-inf' AS DOUBLE)) AS bx
  FROM recorded WINDOW play AS (PARTITION BY gameId, playId)
)
SELECT wk.season, f.week, f.gameId, f.playId, f.nflId, direction_break, start_break_play, club, yardsToGo, absoluteYardlineNumber,
  offenseFormation, receiverAlignment, dist_football, dist_outside, cb_align_x, cb_align_y
FROM features f LEFT JOIN (SELECT DISTINCT gameId, season FROM games) wk ON wk.gameId = f.gameId
UNION ALL
SELECT season, week, gameId, playId, nflId, direction_break, start_break_play, club, yardsToGo, absoluteYardlineNumber,
  offenseFormation, receiverAlignment, abs(x - bx), least(abs(x - lft), abs(x - rgt)),
  CASE WHEN dx > CAST(157 AS DOUBLE) / 6 THEN dx - x ELSE x - dx END, dy - y
FROM recorded_plays WHERE lft < x AND x < rgt AND wasRunningRoute AND (x < bx - 5 OR x > bx + 5) AND NOT line - y > 3 AND direction_break IS NOT NULL"""

_TEXTS = " UNION ALL ".join(f"SELECT season, '{c}' AS feature, {c} AS v FROM f"
                            for c in ("club", "offenseFormation", "receiverAlignment", "direction_break"))
_NUMBERS = " UNION ALL ".join(f"SELECT season, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM f WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
                              for c in ("yardsToGo", "absoluteYardlineNumber", "dist_football", "dist_outside", "cb_align_x", "cb_align_y", "start_break_play"))
_COUNTS = """SELECT y.season, feature, v, count(*) FILTER (t.season = y.season) AS c, count(*) FILTER (t.season = y.season_before) AS b
  FROM years y JOIN {} t ON t.season IN (y.season, y.season_before) WHERE y.season_before IS NOT NULL GROUP BY ALL"""

SEASON_DRIFT_SQL = f"""WITH f AS (SELECT * FROM ({SEASON_FEATURES_SQL}) WHERE season IS NOT NULL),
years AS (SELECT season, lag(season) OVER (ORDER BY season) AS season_before FROM (SELECT DISTINCT season FROM f)),
texts AS ({_TEXTS}),
numbers AS ({_NUMBERS}),
text_counts AS ({_COUNTS.format("texts")}),
number_counts AS ({_COUNTS.format("numbers")}),
running AS (SELECT *, sum(c) OVER upto AS cc, sum(b) OVER upto AS cb, sum(c) OVER whole AS n, sum(b) OVER whole AS nb FROM number_counts
  WINDOW whole AS (PARTITION BY season, feature), upto AS (PARTITION BY season, feature ORDER BY v)),
totals AS (SELECT *, sum(c) OVER whole AS n, sum(b) OVER whole AS nb FROM text_counts WINDOW whole AS (PARTITION BY season, feature)),
changes AS (
  SELECT season, feature, max(n) AS n, max(nb) AS nb, sum(abs(c / n - b / nb)) / 2 AS change FROM totals GROUP BY ALL
  UNION ALL
  SELECT season, feature, max(n), max(nb), CASE WHEN max(n) > 0 AND max(nb) > 0 THEN max(abs(cc / n - cb / nb)) END FROM running GROUP BY ALL
)
SELECT y.season, k.feature, y.season_before, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(nb, 0) AS BIGINT) AS n_before, change
FROM years y CROSS JOIN (SELECT DISTINCT feature FROM texts UNION SELECT DISTINCT feature FROM numbers) k
LEFT JOIN changes ch ON ch.season = y.season AND ch.feature = k.feature
WHERE y.season_before IS NOT NULL"""

FEATURES_DIRECTION_SQL = _with(*_CHAIN, _ROUTES, _COVERAGE, _FEATURES) + """
SELECT gameId, playId, nflId, period, direction_break, club, yardsToGo, absoluteYardlineNumber,
       offenseFormation, receiverAlignment, dist_football, dist_outside, cb_align_x, cb_align_y
FROM fperiod"""

FEATURES_DEPTH_SQL = _with(*_CHAIN, _ROUTES, _COVERAGE, _FEATURES) + """
SELECT gameId, playId, nflId, period, start_break_play, club, yardsToGo, absoluteYardlineNumber,
       offenseFormation, receiverAlignment, dist_football, dist_outside, cb_align_x, cb_align_y
FROM fperiod WHERE start_break_play IS NOT NULL"""

ROUTE_MIX_BY_FORMATION_SQL = _with(*_CHAIN, _ROUTES, _COVERAGE, _FEATURES) + """
SELECT offenseFormation, receiverAlignment, direction_break, n_routes,
       n_routes / sum(n_routes) OVER (PARTITION BY offenseFormation, receiverAlignment) AS share,
       mean_break_depth, mean_dist_football
FROM (SELECT offenseFormation, receiverAlignment, direction_break, count(*) AS n_routes,
             avg(start_break_play) AS mean_break_depth, avg(dist_football) AS mean_dist_football
      FROM features GROUP BY ALL)"""

DEFENDER_LEVERAGE_BY_ROUTE_SQL = _with(*_CHAIN, _ROUTES, _COVERAGE, _FEATURES) + """
SELECT direction_break, count(*) AS n_routes, count(cb_align_x) AS n_with_defender,
       avg(CASE WHEN cb_align_x IS NOT NULL THEN CAST(cb_align_x > 0 AS DOUBLE) END) AS outside_leverage_share,
       avg(cb_align_x) AS mean_cb_align_x, avg(cb_align_y) AS mean_cushion
FROM features GROUP BY direction_break"""

# Zone-coverage rate of all plays and slot rate of all dropbacks, per season; the slot
# rule is the one above, applied to every dropback instead of the plays in scope.
INTRO_TREND_SQL = "WITH" + _TRK + """,
scope AS (SELECT gameId, playId, possessionTeam, absoluteYardlineNumber, timeInTackleBox
          FROM plays WHERE isDropback = true),""" + _SLOTS.lstrip() + """,
wk AS (SELECT DISTINCT ON (gameId) gameId, season, week FROM games),
p AS (SELECT pl.*, wk.season, wk.week FROM plays pl LEFT JOIN wk USING (gameId)),
zone AS (SELECT season, week, count(*) AS n_plays,
                avg(CASE WHEN pff_manZone IS NOT NULL THEN CAST(pff_manZone = 'Zone' AS DOUBLE) END) AS zone_rate
         FROM p GROUP BY season, week),
withslot AS (SELECT DISTINCT gameId, playId FROM slots),
slot AS (SELECT p.season, p.week, count(*) AS n_dropbacks,
                avg(CASE WHEN w.gameId IS NOT NULL THEN 1.0 ELSE 0.0 END) AS slot_rate
         FROM p LEFT JOIN withslot w ON w.gameId = p.gameId AND w.playId = p.playId
         WHERE p.isDropback = true GROUP BY p.season, p.week)
SELECT zone.season, zone.week, n_plays, zone_rate, n_dropbacks, slot_rate FROM zone LEFT JOIN slot USING (season, week)"""
