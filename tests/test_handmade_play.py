"""A hand-made play with known slots, route label, break depth and defender alignment."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from slotbreak.operators.features import SlotFeatureBuild
from slotbreak.operators.separation import slot_separation
from slotbreak.schemas import CHARTING, GAMES, PBP, PLAYER_PLAY, PLAYS, TRACKING


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def _tracking_rows(play_id, with_ball):
    # Made-up positions on raw axes (x along the field, y across); the play runs right, the line is at x = 30.
    t0 = datetime.datetime(2022, 9, 11, 13, 0, 0)
    still = {10: (30.0, 5.0), 12: (29.5, 22.0), 13: (30.0, 45.0), 14: (26.0, 40.0), 15: (29.0, 35.0),
             20: (36.0, 10.0), 21: (35.0, 14.0)}
    rows = []
    for f in range(1, 41):
        frame_type = "BEFORE_SNAP" if f < 10 else "SNAP" if f == 10 else "AFTER_SNAP"
        event = "ball_snap" if f == 10 else None
        common = dict(gameId=1, playId=play_id, frameId=f, frameType=frame_type, event=event,
                      time=t0 + datetime.timedelta(seconds=f / 10), playDirection="right", a=0.0, dis=0.0)
        if with_ball:
            rows.append(_row(TRACKING, nflId=None, displayName="football", club="football", x=30.0, y=26.0,
                             s=0.0, **common))
        # Receiver 11: straight downfield to frame 20, then across towards the middle.
        if f <= 10:
            x11, y11 = 29.0, 12.0
        elif f <= 20:
            x11, y11 = 29.0 + 0.5 * (f - 10), 12.0
        else:
            x11, y11 = 34.0, 12.0 + (f - 20)
        rows.append(_row(TRACKING, nflId=11, displayName="Slot Receiver", club="AAA", x=x11, y=y11, s=5.0,
                         o=0.0, dir=0.0, jerseyNumber=11, **common))
        for n, (x, y) in still.items():
            club = "AAA" if n < 20 else "BBB"
            rows.append(_row(TRACKING, nflId=n, displayName=f"Player {n}", club=club, x=x, y=y, s=0.0,
                             o=0.0, dir=0.0, jerseyNumber=n, **common))
    return rows


@pytest.fixture(scope="module")
def build(spark):
    tracking = spark.createDataFrame(_tracking_rows(1, True) + _tracking_rows(2, False), TRACKING)
    plays = spark.createDataFrame([
        _row(PLAYS, gameId=1, playId=p, possessionTeam="AAA", defensiveTeam="BBB", absoluteYardlineNumber=30,
             yardsToGo=10, quarter=1, offenseFormation="SHOTGUN", receiverAlignment="3x1", timeInTackleBox=2.5,
             isDropback=True, pff_manZone="Man", qbSpike=False, playDescription="made-up play")
        for p in (1, 2)], PLAYS)
    roles = [_row(PLAYER_PLAY, gameId=1, playId=p, nflId=n, teamAbbr="AAA", wasRunningRoute=True)
             for p in (1, 2) for n in (10, 11, 12, 13, 14)]
    roles += [_row(PLAYER_PLAY, gameId=1, playId=p, nflId=15, teamAbbr="AAA") for p in (1, 2)]
    roles += [_row(PLAYER_PLAY, gameId=1, playId=p, nflId=d, teamAbbr="BBB", pff_defensiveCoverageAssignment="MAN",
                   pff_primaryDefensiveCoverageMatchupNflId=11) for p in (1, 2) for d in (21, 20)]
    charting = spark.createDataFrame([
        _row(CHARTING, nflverse_game_id="2022_01_BBB_AAA", nflverse_play_id=p, ftn_play_id=p,
             is_screen_pass=False, is_trick_play=False) for p in (1, 2)], CHARTING)
    pbp = spark.createDataFrame([
        _row(PBP, play_id=p, game_id="2022_01_BBB_AAA", old_game_id="1", season=2022, week=3, desc="x")
        for p in (1, 2)], PBP)
    games = spark.createDataFrame([_row(GAMES, gameId=1, season=2022, week=3, gameDate="09/11/2022",
                                        gameTimeEastern="13:00:00", homeTeamAbbr="AAA", visitorTeamAbbr="BBB")],
                                  GAMES)
    return SlotFeatureBuild(tracking, plays, spark.createDataFrame(roles, PLAYER_PLAY), charting, pbp, games)


def test_slots_with_and_without_ball(build):
    rows = {(r.playId, r.nflId): r for r in build.slots_full.collect()}
    # Play 1: only receiver 11 is inside the formation, running a route, clear of the ball and near the line.
    assert sorted(k for k in rows if k[0] == 1) == [(1, 11)]
    r = rows[(1, 11)]
    assert (r.x, r.y, r.dist_football, r.dist_outside) == (12.0, 29.0, 14.0, 7.0)
    # Play 2 has no ball row: the ball counts as minus infinity, so receiver 12 qualifies too.
    assert sorted(k for k in rows if k[0] == 2) == [(2, 11), (2, 12)]
    assert math.isinf(rows[(2, 12)].dist_football)


def test_route_label_and_break_depth(build):
    labels = {(r.playId, r.nflId): (r.direction_break, r.start_break_play) for r in build.labels.collect()}
    assert labels[(1, 11)] == ("inside", 4.0)
    assert labels[(2, 12)] == ("vert", None)


def test_first_man_defender_by_id(build):
    cov = {(r.playId, r.nflId): r for r in build.coverage.collect()}
    c = cov[(1, 11)]
    assert (c.defender_nflId, c.cb_x, c.cb_y, c.cb_align_x, c.cb_align_y) == (20, 10.0, 36.0, 2.0, 7.0)
    assert cov[(2, 12)].defender_nflId is None


def test_feature_row(build):
    rows = [r.asDict() for r in build.features.where("playId = 1").collect()]
    assert rows == [dict(gameId=1, playId=1, nflId=11, week=3, direction_break="inside", start_break_play=4.0,
                         club="AAA", yardsToGo=10, absoluteYardlineNumber=30, offenseFormation="SHOTGUN",
                         receiverAlignment="3x1", dist_football=14.0, dist_outside=7.0, cb_align_x=2.0,
                         cb_align_y=7.0)]


def test_separation_from_the_defender(build):
    # The pass leaves at frame 30, when the receiver has crossed to (34, 22); the defender stands at (36, 10).
    thrown = build.tracking.withColumn("event", F.when((F.col("frameId") == 30) & (F.col("playId") == 1), "pass_forward").otherwise(F.col("event")))
    got = {r.playId: r for r in slot_separation(thrown.union(thrown), build.coverage, build.labels).collect()}
    r = got[1]
    assert (r.nflId, r.defender_nflId, r.direction_break, r.throw_frame) == (11, 20, "inside", 30)
    assert r.sep_snap == pytest.approx(math.hypot(7, 2)) and r.sep_throw == pytest.approx(math.hypot(2, 12))
    assert 20 < r.break_frame < 25 and r.sep_break == pytest.approx(math.hypot(2, r.break_frame - 18))
    assert len(got) == 2 and (got[2].throw_frame, got[2].sep_throw) == (None, None)


def test_separation_without_a_position(build):
    # The defender's row at the snap is missing and the receiver has no coordinate at the break.
    lost = build.tracking.where("NOT (nflId = 20 AND frameType = 'SNAP')").withColumn("x", F.expr("if(nflId = 11 AND frameId > 10, NULL, x)"))
    rows = slot_separation(lost, build.coverage, build.labels).collect()
    assert len(rows) == 2 and all((r.sep_snap, r.sep_break, r.sep_throw) == (None, None, None) for r in rows)
