"""Route summaries on hand-made rows with known answers."""

import os

from slotbreak.operators.route_summary import break_depth_by_down, play_route_summary
from slotbreak.plans import feature_jobs

DEPTHS = [(1, 1, 10, "inside", 4.0), (1, 1, 11, "vert", None), (1, 2, 10, "inside", -2.0), (1, 2, 11, "inside", 3.0), (1, 2, 12, "outside", 1.0)]
DEPTH_COLUMNS = "gameId long, playId long, nflId long, direction_break string, start_break_play double"


def test_play_without_slots_and_repeated_snap_rows(spark):
    plays = spark.createDataFrame([(1, 1, "A"), (1, 2, "A"), (2, 1, "B")], "gameId long, playId long, possessionTeam string")
    slots = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 1, 11), (1, 1, 13), (1, 2, 10), (1, 2, 11), (1, 2, 12)], "gameId long, playId long, nflId long")
    games = spark.createDataFrame([(1, 5)], "gameId long, week int")
    got = sorted(map(tuple, play_route_summary(plays, slots, spark.createDataFrame(DEPTHS, DEPTH_COLUMNS), games).collect()))
    assert got == [(1, 1, 5, "A", 3, 1, 0, 0, 1, 4.0), (1, 2, 5, "A", 3, 2, 1, 0, 0, 2 / 3), (2, 1, None, "B", 0, 0, 0, 0, 0, None)]


def test_depth_by_down(spark):
    plays = spark.createDataFrame([(1, 1, 3, 8), (1, 2, 3, 8)], "gameId long, playId long, down int, yardsToGo int")
    got = sorted(map(tuple, break_depth_by_down(spark.createDataFrame(DEPTHS, DEPTH_COLUMNS), plays).collect()))
    assert got == [(3, 8, "inside", 3, 5 / 3, 3.0), (3, 8, "outside", 1, 1.0, 1.0)]


def test_jobs_cover_all_plays_and_routes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plays = feature_jobs.play_routes(spark, folder).collect()
    assert len(plays) == feature_jobs.plays_in_scope(spark, folder).select("gameId", "playId").distinct().count()
    routes = feature_jobs.slot_break_depth(spark, folder).where("start_break_play IS NOT NULL").count()
    assert sum(r.n_routes for r in feature_jobs.depth_by_down(spark, folder).collect()) == routes
