"""Reports on the study's rules and labels: hand-made rows with known answers, and laws on the tables."""

import os
from slotbreak.plans import feature_jobs

DEPTHS = [(1, 1, 10, "inside", 4.0), (1, 1, 11, "vert", None), (2, 1, 10, "inside", 2.0), (2, 1, 12, "both", None)]
DEPTH_COLUMNS = "gameId long, playId long, nflId long, direction_break string, start_break_play double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_laws_on_the_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    left = {r.stage: r for r in feature_jobs.plays_left_by_rule(spark, folder).collect()}
    assert len(left) == 10 and all(left[i].n_plays - left[i + 1].n_plays == left[i + 1].removed >= 0 for i in range(1, 10))
    assert left[7].n_plays == feature_jobs.plays_in_scope(spark, folder).select("gameId", "playId").distinct().count()
    assert left[8].n_plays == feature_jobs.slot_receivers(spark, folder).select("gameId", "playId").distinct().count()
    assert left[9].n_plays == feature_jobs.slot_feature_rows(spark, folder).select("gameId", "playId").distinct().count()
    routes = feature_jobs.slot_break_depth(spark, folder).cache()
    by_coverage = feature_jobs.routes_against_coverages(spark, folder).collect()
    assert sum(r.n_routes for r in by_coverage if r.coverage == "Man") == routes.count()
    assert all(abs(sum(r.share for r in by_coverage if r.coverage == c) - 1) < 1e-9 for c in {r.coverage for r in by_coverage})
    first = {}
    for r in feature_jobs.break_texts(spark, folder).where("frame_depth IS NOT NULL").orderBy("frameId").collect():
        first.setdefault((r.gameId, r.playId, r.nflId), r.frame_depth)
    assert first == {(r.gameId, r.playId, r.nflId): r.start_break_play for r in routes.where("start_break_play IS NOT NULL").collect()}
