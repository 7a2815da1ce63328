"""The feature build in Spark equals the reference SQL run in DuckDB."""

import pytest

from slotbreak.operators import feature_sql as q
from slotbreak.plans import feature_jobs as jobs
from slotbreak.plans import model_jobs
from tests.compare import assert_same

CASES = [
    (jobs.charting_with_game_ids, q.CHARTING_ID_BRIDGE_SQL),
    (jobs.plays_in_scope, q.PLAY_SCOPE_SQL),
    (jobs.formation_extent_at_snap, q.SNAP_FORMATION_EXTENT_SQL),
    (jobs.slot_receivers, q.DETECT_SLOTS_SQL),
    (jobs.slot_frame_turns, q.FRAME_TURNS_SQL),
    (jobs.slot_route_direction, q.ROUTE_DIRECTION_SQL),
    (jobs.slot_break_depth, q.BREAK_DEPTH_SQL),
    (jobs.slot_coverage_alignment, q.COVERAGE_ALIGNMENT_SQL),
    (jobs.slot_feature_rows, q.SLOT_FEATURES_SQL),
    (jobs.direction_model_table, q.FEATURES_DIRECTION_SQL),
    (jobs.depth_model_table, q.FEATURES_DEPTH_SQL),
    (model_jobs.route_mix, q.ROUTE_MIX_BY_FORMATION_SQL),
    (model_jobs.defender_leverage, q.DEFENDER_LEVERAGE_BY_ROUTE_SQL),
    (jobs.league_trend, q.INTRO_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    n = assert_same(job(spark, folder), folder, sql)
    assert n > 0
