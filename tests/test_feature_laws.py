"""Laws of the feature build: labels do not depend on row order or on which way a play runs."""

import os

from pyspark.sql import functions as F

from slotbreak.operators.features import SlotFeatureBuild
from slotbreak.sources.tables import Tables


def _labels(build):
    return sorted(tuple(r) for r in build.labels.select("gameId", "playId", "nflId", "direction_break",
                                                        "start_break_play").collect())


def _build(t, tracking, plays):
    return SlotFeatureBuild(tracking, plays, t.player_play, t.charting, t.pbp, t.games)


def test_labels_survive_shuffled_rows(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    base = _labels(_build(t, t.tracking_measures, t.plays))
    shuffled = t.tracking_measures.orderBy(F.rand(5)).repartition(7)
    assert base and _labels(_build(t, shuffled, t.plays)) == base


def test_labels_survive_mirroring(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    base = _labels(_build(t, t.tracking_measures, t.plays))
    # The same plays run the other way: raw positions reflected, direction and line of scrimmage flipped.
    flip = F.when(F.col("playDirection") == "left", "right").when(F.col("playDirection") == "right", "left")
    mirrored = t.tracking_measures.withColumns({
        "x": F.lit(120.0) - F.col("x"), "y": F.lit(160.0 / 3.0) - F.col("y"), "playDirection": flip})
    plays = t.plays.withColumn("absoluteYardlineNumber", F.lit(120) - F.col("absoluteYardlineNumber"))
    got = _labels(_build(t, mirrored, plays))
    assert [r[:4] for r in got] == [r[:4] for r in base]
    for a, b in zip(got, base):
        assert (a[4] is None and b[4] is None) or abs(a[4] - b[4]) < 1e-9
