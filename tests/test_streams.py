"""Streaming ingest and route labels: late and repeated rows, a stop and a restart from the checkpoint."""

import math
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F
from slotbreak.sources.tables import Tables
from slotbreak.streaming import play_summary


def _bag(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _arrivals(spark, folder, out, files=6):
    """Tracking rows in file order, cut into files that arrive one by one (late rows stay late)."""
    t = Tables(spark, folder).tracking.withColumn("_order", F.monotonically_increasing_id())
    t.repartitionByRange(files, "_order").sortWithinPartitions("_order").drop("_order").write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def test_play_summary_with_restart_and_repeats(spark, sf001, tmp_path):
    files = _arrivals(spark, sf001, str(tmp_path / "all"), files=3)
    src = tmp_path / "src"
    src.mkdir()
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    for arrived in (files[2:], files[:2]):  # the oldest rows come last, after a restart
        for f in arrived:
            shutil.copy(f, src)
        play_summary.start_play_summary(spark, str(src), log, ckpt, files_per_trigger=1).awaitTermination()
    shutil.copy(files[0], src / "again.parquet")
    play_summary.start_play_summary(spark, str(src), log, ckpt).awaitTermination()
    want = play_summary.play_summary(Tables(spark, sf001).tracking)
    assert _bag(play_summary.read_play_summary(spark, log).collect()) == _bag(want.collect())


def test_play_summary_of_a_made_up_play(spark):
    rows = [(1, 1, None, 5, "SNAP", None), (1, 1, 7, 5, "SNAP", None), (1, 1, 7, 9, "AFTER_SNAP", "touchdown"), (1, 1, 7, 9, "AFTER_SNAP", "tackle"),
            (1, 1, 8, 12, "AFTER_SNAP", "fumble"), (1, 2, 7, 3, None, None)]
    made = spark.createDataFrame(rows * 2, "gameId long, playId long, nflId long, frameId int, frameType string, event string").withColumn("time", F.lit(None).cast("timestamp_ntz"))
    assert sorted(tuple(r) for r in play_summary.play_summary(made).collect()) == [
        (1, 1, 3, 5, 9, "tackle", 3, None, None), (1, 2, 1, None, None, None, 1, None, None)]
