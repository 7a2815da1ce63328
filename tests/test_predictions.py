"""Scores of new rows and of one play, from models that are fitted once."""

import random
from collections import Counter

from slotbreak.ml.models import TuningDesign
from slotbreak.plans import backtest_jobs, feature_jobs, model_jobs

SMALL = TuningDesign(size=2, folds=2, repeats=1, trees=(1, 3), tree_depth=(1, 2))


def test_new_weeks_and_snap_texts(spark, sf001):
    scores = model_jobs.new_week_scores(spark, sf001, SMALL).collect()
    weeks = {r.gameId: r.week for r in spark.read.parquet(f"{sf001}/games.parquet").collect()}
    slots = feature_jobs.slot_receivers(spark, sf001).select("gameId", "playId", "nflId").collect()
    assert Counter((r.gameId, r.playId, r.nflId) for r in scores) == Counter(tuple(r) for r in slots if weeks[r.gameId] in (8, 9))
    assert all(r.prob_inside is None or 0 <= r.prob_inside <= 1 for r in scores)
    texts = model_jobs.snap_prediction_texts(spark, sf001, SMALL).collect()
    assert len(texts) == feature_jobs.slot_feature_rows(spark, sf001).count()
    for r in texts:
        assert r.label.split("\n")[-3:-1] == ["", f"direction prediction: {r.predicted_direction}"]


def made_up_features(spark):
    """A made-up stored feature table in which the distance to the ball tells the direction."""
    rng, rows = random.Random(6), []
    for i in range(240):
        side = rng.choice(["inside", "outside"])
        rows.append((i, 1, 10, rng.randint(1, 9), side, 5.0 + rng.random(), "A", 10, 30, "SHOTGUN", "2x2",
                     rng.gauss(8 if side == "inside" else 12, 1), 3.0, rng.random(), 5.0))
    columns = ("gameId long, playId long, nflId long, week int, direction_break string, start_break_play double, club string, yardsToGo int, "
               "absoluteYardlineNumber int, offenseFormation string, receiverAlignment string, dist_football double, dist_outside double, "
               "cb_align_x double, cb_align_y double")
    return spark.createDataFrame(rows, columns)


def test_season_replay_knows_earlier_weeks_only(spark, tmp_path, monkeypatch):
    whole, short = str(tmp_path / "season"), str(tmp_path / "short")
    made_up_features(spark).where("week <= 4").write.parquet(whole)
    spark.read.parquet(whole).where("week < 4").write.parquet(short)
    monkeypatch.setattr(model_jobs, "feature_table", lambda spark, folder: spark.read.parquet(folder))
    scored = backtest_jobs.season_replayed(spark, whole)
    rows = scored.collect()
    weeks = Counter(r.week for r in spark.read.parquet(whole).collect())
    assert Counter(r.week for r in rows) == Counter({w: n for w, n in weeks.items() if w > 1})
    assert all(r.n_train == sum(n for w, n in weeks.items() if w < r.week) and 0 <= r.prob_inside <= 1 for r in rows)
    assert sorted(r for r in rows if r.week < 4) == sorted(backtest_jobs.season_replayed(spark, short).collect())
    errors = {r.week: r for r in backtest_jobs.week_errors(scored).collect()}
    last = [r for r in rows if r.week == 4]
    pairs = [(a.prob_inside, b.prob_inside) for a in last for b in last if a.direction_break == "inside" and b.direction_break == "outside"]
    assert abs(errors[4].auc - sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)) < 1e-9 and errors[4].auc > 0.8
    assert abs(errors[4].rmse ** 2 - sum((r.start_break_play - r.predicted_depth) ** 2 for r in last) / len(last)) < 1e-9
