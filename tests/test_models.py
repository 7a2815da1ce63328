"""Fitted models on made-up feature rows that carry a real signal."""

import math
import random

import pytest

from slotbreak.ml import metrics, models, softmax
from slotbreak.ml.models import DIRECTION, DIRECTION_4, BoostConfig, DesignMatrix, FittedModel, Task, fit, fit_and_score


def rows_with_signal(spark, classes, n, seed):
    rng = random.Random(seed)
    made = []
    for i in range(n):
        k = rng.randrange(len(classes))
        made.append((i, classes[k], rng.choice("LMR"), k + rng.gauss(0, 0.4), rng.random()))
    return spark.createDataFrame(made, "id int, direction_break string, hash string, width double, noise double")


def test_boosting_with_many_trees_stops_early_and_learns(spark):
    train, new = (rows_with_signal(spark, ["outside", "inside"], 200, s) for s in (1, 2))
    matrix = DesignMatrix.learn(train, ["hash"], ["width", "noise"])
    scored = fit_and_score(DIRECTION, BoostConfig(trees=300, tree_depth=2, learn_rate=0.3), matrix, train, new, 7, ["id", "direction_break"])
    assert metrics.binary_auc(scored, "prob_inside", "direction_break", "inside").first()["auc"] > 0.85


class OneSplit:
    """A regression tree with one split, restated: the cut with the least squared error, and the mean on either side."""

    def __init__(self, xs, ys):
        def error(cut):
            sides = [[y for x, y in zip(xs, ys) if (x <= cut) == left] for left in (True, False)]
            return sum(sum((y - sum(s) / len(s)) ** 2 for y in s) for s in sides), cut
        self.cut = min(error(cut) for cut in sorted(set(xs))[:-1])[1]
        self.means = {left: sum(y for x, y in zip(xs, ys) if (x <= self.cut) == left) / sum((x <= self.cut) == left for x in xs) for left in (True, False)}

    def __call__(self, x):
        return self.means[x <= self.cut]


def test_four_class_probabilities_equal_a_restatement(spark):
    rng, classes = random.Random(36), DIRECTION_4.classes  # made-up rows without tied splits
    rows = [(float(x), classes[min(3, max(0, x // 10 + rng.choice([0, 0, 0, 1])))]) for x in range(40)]
    train = spark.createDataFrame(rows, "x double, direction_break string")
    model = fit(DIRECTION_4, BoostConfig(trees=12, tree_depth=1, learn_rate=0.5), DesignMatrix({}, ["x"]), train, 7)
    xs = [x for x, _ in rows]
    scores = {c: [math.log(sum(k == c for _, k in rows) / len(rows))] * len(rows) for c in classes}
    shares = lambda i: {c: math.exp(scores[c][i]) / sum(math.exp(scores[k][i]) for k in classes) for c in classes}
    for _ in range(12):
        now = [shares(i) for i in range(len(rows))]
        for c in classes:
            tree = OneSplit(xs, [(k == c) - p[c] for (_, k), p in zip(rows, now)])
            scores[c] = [s + 0.5 * tree(x) for s, x in zip(scores[c], xs)]
    got = {r.x: r for r in model.score(train, ["x"]).collect()}
    for i, x in enumerate(xs):
        assert [got[x][f"prob_{c}"] for c in classes] == pytest.approx([shares(i)[c] for c in classes], abs=1e-9)


@pytest.mark.parametrize("task", [DIRECTION, DIRECTION_4, Task("width", "width", "regression")])
@pytest.mark.parametrize("n", [6, 60])
def test_the_final_fit_has_all_rows_and_no_fixed_number_of_trees(spark, monkeypatch, task, n):
    fits = []
    monkeypatch.setattr(models, "_boosted", lambda task, config, rows, *more: fits.append((config.trees, rows.count())))
    monkeypatch.setattr(models, "_useful_trees", lambda task, config, marked, *more: fits.append((config.trees, marked.where("_held").count())) or 17)
    train = rows_with_signal(spark, ["outside", "inside"], n, 9)
    fit(task, BoostConfig(trees=40, tree_depth=1, learn_rate=0.01), DesignMatrix.learn(train, ["hash"], ["width", "noise"]), train, 7)
    assert [f[0] for f in fits] == [40, 17] and fits[1][1] == n and fits[0][1] > 0


@pytest.mark.parametrize("task, rate", [(DIRECTION, 1.9e-4), (Task("width", "width", "regression"), 4e-5)])
def test_no_search_for_trees_where_the_rate_allows_one_only(spark, monkeypatch, task, rate):
    train = rows_with_signal(spark, ["outside", "inside"], 80, 5)
    matrix, config = DesignMatrix.learn(train, ["hash"], ["width", "noise"]), BoostConfig(trees=40, tree_depth=3, learn_rate=rate)
    known = models.TrainingRows.of(task, matrix, train)
    assert not models.second_tree_may_help(task, config, known.spread)
    assert models._useful_trees(task, config, known.marked(), known.shares, 7) == 1  # what the search would find
    monkeypatch.setattr(models, "_useful_trees", None)
    assert fit(task, config, matrix, train, 7).model.getNumTrees == 1


def test_four_classes_need_no_round_where_the_rate_is_too_low(spark, monkeypatch):
    train = rows_with_signal(spark, DIRECTION_4.classes, 80, 5)
    monkeypatch.setattr(softmax, "RandomForestRegressor", None)
    model = fit(DIRECTION_4, BoostConfig(trees=40, tree_depth=3, learn_rate=1e-4), DesignMatrix.learn(train, ["hash"], ["width", "noise"]), train, 7)
    assert model.model.trees == []


def test_rows_of_a_resample_are_counted_once_for_all_configs(spark, monkeypatch, tmp_path):
    rows = rows_with_signal(spark, ["outside", "inside"], 60, 5).selectExpr(
        "*", "id gameId", "id playId", "id nflId", "1 repeat", "id % 2 + 1 fold")
    counted, of = [], models.TrainingRows.of
    monkeypatch.setattr(models.TrainingRows, "of", lambda *given: counted.append(1) or of(*given))
    configs = {i: BoostConfig(trees=2, tree_depth=i) for i in (1, 2, 3)}
    out = models.resample_fits(DIRECTION, configs, DesignMatrix.learn(rows, ["hash"], ["width", "noise"]), rows, str(tmp_path / "oof"), 7, 4)
    assert len(counted) == 2
    found = {(r.config, r.repeat, r.fold, r.gameId) for r in models.read_predictions(spark, out, DIRECTION).collect()}
    assert found == {(c, 1, i % 2 + 1, i) for c in configs for i in range(60)}


def test_class_without_training_rows_has_probability_zero(spark):
    train = rows_with_signal(spark, ["inside", "outside", "both"], 90, 3)
    matrix = DesignMatrix.learn(train, ["hash"], ["width", "noise"])
    for r in fit_and_score(DIRECTION_4, BoostConfig(trees=2, tree_depth=2), matrix, train, train, 7, ["id"]).collect():
        assert r.prob_vert == 0.0
        assert r.prob_inside + r.prob_outside + r.prob_both == pytest.approx(1.0)


def test_stored_models_score_new_rows_alike(spark, tmp_path):
    train, new = (rows_with_signal(spark, ["outside", "inside", "both"], 120, s) for s in (4, 5))
    matrix = DesignMatrix.learn(train, ["hash"], ["width", "noise"])
    depth = Task("width", "width", "regression")
    for task, rows in ((DIRECTION, train), (DIRECTION_4, train), (depth, train), (DIRECTION, train.limit(0))):
        model = fit(task, BoostConfig(trees=2, tree_depth=2), matrix, rows, 7)
        path = str(tmp_path / f"{task.name}-{model.model is None}")
        model.save(spark, path)
        assert FittedModel.load(spark, path).score(new, ["id"]).collect() == model.score(new, ["id"]).collect()
