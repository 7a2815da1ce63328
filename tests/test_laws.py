"""Laws of the resampling, metric, encoding and explanation operators on small made-up tables."""

import math
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotbreak.ml import encoding, metrics, split
from slotbreak.ml.order import exact_quantiles, positions, prefix_sums


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    data = []
    for i in range(230):
        label = rng.choice(["inside", "inside", "outside", "both", "vert"])
        score = None if i % 37 == 0 else float(rng.randint(0, 20))  # ties and NULLs on purpose
        data.append((i // 10, i % 10, i, label, score))
    return spark.createDataFrame(data, "gameId bigint, playId bigint, nflId bigint, label string, score double")


def brute_auc(pos, neg):
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_stratified_split_exact_sizes_and_order_free(labelled):
    a = split.stratified_split(labelled, "label", 0.8, seed=5)
    counts = {}
    for lab, sp in rows_of(a, "label", "split"):
        counts.setdefault(lab, [0, 0])[sp == "train"] += 1
    for lab, (test, train) in counts.items():
        assert train == math.floor(0.8 * (train + test))
    b = split.stratified_split(labelled.orderBy(F.desc("nflId")).repartition(5), "label", 0.8, seed=5)
    assert sorted(rows_of(a, "nflId", "split")) == sorted(rows_of(b, "nflId", "split"))
    c = split.stratified_split(labelled, "label", 0.8, seed=6)
    assert sorted(rows_of(a, "nflId", "split")) != sorted(rows_of(c, "nflId", "split"))


def test_quartile_strata_cut_goes_low(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4, 5, 6, 7, 8]], "v double")
    out, cuts = split.quartile_strata(df, "v")
    assert cuts == list(np.quantile([1, 2, 2, 3, 4, 5, 6, 7, 8], [0.25, 0.5, 0.75]))
    got = dict((v, s) for v, s in rows_of(out, "v", "stratum"))
    assert got[2.0] == 1 and got[4.0] == 2 and got[6.0] == 3 and got[8.0] == 4


def test_repeated_folds_balanced(labelled):
    f = split.repeated_folds(labelled, folds=5, repeats=3, seed=9)
    assert f.count() == 3 * labelled.count()
    sizes = {}
    for r, k in rows_of(f, "repeat", "fold"):
        sizes[(r, k)] = sizes.get((r, k), 0) + 1
    for r in (1, 2, 3):
        s = [sizes[(r, k)] for k in range(1, 6)]
        assert max(s) - min(s) <= 1
    per_row = rows_of(f.groupBy("nflId").agg(F.countDistinct("repeat").alias("n")), "n")
    assert all(n == (3,) for n in per_row)


def test_hash_split_share_and_determinism(spark):
    plays = spark.range(20000).select(F.col("id").alias("gameId"), (F.col("id") % 7).alias("playId"))
    a = split.hash_split(plays, ["gameId", "playId"], 0.8, seed=3)
    share = a.where("split = 'train'").count() / 20000
    assert abs(share - 0.8) <= 3 / math.sqrt(20000)
    b = split.hash_split(plays.repartition(3), ["gameId", "playId"], 0.8, seed=3)
    assert a.exceptAll(b).count() == 0


def test_binary_auc_matches_pairs_and_negation(labelled):
    rows = [r for r in rows_of(labelled, "label", "score") if r[1] is not None]
    pos = [s for lab, s in rows if lab == "inside"]
    neg = [s for lab, s in rows if lab != "inside"]
    got = metrics.binary_auc(labelled, "score", "label", "inside").first()
    assert got["n_event"] == len(pos) and got["n_other"] == len(neg)
    assert got["auc"] == pytest.approx(brute_auc(pos, neg), abs=1e-12)
    flipped = metrics.binary_auc(labelled.withColumn("score", -F.col("score")), "score", "label", "inside").first()
    assert got["auc"] + flipped["auc"] == pytest.approx(1.0, abs=1e-12)


def test_class_pair_auc_swaps_to_complement(labelled):
    classes = ["both", "inside", "outside", "vert"]
    pairs = {(r.class_i, r.class_j): r.auc for r in
             metrics.class_pair_auc(labelled, "score", "label", classes).collect()}
    rows = [r for r in rows_of(labelled, "label", "score") if r[1] is not None]
    for a, b in product(classes, classes):
        if a != b:
            want = brute_auc([s for lab, s in rows if lab == a], [s for lab, s in rows if lab == b])
            assert pairs[(a, b)] == pytest.approx(want, abs=1e-12)
            assert pairs[(a, b)] + pairs[(b, a)] == pytest.approx(1.0, abs=1e-12)


def test_hand_till_matches_definition(spark):
    rng = random.Random(3)
    classes = ["a", "b", "c"]
    data = []
    for i in range(90):
        p = [rng.random() for _ in classes]
        t = sum(p)
        data.append((i, classes[i % 3], *[round(v / t, 2) for v in p]))
    df = spark.createDataFrame(data, "id long, label string, pa double, pb double, pc double")
    got = metrics.hand_till_auc(df, "label", {"a": "pa", "b": "pb", "c": "pc"}).first()["auc"]
    col = {"a": 2, "b": 3, "c": 4}
    total = []
    for i, j in [("a", "b"), ("a", "c"), ("b", "c")]:
        aij = brute_auc([r[col[i]] for r in data if r[1] == i], [r[col[i]] for r in data if r[1] == j])
        aji = brute_auc([r[col[j]] for r in data if r[1] == j], [r[col[j]] for r in data if r[1] == i])
        total.append((aij + aji) / 2)
    assert got == pytest.approx(sum(total) / 3, abs=1e-12)


def test_regression_metrics(spark):
    truth = [1.0, 2.0, 4.0, 8.0, 3.5]
    pred = [1.5, 1.0, 5.0, 6.0, 3.0]
    df = spark.createDataFrame(list(zip(truth, pred)), "t double, p double")
    r = metrics.regression_metrics(df, "t", "p").first()
    e = np.array(pred) - np.array(truth)
    assert r["rmse"] == pytest.approx(float(np.sqrt(np.mean(e * e))))
    assert r["mae"] == pytest.approx(float(np.mean(np.abs(e))))
    assert r["rsq"] == pytest.approx(float(np.corrcoef(truth, pred)[0, 1] ** 2))


def test_positions_and_quantiles(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 2.5, 7.0, None, 4.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    pos = positions(df.where("v IS NOT NULL"), ["v", "id"], name="p")
    ordered = [i for i, _ in sorted(((i, v) for i, v in enumerate(vals) if v is not None), key=lambda t: (t[1], t[0]))]
    assert [i for i, _ in sorted(rows_of(pos, "id", "p"), key=lambda t: t[1])] == ordered
    clean = [v for v in vals if v is not None]
    assert exact_quantiles(df, "v", [0.1, 0.5, 0.9]) == pytest.approx(list(np.quantile(clean, [0.1, 0.5, 0.9])))


def test_nominal_levels(spark):
    df = spark.createDataFrame([(1, "Shotgun"), (2, "SHOTGUN"), (3, None), (4, "Pistol")], "id long, f string")
    long = encoding.nominal_dummies_long(df, ["id"], ["f"])
    dummies = sorted({d for (d,) in rows_of(long, "dummy")})
    # levels by code point: Pistol < SHOTGUN < Shotgun < unknown; the first is the reference
    assert dummies == ["f_SHOTGUN", "f_Shotgun", "f_unknown"]
    got = {(i, d): v for i, d, v in rows_of(long, "id", "dummy", "value")}
    assert got[(3, "f_unknown")] == 1 and got[(4, "f_SHOTGUN")] == 0 and got[(1, "f_Shotgun")] == 1
    assert long.count() == 4 * 3


def _linear_score(df):
    return df.withColumn("prediction", F.col("a") * 2.0 + F.col("b") * F.col("c") - F.col("c"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["inside", "outside"]), st.integers(-3, 3)), min_size=2, max_size=30))
def test_binary_auc_property(spark, rows):
    df = spark.createDataFrame([(lab, float(v)) for lab, v in rows], "label string, score double")
    got = metrics.binary_auc(df, "score", "label", "inside").collect()
    pos = [float(v) for lab, v in rows if lab == "inside"]
    neg = [float(v) for lab, v in rows if lab != "inside"]
    want = brute_auc(pos, neg)
    if want is None:
        assert not got or got[0]["auc"] is None
    else:
        assert got[0]["auc"] == pytest.approx(want, abs=1e-12)


def test_prefix_sums_keep_every_row(spark):
    rows = [(g, i, v) for i, (g, v) in enumerate([(None, 1.0), ("a", float("nan")), ("a", 2.0), (None, None), ("b", 3.0)] * 20)]
    df = spark.createDataFrame(rows, "g string, i int, v double").repartition(7)
    got = {r.i: r for r in prefix_sums(df, ["i"], ["v"], ["g"]).collect()}
    assert len(got) == len(rows)
    sums = {}
    for g, i, v in rows:
        assert got[i].g == g and got[i].cum_v == sums.get(g, 0.0)
        assert got[i].v == v or (v != v and got[i].v != got[i].v)
        sums[g] = sums.get(g, 0.0) + (v if v is not None and v == v else 0.0)
