"""Boosted-tree models on the slot feature table with MLlib.

Design matrix: treatment dummies of the nominal features (levels learned on the
training rows) and the numeric features, where a missing or infinite value becomes
the sentinel ``MISSING`` so that trees can split it off (a receiver without a man
defender, a play without a ball row).

Tuning: every configuration of a space-filling design is fitted on the analysis part
of every resample and scores the assessment part.  Fits run concurrently from driver
threads (each fit is itself a distributed MLlib job); every fit writes its
out-of-fold predictions below one folder, and all resample metrics are computed
afterwards from that table in one distributed pass.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.ml.encoding import dummy_columns, dummy_levels
from slotbreak.ml.softmax import SoftmaxTrees, fit_softmax_trees
from slotbreak.session import list_names, path_exists

MISSING = -999.0
ROWS_PER_TRAINING_PARTITION = 250_000
KEY = ["gameId", "playId", "nflId"]


@dataclass(frozen=True)
class BoostConfig:
    """Parameters of one boosted-tree model (names follow the usual tuning vocabulary)."""

    trees: int = 15
    tree_depth: int = 6
    min_n: int = 1
    loss_reduction: float = 0.0
    sample_size: float = 1.0
    mtry: int | None = None
    learn_rate: float = 0.3

    def params(self, seed: int) -> dict:
        return dict(maxIter=int(self.trees), maxDepth=int(min(self.tree_depth, 30)),
                    minInstancesPerNode=int(self.min_n), minInfoGain=float(self.loss_reduction),
                    subsamplingRate=float(self.sample_size),
                    featureSubsetStrategy="all" if self.mtry is None else str(int(self.mtry)),
                    stepSize=float(min(max(self.learn_rate, 1e-12), 1.0)), seed=seed, maxBins=64)


# Library defaults of a boosted-tree model that is fitted without tuning.
DEFAULT_BOOST = BoostConfig()


@dataclass(frozen=True)
class TuningDesign:
    """Size of the search: configurations, folds and repeats, and the parameter ranges.

    ``trees`` is the most a fit may use: a first fit finds how many of them help on rows held out
    from it, then all rows train that many (see :func:`fit`).  ``parallelism`` is the number of
    fits submitted at once from driver threads; with small resamples most of a fit's time is job
    scheduling, so it may exceed the number of cores.
    """

    size: int = 75
    folds: int = 5
    repeats: int = 3
    seed: int = 11042004
    trees: tuple[int, int] = (1, 2000)
    tree_depth: tuple[int, int] = (1, 15)
    min_n: tuple[int, int] = (2, 40)
    log10_loss_reduction: tuple[float, float] = (-10.0, 1.5)
    sample_size: tuple[float, float] = (0.1, 1.0)
    mtry: tuple[int, int] = (1, 10)
    log10_learn_rate: tuple[float, float] = (-10.0, -1.0)
    parallelism: int = 16


def space_filling_grid(design: TuningDesign) -> list[BoostConfig]:
    """A seeded Latin hypercube over the seven parameters: each range is cut into ``size``
    strata and every stratum is used once per parameter."""
    rng = np.random.default_rng(design.seed)
    n = design.size

    def unit():
        return (rng.permutation(n) + rng.random(n)) / n

    def ints(lo_hi, u):
        lo, hi = lo_hi
        return np.minimum(hi, lo + np.floor(u * (hi - lo + 1))).astype(int)

    def reals(lo_hi, u):
        lo, hi = lo_hi
        return lo + u * (hi - lo)

    trees = ints(design.trees, unit())
    depth = ints(design.tree_depth, unit())
    min_n = ints(design.min_n, unit())
    loss = 10 ** reals(design.log10_loss_reduction, unit())
    sample = reals(design.sample_size, unit())
    mtry = ints(design.mtry, unit())
    rate = 10 ** reals(design.log10_learn_rate, unit())
    return [BoostConfig(int(trees[i]), int(depth[i]), int(min_n[i]), float(loss[i]), float(sample[i]),
                        int(mtry[i]), float(rate[i])) for i in range(n)]


@dataclass
class DesignMatrix:
    """Turns feature rows into an MLlib ``features`` vector."""

    levels: dict[str, list[str]]
    numeric: list[str]

    @classmethod
    def learn(cls, train: DataFrame, nominal: Sequence[str], numeric: Sequence[str]) -> "DesignMatrix":
        return cls(dummy_levels(train, nominal), list(numeric))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in dummy_columns(self.levels)] + self.numeric

    def transform(self, df: DataFrame) -> DataFrame:
        if "features" in df.columns:  # encoded before, once for many fits
            return df
        cols = dict(dummy_columns(self.levels))
        for c in self.numeric:
            v = F.col(c).cast("double")
            ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
            cols[f"_num_{c}"] = F.when(ok, v).otherwise(F.lit(MISSING))
        inputs = [n for n, _ in dummy_columns(self.levels)] + [f"_num_{c}" for c in self.numeric]
        with_cols = df.withColumns({k: v for k, v in cols.items()})
        if not inputs:
            raise ValueError("no predictors")
        out = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(with_cols)
        return out.drop(*inputs)


HELD = "_held"


def held_out() -> F.Column:
    """Whether a row is among the fifth by which boosting decides how many trees to use."""
    return F.pmod(F.xxhash64("features", "label"), F.lit(5)) == 0


def binary_model(config: BoostConfig, seed: int, **more):
    return GBTClassifier(featuresCol="features", labelCol="label", **config.params(seed), **more)


def regression_model(config: BoostConfig, seed: int, **more):
    return GBTRegressor(featuresCol="features", labelCol="label", **config.params(seed), **more)


@dataclass
class Task:
    """A modelling task: which column is predicted and how scores are named."""

    name: str
    target: str
    kind: str  # "binary", "multiclass" or "regression"
    classes: tuple[str, ...] = ()

    def label(self) -> F.Column:
        if self.kind == "regression":
            return F.col(self.target).cast("double")
        idx = F.lit(None).cast("double")
        for i, c in enumerate(self.classes):
            idx = F.when(F.col(self.target) == c, F.lit(float(i))).otherwise(idx)
        return idx

    def score_columns(self) -> list[str]:
        if self.kind == "regression":
            return ["prediction"]
        if self.kind == "binary":
            return [f"prob_{self.classes[1]}"]
        return [f"prob_{c}" for c in self.classes]


DIRECTION = Task("direction", "direction_break", "binary", ("outside", "inside"))
DIRECTION_4 = Task("direction4", "direction_break", "multiclass", ("inside", "outside", "both", "vert"))
DEPTH = Task("depth", "start_break_play", "regression")


@dataclass
class FittedModel:
    """A fitted model with all it takes to score new rows, now or after it was stored.

    ``constants`` are the scores when the training rows were too few to fit any trees
    (``model`` is then None): the mean, or the class shares.  A class without training
    rows (``present``) has probability 0.
    """

    task: Task
    matrix: DesignMatrix
    model: object | None
    constants: list[float]
    present: list[bool]

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns of ``rows`` with the task's score columns."""
        cols = self.task.score_columns()
        if self.model is None:
            return rows.select(*keep, *[F.lit(v).alias(c) for v, c in zip(self.constants, cols)])
        encoded = self.matrix.transform(rows)
        if self.task.kind == "multiclass":
            names = [c for c, seen in zip(cols, self.present) if seen]
            return self.model.probabilities(encoded, names).select(*keep, *[F.col(c) if c in names else F.lit(0.0).alias(c) for c in cols])
        out = self.model.transform(encoded)
        if self.task.kind == "regression":
            return out.select(*keep, "prediction")
        return out.select(*keep, vector_to_array("probability")[1].alias(cols[0]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a new folder."""
        about = {"task": asdict(self.task), "matrix": asdict(self.matrix), "constants": self.constants,
                 "present": self.present, "fitted": self.model is not None}
        if self.task.kind == "multiclass" and self.model is not None:
            about |= {"starts": self.model.starts, "rounds": len(self.model.trees)}
            self.model.save(os.path.join(path, "trees"))
        elif self.model is not None:
            self.model.write().save(os.path.join(path, "trees"))
        spark.createDataFrame([(json.dumps(about),)], "about string").write.parquet(os.path.join(path, "about"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        about = json.loads(spark.read.parquet(os.path.join(path, "about")).first()[0])
        task = Task(**about["task"] | {"classes": tuple(about["task"]["classes"])})
        trees, model = os.path.join(path, "trees"), None
        if about["fitted"]:
            model = (SoftmaxTrees.load(trees, about["starts"], about["rounds"]) if task.kind == "multiclass"
                     else {"binary": GBTClassificationModel, "regression": GBTRegressionModel}[task.kind].load(trees))
        return cls(task, DesignMatrix(**about["matrix"]), model, about["constants"], about["present"])


@dataclass
class TrainingRows:
    """Encoded, labelled rows with the counts that a fit needs; many fits can share them."""

    rows: DataFrame
    n: int
    classes: int  # distinct labels
    mean: float
    spread: float  # largest label minus smallest
    shares: list[float]
    held_apart: bool  # whether the rows that aren't held out suffice for a fit of their own

    @classmethod
    def of(cls, task: Task, matrix: DesignMatrix, train: DataFrame) -> "TrainingRows":
        rows = matrix.transform(train.withColumn("label", task.label()).where(F.col("label").isNotNull()))
        stats = rows.agg(F.count("*").alias("n"), F.countDistinct("label").alias("k"), F.avg("label").alias("m"),
                         (F.max("label") - F.min("label")).alias("spread"),
                         F.count_if(held_out()).alias("held"), F.countDistinct(F.when(~held_out(), F.col("label"))).alias("k_rest"),
                         *[F.avg((F.col("label") == float(i)).cast("double")).alias(f"s{i}")
                           for i in range(len(task.classes))]).first()
        n, k = stats["n"], stats["k"]
        shares = [float(stats[f"s{i}"]) if n else 1.0 / len(task.classes) for i in range(len(task.classes))]
        apart = 0 < stats["held"] <= n - 2 and (task.kind == "regression" or stats["k_rest"] == k)
        # Every boosting iteration runs a job per tree level over the training partitions; a
        # small training set gets few partitions so that the jobs do not schedule empty tasks.
        rows = rows.coalesce(max(1, math.ceil(n / ROWS_PER_TRAINING_PARTITION)))
        return cls(rows, n, k, float(stats["m"] or 0.0), float(stats["spread"] or 0.0), shares, apart)

    def marked(self) -> DataFrame:
        """The rows with those marked that decide how many trees to use."""
        if self.held_apart:
            return self.rows.withColumn(HELD, held_out())
        return self.rows.withColumn(HELD, F.lit(False)).union(self.rows.withColumn(HELD, F.lit(True)))


def second_tree_may_help(task: Task, config: BoostConfig, spread: float) -> bool:
    """False if the learning rate is too low for a second tree to lower the held-out loss by the 1 % that boosting asks for.

    The first tree has full weight, the others that of the learning rate.  For two classes (labels -1 and 1) the first
    tree predicts within [-1, 1]: a row's loss is then 0.25 at least with a slope of 3.53 at most, which also limits the second tree's
    values.  For numbers those values are at most twice the labels' ``spread``; the loss is the squared error, and
    a gain below 0.0001 never counts.
    """
    if task.kind == "binary":
        return 3.53 ** 2 * config.learn_rate * 1.01 >= 0.01 * 0.25
    return task.kind == "multiclass" or 4 * spread * config.learn_rate >= 0.0007


def fit(task: Task, config: BoostConfig | None, matrix: DesignMatrix, train: DataFrame | TrainingRows, seed: int,
        estimator=None) -> FittedModel:
    """Fit on ``train``, by default a boosted-tree model with the parameters of ``config``.

    A training set with fewer than two rows, or with one class only, gives the constant
    model of its mean (class shares), which is what boosting converges to on such data.

    Where ``config`` allows more trees than an untuned model has, a first fit without a fifth of
    the rows finds how many improve the loss on that fifth; the model is then fitted with so many
    trees on all rows.  That first fit is left out where the learning rate already tells that one tree is all.  If the other rows are too few to fit, a copy of all rows stands in for the fifth.
    """
    known = train if isinstance(train, TrainingRows) else TrainingRows.of(task, matrix, train)
    shares = known.shares
    constants = [known.mean] if task.kind == "regression" else shares[1:] if task.kind == "binary" else shares
    present = [share > 0 for share in shares]
    if known.n < 2 or (task.kind != "regression" and known.classes < 2):
        return FittedModel(task, matrix, None, constants, present)
    if estimator is not None:
        return FittedModel(task, matrix, estimator.fit(known.rows), constants, present)
    if config.trees > DEFAULT_BOOST.trees:
        useful = _useful_trees(task, config, known.marked(), shares, seed) if second_tree_may_help(task, config, known.spread) else 1
        config = replace(config, trees=useful)
    return FittedModel(task, matrix, _boosted(task, config, known.rows, shares, seed), constants, present)


def _boosted(task: Task, config: BoostConfig, rows: DataFrame, shares: list[float], seed: int, held: DataFrame | None = None):
    """A boosted model of ``rows``; for several classes those without rows are left out."""
    if task.kind != "multiclass":
        return {"binary": binary_model, "regression": regression_model}[task.kind](config, seed).fit(rows)
    number = {float(i): float(sum(s > 0 for s in shares[:i])) for i, s in enumerate(shares) if s > 0}
    dense = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    rows, held = (None if r is None else r.withColumn("label", dense[F.col("label")]) for r in (rows, held))
    return fit_softmax_trees(rows, [s for s in shares if s > 0], config, seed, held)


def _useful_trees(task: Task, config: BoostConfig, marked: DataFrame, shares: list[float], seed: int) -> int:
    """How many trees still improve the loss on the marked rows, when the others train them."""
    if task.kind == "multiclass":
        trees = _boosted(task, config, marked.where(~F.col(HELD)), shares, seed, marked.where(HELD)).trees
        return trees[0].getNumTrees if trees else 0
    model = {"binary": binary_model, "regression": regression_model}[task.kind](config, seed, validationIndicatorCol=HELD)
    return model.fit(marked).getNumTrees


def fit_and_score(task: Task, config: BoostConfig | None, matrix: DesignMatrix, train: DataFrame | TrainingRows,
                  score: DataFrame, seed: int, keep: Sequence[str], estimator=None) -> DataFrame:
    """Fit on ``train`` and return ``score`` rows (``keep`` columns) with the task's score columns."""
    return fit(task, config, matrix, train, seed, estimator).score(score, keep)


def run_fits(jobs, parallelism: int):
    """Run callables concurrently from driver threads; each one submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda f: f(), jobs))


def resample_fits(task: Task, configs: dict[int, BoostConfig], matrix: DesignMatrix, folds: DataFrame,
                  out_path: str, seed: int, parallelism: int, repeats: Sequence[int] | None = None) -> str:
    """Fit every config on every (repeat, fold) resample and write out-of-fold predictions.

    ``folds`` holds the training rows with ``repeat`` and ``fold``.  Predictions land in
    ``out_path`` partitioned by config, repeat and fold.
    """
    keep = KEY + [task.target]
    folds = matrix.transform(folds).select(*keep, "repeat", "fold", "features").persist()
    pairs = sorted((r["repeat"], r["fold"]) for r in folds.select("repeat", "fold").distinct().collect())
    if repeats is not None:
        pairs = [p for p in pairs if p[0] in set(repeats)]

    def parts(r, k):
        """The rows to fit on, counted once for all configs, and those to score."""
        same = folds.where(F.col("repeat") == r)
        return TrainingRows.of(task, matrix, same.where(F.col("fold") != k)), same.where(F.col("fold") == k)

    resamples = dict(zip(pairs, run_fits([partial(parts, *p) for p in pairs], parallelism)))

    def one(cfg_id, cfg, r, k):
        def go():
            analysis, assess = resamples[r, k]
            pred = fit_and_score(task, cfg, matrix, analysis, assess, seed, keep)
            pred.write.mode("errorifexists").parquet(os.path.join(out_path, f"config={cfg_id}", f"repeat={r}", f"fold={k}"))
        return go

    run_fits([one(c, cfg, r, k) for c, cfg in configs.items() for r, k in pairs], parallelism)
    folds.unpersist()
    return out_path


def read_predictions(spark, path: str, task: Task) -> DataFrame:
    """Out-of-fold predictions written by :func:`resample_fits` (empty when nothing was fitted)."""
    if path_exists(spark, path) and list_names(spark, path):
        return spark.read.parquet(path)
    target = "double" if task.kind == "regression" else "string"
    scores = ", ".join(f"{c} double" for c in task.score_columns())
    schema = f"gameId bigint, playId bigint, nflId bigint, {task.target} {target}, {scores}, config int, repeat int, fold int"
    return spark.createDataFrame([], schema)
