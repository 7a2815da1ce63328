"""Boosting for several classes at once: one regression tree per class and round.

Each round fits the trees to what the class probabilities still miss: the label (1 for the row's class, else 0)
minus the softmax probability of the scores so far.  The trees are MLlib's, so a round is a few distributed jobs
and the training rows stay where they are.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotbreak.session import new_work_folder

#: Rounds after which the scores are stored, which cuts the lineage, and the held-out loss is looked at.
ROUNDS_PER_STEP = 10
#: A step that lowers the held-out loss by a smaller share than this is the last.
LEAST_GAIN = 0.01


def softmax(scores: Sequence[Column]) -> list[Column]:
    """Probabilities from scores; the largest score is taken off first, so that none overflows."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    parts = [F.exp(s - top) for s in scores]
    total = sum(parts[1:], parts[0])
    return [p / total for p in parts]


def _ensemble(spark, trees: list, rate: float) -> GBTRegressionModel:
    """MLlib's model for a weighted sum of trees."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    java_trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(jvm.double, len(trees))
    for i, tree in enumerate(trees):
        java_trees[i], weights[i] = tree._java_obj, float(rate)
    return GBTRegressionModel(jvm.org.apache.spark.ml.regression.GBTRegressionModel("softmax_trees", java_trees, weights))


@dataclass
class SoftmaxTrees:
    """A fitted model: for each class its starting score and, if any round was run, its trees."""

    starts: list[float]
    trees: list[GBTRegressionModel]

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add a score column ``_s<k>`` per class to rows with ``features``."""
        for k, start in enumerate(self.starts):
            if self.trees:
                rows = self.trees[k].setFeaturesCol("features").setPredictionCol(f"_t{k}").transform(rows)
            rows = rows.withColumn(f"_s{k}", F.lit(start) + (F.col(f"_t{k}") if self.trees else F.lit(0.0))).drop(f"_t{k}")
        return rows

    def probabilities(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the probability of each class under the given names."""
        scores = [f"_s{k}" for k in range(len(self.starts))]
        return self.with_scores(rows).withColumns(dict(zip(names, softmax([F.col(s) for s in scores])))).drop(*scores)

    def save(self, path: str) -> None:
        for k, model in enumerate(self.trees):
            model.write().save(os.path.join(path, str(k)))

    @classmethod
    def load(cls, path: str, starts: list[float], rounds: int) -> "SoftmaxTrees":
        return cls(starts, [GBTRegressionModel.load(os.path.join(path, str(k))) for k in range(len(starts))] if rounds else [])


def log_loss(rows: DataFrame, n_classes: int) -> float:
    """Mean negative log probability of the rows' own classes."""
    own = F.element_at(F.array(*softmax([F.col(f"_s{k}") for k in range(n_classes)])), (F.col("label") + 1).cast("int"))
    return rows.agg(F.avg(-F.log(F.greatest(own, F.lit(1e-300))))).first()[0]


def fit_softmax_trees(train: DataFrame, shares: Sequence[float], config, seed: int, held: DataFrame | None = None) -> SoftmaxTrees:
    """Fit on ``train`` (features, label as class number 0, 1, ...) with the parameters of a boosted-tree ``config``.

    ``shares`` are the class shares of the training rows, all above 0; their logarithms are the first scores.
    With ``held`` rows boosting ends once a step of rounds no longer lowers their loss clearly, and that step is
    taken back.
    """
    spark, classes = train.sparkSession, range(len(shares))
    starts = [math.log(s) for s in shares]
    learner = dict(numTrees=1, bootstrap=False, maxDepth=min(int(config.tree_depth), 30), minInstancesPerNode=int(config.min_n), minInfoGain=float(config.loss_reduction),
                   subsamplingRate=float(config.sample_size), featureSubsetStrategy="all" if config.mtry is None else str(int(config.mtry)), maxBins=64)
    trees: list[list] = [[] for _ in classes]
    state, recent = SoftmaxTrees(starts, []).with_scores(train.select("features", "label")), [[] for _ in classes]
    loss = None if held is None else log_loss(SoftmaxTrees(starts, []).with_scores(held), len(shares))
    # A tree's values are within [-1, 1] and two scores at most move a row's loss, so a step can't gain more than this.
    if held is not None and 2 * min(ROUNDS_PER_STEP, int(config.trees)) * config.learn_rate < LEAST_GAIN * loss:
        return SoftmaxTrees(starts, [])

    def scored(rows: DataFrame) -> DataFrame:
        """The rows with the scores after the latest trees."""
        for k in classes if recent[0] else ():
            rows = _ensemble(spark, recent[k], config.learn_rate).setFeaturesCol("features").setPredictionCol("_t").transform(rows).withColumn(f"_s{k}", F.col(f"_s{k}") + F.col("_t")).drop("_t")
        return rows

    with ThreadPoolExecutor(len(shares)) as pool:
        for n in range(1, int(config.trees) + 1):
            rows = scored(state)
            missed = [(F.col("label") == float(k)).cast("double") - p for k, p in zip(classes, softmax([F.col(f"_s{k}") for k in classes]))]
            fit = lambda k: RandomForestRegressor(featuresCol="features", labelCol="missed", seed=seed + n * len(shares) + k, **learner).fit(rows.select("features", missed[k].alias("missed"))).trees[0]
            for k, tree in zip(classes, pool.map(fit, classes)):
                recent[k].append(tree)
            if n % ROUNDS_PER_STEP and n < config.trees:
                continue
            if held is not None:
                now = log_loss(SoftmaxTrees(starts, [_ensemble(spark, trees[k] + recent[k], config.learn_rate) for k in classes]).with_scores(held), len(shares))
                if now > loss * (1 - LEAST_GAIN):
                    break
                loss = now
            if n < config.trees:
                path = new_work_folder(spark, "boosting")
                scored(state).write.parquet(path)
                state = spark.read.schema(state.schema).parquet(path)
            trees, recent = [a + b for a, b in zip(trees, recent)], [[] for _ in classes]
    return SoftmaxTrees(starts, [_ensemble(spark, trees[k], config.learn_rate) for k in classes] if trees[0] else [])
