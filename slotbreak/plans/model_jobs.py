"""Modelling jobs: model tables, resampling, tuning, refits and scoring.

All jobs read the stored feature table (written once per data folder).  Tuning
results are kept as tables in the shared work folder: out-of-fold predictions per
configuration and resample, and one row per configuration with its mean metric.
"""

from __future__ import annotations

import json
import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotbreak.ml import metrics, models, split
from slotbreak.ml.encoding import nominal_dummies_long
from slotbreak.ml.models import DEPTH, DIRECTION, DIRECTION_4, KEY, BoostConfig, DesignMatrix, TuningDesign
from slotbreak.operators import display
from slotbreak.operators.features import NOMINAL, NUMERIC, TEST_WEEKS, features_depth, features_direction
from slotbreak.plans.feature_jobs import feature_build
from slotbreak.plans.store import remember, stored
from slotbreak.session import new_work_folder
from slotbreak.sources.tables import Tables

DEFAULT_DESIGN = TuningDesign()
log = logging.getLogger(__name__)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The slot feature table, stored partitioned by week."""
    return stored(spark, "slot-features", folder, lambda: feature_build(spark, folder).features, "week")


def slot_features_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The slot feature table as stored, partitioned by week."""
    from slotbreak.operators.features import FEATURE_COLUMNS
    return feature_table(spark, folder).select(*FEATURE_COLUMNS).withColumn("week", F.col("week").cast("int"))


def route_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Route mix per offensive formation and receiver alignment, from the stored feature table."""
    from slotbreak.operators.route_summary import route_mix_by_formation
    return route_mix_by_formation(feature_table(spark, folder))


def defender_leverage(spark: SparkSession, folder: str) -> DataFrame:
    """Man-defender leverage per route direction, from the stored feature table."""
    from slotbreak.operators.route_summary import defender_leverage_by_route
    return defender_leverage_by_route(feature_table(spark, folder))


def direction_rows(spark, folder) -> DataFrame:
    """Direction model rows of the stored feature table."""
    return features_direction(feature_table(spark, folder))


def depth_rows(spark, folder) -> DataFrame:
    """Break-depth model rows of the stored feature table."""
    return features_depth(feature_table(spark, folder))


# ---------------------------------------------------------------- resampling

def direction_split_rows(spark: SparkSession, folder: str, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Inside/outside rows of the training weeks with a stratified 80/20 split."""
    def build():
        rows = direction_rows(spark, folder).where(
            (F.col("period") == "train") & F.col("direction_break").isin("inside", "outside"))
        return split.stratified_split(rows, "direction_break", 0.8, seed)
    return stored(spark, f"direction-split-{seed}", folder, build)


def depth_split_rows(spark: SparkSession, folder: str, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Break-depth rows of the training weeks, stratified by depth quartile, split 80/20."""
    def build():
        rows = depth_rows(spark, folder).where(F.col("period") == "train")
        strat, _ = split.quartile_strata(rows, "start_break_play")
        return split.stratified_split(strat, "stratum", 0.8, seed)
    return stored(spark, f"depth-split-{seed}", folder, build)


def direction4_split_rows(spark: SparkSession, folder: str, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Four-class rows of the training weeks with a split stratified by label (stored)."""
    def build():
        rows = direction_rows(spark, folder).where(F.col("period") == "train")
        return split.stratified_split(rows, "direction_break", 0.8, seed)
    return stored(spark, f"direction4-split-{seed}", folder, build)


def folds_of(spark, folder, name: str, train: DataFrame, design: TuningDesign) -> DataFrame:
    """Repeated fold assignment of ``train`` for one task (stored once per design).

    The classes, or the quartiles of the depth, are spread over the folds.
    """
    spread = "direction_break" if "direction_break" in train.columns else "stratum"
    return stored(spark, f"folds-{name}-{design.folds}-{design.repeats}-{design.seed}", folder,
                  lambda: split.repeated_folds(train, design.folds, design.repeats, design.seed, spread=spread))


def direction_split_job(spark, folder) -> DataFrame:
    """Inside/outside rows of the training weeks with their 80/20 split."""
    return direction_split_rows(spark, folder).select(*KEY, "direction_break", "split")


def depth_split_job(spark, folder) -> DataFrame:
    """Break-depth rows of the training weeks with their depth quartile and split."""
    return depth_split_rows(spark, folder).select(*KEY, "start_break_play", "stratum", "split")


def repeated_folds_job(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> DataFrame:
    """Fold of every training row of the direction split in each repeat."""
    train = direction_split_rows(spark, folder).where(F.col("split") == "train")
    return folds_of(spark, folder, "direction", train, design).select(*KEY, "repeat", "fold")


def nominal_encoding_job(spark, folder) -> DataFrame:
    """Treatment dummies of the nominal features of the direction rows, in long form."""
    return nominal_dummies_long(direction_rows(spark, folder), KEY, NOMINAL)


def hash_split_job(spark, folder, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Approximate 80/20 split of the plays of tracking by a seeded hash of the play key."""
    plays = Tables(spark, folder).tracking.select("gameId", "playId").distinct()
    return split.hash_split(plays, ["gameId", "playId"], 0.8, seed)


def feature_auc_job(spark, folder) -> DataFrame:
    """ROC AUC of each numeric feature alone for inside against outside breaks."""
    rows = direction_rows(spark, folder).where(F.col("direction_break").isin("inside", "outside"))
    a = metrics.feature_auc(rows, NUMERIC, "direction_break", ["inside", "outside"])
    a = a.where((F.col("class_i") == "inside") & (F.col("class_j") == "outside"))
    # Every feature keeps its row, with zero counts when none of its values is usable.
    names = spark.createDataFrame([(f,) for f in NUMERIC], "feature string")
    return names.join(a, "feature", "left").select(
        "feature", F.coalesce(F.col("n_i"), F.lit(0)).cast("bigint").alias("n_inside"),
        F.coalesce(F.col("n_j"), F.lit(0)).cast("bigint").alias("n_outside"), "auc")


def pairwise_class_auc_job(spark, folder) -> DataFrame:
    """ROC AUC of each numeric feature alone for every pair of route classes."""
    rows = direction_rows(spark, folder)
    a = metrics.feature_auc(rows, NUMERIC, "direction_break", ["both", "inside", "outside", "vert"])
    return a.where((F.col("class_i") < F.col("class_j")) & (F.col("n_i") > 0) & (F.col("n_j") > 0)).select(
        "feature", "class_i", "class_j", "n_i", "n_j", "auc")


# ---------------------------------------------------------------- tuning

@dataclass
class Tuned:
    """Result of tuning one task."""

    task: str
    trials: DataFrame              # one row per config with its mean metric(s)
    oof: DataFrame                 # out-of-fold predictions
    configs: dict[int, BoostConfig]
    best: int
    matrix: DesignMatrix
    extra: dict = field(default_factory=dict)


def _tune(spark, folder, task: models.Task, train: DataFrame, design: TuningDesign,
          configs: dict[int, BoostConfig] | None = None) -> Tuned:
    configs = configs or {i + 1: c for i, c in enumerate(models.space_filling_grid(design))}
    fold_rows = folds_of(spark, folder, task.name, train, design)
    matrix = DesignMatrix.learn(train, NOMINAL, NUMERIC)
    out = new_work_folder(spark, f"oof-{task.name}")
    models.resample_fits(task, configs, matrix, fold_rows, out, design.seed, design.parallelism)
    oof = models.read_predictions(spark, out, task)
    if task.kind == "binary":
        per = metrics.binary_auc(oof, task.score_columns()[0], task.target, task.classes[1],
                                 ["config", "repeat", "fold"])
        trials = per.groupBy("config").agg(F.avg("auc").alias("mean_auc"), F.count("auc").cast("int").alias("n"))
        order = [F.desc_nulls_last("mean_auc"), F.asc("config")]
    elif task.kind == "multiclass":
        per = metrics.hand_till_auc(oof, task.target, {c: f"prob_{c}" for c in task.classes},
                                    ["config", "repeat", "fold"])
        resamples = oof.select("config", "repeat", "fold").distinct()
        per = resamples.join(per, ["config", "repeat", "fold"], "left")
        trials = per.groupBy("config").agg(F.avg("auc").alias("mean_auc"), F.count("auc").cast("int").alias("n"))
        order = [F.desc_nulls_last("mean_auc"), F.asc("config")]
    else:
        per = metrics.regression_metrics(oof, task.target, "prediction", ["config", "repeat", "fold"])
        trials = per.groupBy("config").agg(F.avg("rmse").alias("mean_rmse"), F.avg("rsq").alias("mean_rsq"),
                                           F.avg("mae").alias("mean_mae"), F.count("*").cast("int").alias("n"))
        order = [F.asc_nulls_last("mean_rmse"), F.asc("config")]
    # Every config keeps a row, with NULL metrics and n = 0 when no resample could be scored.
    all_configs = spark.createDataFrame([(c,) for c in configs], "config int")
    trials = all_configs.join(trials, "config", "left").na.fill(0, ["n"])
    rank = F.row_number().over(Window.orderBy(*order))  # one row per config: a bounded table
    trials = trials.withColumn("best", rank == 1)
    trials_path = os.path.join(out, "_trials")
    trials.write.mode("errorifexists").parquet(trials_path)
    trials = spark.read.parquet(trials_path)
    best = int(trials.where("best").select("config").first()[0])
    return Tuned(task.name, trials, oof, configs, best, matrix)


def direction_tuned(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Tuned:
    """Tuning result of the inside/outside booster (computed once per session and design)."""
    def go():
        train = direction_split_rows(spark, folder, design.seed).where(F.col("split") == "train")
        return _tune(spark, folder, DIRECTION, train, design)
    return remember(spark, f"tuned-direction-{design}", folder, go)


def depth_tuned(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Tuned:
    """Tuning result of the break-depth booster (computed once per session and design)."""
    def go():
        train = depth_split_rows(spark, folder, design.seed).where(F.col("split") == "train")
        return _tune(spark, folder, DEPTH, train, design)
    return remember(spark, f"tuned-depth-{design}", folder, go)


def direction4_tuned(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Tuned:
    """Tuning result of the four-class booster (computed once per session and design)."""
    def go():
        train = direction4_split_rows(spark, folder, design.seed).where(F.col("split") == "train")
        return _tune(spark, folder, DIRECTION_4, train, design)
    return remember(spark, f"tuned-direction4-{design}", folder, go)


def direction_tune_job(spark, folder) -> DataFrame:
    """One row per configuration with its mean resampled ROC AUC and the chosen one."""
    return direction_tuned(spark, folder).trials.select("config", "mean_auc", "n", "best")


def depth_tune_job(spark, folder) -> DataFrame:
    """One row per configuration with its mean resampled RMSE, squared correlation and MAE."""
    return depth_tuned(spark, folder).trials.select("config", "mean_rmse", "mean_rsq", "mean_mae", "best")


# ---------------------------------------------------------------- refits and scoring

@dataclass
class Scored:
    predictions: DataFrame
    metrics: dict
    metrics_path: str | None = None


def _refit(spark, task, tuned: Tuned, train: DataFrame, test: DataFrame, seed: int) -> DataFrame:
    matrix = DesignMatrix.learn(train, NOMINAL, NUMERIC)
    return models.fit_and_score(task, tuned.configs[tuned.best], matrix, train, test, seed, KEY + [task.target])


def report_binary(pred: DataFrame) -> dict:
    r = metrics.binary_auc(pred, "prob_inside", "direction_break", "inside").first()
    return {"auc": r["auc"] if r else None}


def _report_regression(pred: DataFrame) -> dict:
    r = metrics.regression_metrics(pred, "start_break_play", "prediction").first()
    return {"rmse": r["rmse"], "rsq": r["rsq"], "mae": r["mae"]}


def _keep(spark, name, folder, df: DataFrame) -> DataFrame:
    path = new_work_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reported(spark, name: str, scored: "Scored") -> "Scored":
    """Log the metrics of a scored set and store them as a one-row table beside the predictions."""
    log.warning("%s: %s", name, json.dumps(scored.metrics))
    path = new_work_folder(spark, f"{name}-metrics")
    names = sorted(scored.metrics)
    row = tuple(None if scored.metrics[k] is None else float(scored.metrics[k]) for k in names)
    spark.createDataFrame([row], ", ".join(f"{k} double" for k in names)).write.mode("errorifexists").parquet(path)
    scored.metrics_path = path
    return scored


def direction_holdout(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Scored:
    """Chosen direction booster refitted on the split's training part, scored on its hold-out."""
    def go():
        tuned = direction_tuned(spark, folder, design)
        rows = direction_split_rows(spark, folder, design.seed)
        pred = _keep(spark, "direction-holdout", folder, _refit(
            spark, DIRECTION, tuned, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
            design.seed))
        return reported(spark, "direction-holdout", Scored(pred, report_binary(pred)))
    return remember(spark, f"direction-holdout-{design}", folder, go)


def _season_model(spark, folder, task: models.Task, tuned_for, rows_for, design: TuningDesign) -> models.FittedModel:
    """The chosen booster of a task fitted on weeks 1-7: fitted and stored once, then loaded."""
    def go():
        tuned = tuned_for(spark, folder, design)
        train = rows_for(spark, folder).where((F.col("period") == "train") & task.label().isNotNull())
        path = new_work_folder(spark, f"model-{task.name}")
        models.fit(task, tuned.configs[tuned.best], DesignMatrix.learn(train, NOMINAL, NUMERIC), train, design.seed).save(spark, path)
        return path
    return models.FittedModel.load(spark, remember(spark, f"model-{task.name}-{design}", folder, go))


def direction_model(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> models.FittedModel:
    """The stored model of inside against outside breaks."""
    return _season_model(spark, folder, DIRECTION, direction_tuned, direction_rows, design)


def depth_model(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> models.FittedModel:
    """The stored model of the break depth."""
    return _season_model(spark, folder, DEPTH, depth_tuned, depth_rows, design)


def direction_out_of_time(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Scored:
    """Chosen direction booster refitted on weeks 1-7, scored on weeks 8-9."""
    def go():
        rows = direction_rows(spark, folder).where((F.col("period") == "test") & F.col("direction_break").isin("inside", "outside"))
        pred = _keep(spark, "direction-oot", folder, direction_model(spark, folder, design).score(rows, KEY + ["direction_break"]))
        return reported(spark, "direction-oot", Scored(pred, report_binary(pred)))
    return remember(spark, f"direction-oot-{design}", folder, go)


def depth_holdout(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Scored:
    """Chosen depth booster refitted on the split's training part, scored on its hold-out."""
    def go():
        tuned = depth_tuned(spark, folder, design)
        rows = depth_split_rows(spark, folder, design.seed)
        pred = _keep(spark, "depth-holdout", folder, _refit(
            spark, DEPTH, tuned, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
            design.seed))
        return reported(spark, "depth-holdout", Scored(pred, _report_regression(pred)))
    return remember(spark, f"depth-holdout-{design}", folder, go)


def depth_out_of_time(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Scored:
    """Chosen depth booster refitted on weeks 1-7, scored on weeks 8-9."""
    def go():
        rows = depth_rows(spark, folder).where(F.col("period") == "test")
        pred = _keep(spark, "depth-oot", folder, depth_model(spark, folder, design).score(rows, KEY + ["start_break_play"]))
        return reported(spark, "depth-oot", Scored(pred, _report_regression(pred)))
    return remember(spark, f"depth-oot-{design}", folder, go)


def direction4_holdout(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> Scored:
    """Chosen four-class booster refitted on its training part, scored on its hold-out."""
    def go():
        tuned = direction4_tuned(spark, folder, design)
        rows = direction4_split_rows(spark, folder, design.seed)
        pred = _keep(spark, "direction4-holdout", folder, _refit(
            spark, DIRECTION_4, tuned, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
            design.seed))
        probs = {c: f"prob_{c}" for c in DIRECTION_4.classes}
        r = metrics.hand_till_auc(pred, "direction_break", probs).first()
        return reported(spark, "direction4-holdout", Scored(pred, {"auc": r["auc"] if r else None}))
    return remember(spark, f"direction4-holdout-{design}", folder, go)


def direction_holdout_job(spark, folder) -> DataFrame:
    """Hold-out rows with their label and predicted probability of an inside break."""
    return direction_holdout(spark, folder).predictions.select(*KEY, "direction_break", "prob_inside")


def direction_out_of_time_job(spark, folder) -> DataFrame:
    """Weeks 8-9 rows with their label and predicted probability of an inside break."""
    return direction_out_of_time(spark, folder).predictions.select(*KEY, "direction_break", "prob_inside")


def depth_holdout_job(spark, folder) -> DataFrame:
    """Hold-out rows with their break depth and predicted depth."""
    return depth_holdout(spark, folder).predictions.select(*KEY, "start_break_play", "prediction")


def depth_out_of_time_job(spark, folder) -> DataFrame:
    """Weeks 8-9 rows with their break depth and predicted depth."""
    return depth_out_of_time(spark, folder).predictions.select(*KEY, "start_break_play", "prediction")


def direction4_job(spark, folder) -> DataFrame:
    """Hold-out rows with their label and the four class probabilities."""
    return direction4_holdout(spark, folder).predictions.select(
        *KEY, "direction_break", "prob_inside", "prob_outside", "prob_both", "prob_vert")


def with_predictions(rows: DataFrame, direction: models.FittedModel, depth: models.FittedModel) -> DataFrame:
    """Add prob_inside, predicted_direction and predicted_depth to feature rows; each row is scored by itself."""
    scored = depth.score(direction.score(rows, rows.columns), [*rows.columns, "prob_inside"])
    return scored.withColumnRenamed("prediction", "predicted_depth").withColumn(
        "predicted_direction", F.when(F.col("prob_inside") >= 0.5, "inside").when(F.col("prob_inside") < 0.5, "outside"))


def single_play_scoring(spark, folder, game_id: int | None = None, play_id: int | None = None,
                        design: TuningDesign = DEFAULT_DESIGN) -> DataFrame:
    """Score the slot receivers of one play with the stored direction and depth models of weeks 1-7."""
    feats = feature_table(spark, folder)
    if game_id is None:  # the play with the most labelled receivers
        most = feats.groupBy("gameId", "playId").count().orderBy(F.desc("count"), "gameId", "playId").first()
        game_id, play_id = most[:2] if most else (-1, -1)
    feats = feats.where((F.col("gameId") == game_id) & (F.col("playId") == play_id))
    return with_predictions(feats, direction_model(spark, folder, design), depth_model(spark, folder, design)).select(
        *KEY, "direction_break", "start_break_play", "prob_inside", "predicted_direction", "predicted_depth")


def new_week_scores(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> DataFrame:
    """Predicted break of every slot receiver of weeks 8-9, from what is known at the snap.

    Uses the stored models of weeks 1-7.  Predictions are NULL where those weeks held too few
    routes to fit a model.
    """
    rows = feature_build(spark, folder).snap_features.where(F.col("week").between(*TEST_WEEKS))
    direction, depth = direction_model(spark, folder, design), depth_model(spark, folder, design)
    scored = with_predictions(rows, direction, depth)
    given = lambda model, column: F.col(column) if model.model is not None else F.lit(None).cast(scored.schema[column].dataType).alias(column)
    return scored.select(*KEY, F.col("week").cast("int").alias("week"), given(direction, "prob_inside"),
                         given(direction, "predicted_direction"), given(depth, "predicted_depth"))


def snap_prediction_texts(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> DataFrame:
    """Text block per slot receiver at the snap with the predicted direction and depth of the route."""
    rows = feature_build(spark, folder).features_full
    return display.snap_prediction_labels(with_predictions(rows, direction_model(spark, folder, design), depth_model(spark, folder, design)))


def candidate_ranking(spark, folder, design: TuningDesign = DEFAULT_DESIGN) -> DataFrame:
    """Tuning candidates of both tasks ranked by their mean resampled metric, best first."""
    d = direction_tuned(spark, folder, design).trials.select(
        F.lit("direction").alias("task"), "config", F.col("mean_auc").alias("metric"))
    r = depth_tuned(spark, folder, design).trials.select(
        F.lit("depth").alias("task"), "config", F.col("mean_rmse").alias("metric"))
    # Each task holds one row per config (the design size): bounded windows.
    d = d.withColumn("rank", F.row_number().over(Window.partitionBy("task").orderBy(
        F.desc_nulls_last("metric"), "config")))
    r = r.withColumn("rank", F.row_number().over(Window.partitionBy("task").orderBy(
        F.asc_nulls_last("metric"), "config")))
    return d.unionByName(r).select("task", "config", "metric", F.col("rank").cast("int").alias("rank"))
