"""Replay of a season: both models refitted before every week on the weeks so far."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.ml import metrics, models
from slotbreak.ml.models import DEFAULT_BOOST, DEPTH, DIRECTION, KEY, DesignMatrix
from slotbreak.operators.features import NOMINAL, NUMERIC
from slotbreak.plans import model_jobs
from slotbreak.session import new_work_folder

COLUMNS = ("gameId bigint, playId bigint, nflId bigint, week int, n_train bigint, direction_break string, "
           "start_break_play double, prob_inside double, predicted_depth double")
log = logging.getLogger(__name__)


def week_scores(rows: DataFrame, week: int, n_train: int, seed: int) -> DataFrame:
    """Rows of ``week`` scored by models that know earlier weeks only; the settings are fixed, not tuned."""
    # A fixed order, so that the models don't depend on how the rows are stored.
    train = rows.where(F.col("week") < week).orderBy(*KEY, *NUMERIC)
    matrix = DesignMatrix.learn(train, NOMINAL, NUMERIC)
    direction, depth = (models.fit(task, DEFAULT_BOOST, matrix, train, seed) for task in (DIRECTION, DEPTH))
    scored = model_jobs.with_predictions(rows.where(F.col("week") == week), direction, depth)
    prob = F.col("prob_inside") if all(direction.present) else F.lit(None).cast("double")
    return scored.select(*KEY, F.col("week").cast("int").alias("week"), F.lit(n_train).cast("bigint").alias("n_train"), "direction_break",
                         "start_break_play", prob.alias("prob_inside"), F.col("predicted_depth").cast("double").alias("predicted_depth"))


def week_errors(scored: DataFrame) -> DataFrame:
    """ROC AUC of the direction and RMSE of the depth for each week."""
    auc = metrics.binary_auc(scored, "prob_inside", "direction_break", "inside", ["week"]).select("week", "auc")
    rmse = metrics.regression_metrics(scored, "start_break_play", "predicted_depth", ["week"]).select("week", "rmse")
    return rmse.join(auc, "week", "left").select("week", "auc", "rmse")


def season_replayed(spark: SparkSession, folder: str, seed: int = 11042004, parallelism: int = 4) -> DataFrame:
    """Inside and outside routes of every week but the first, each scored before its week was known.

    The errors of each week are logged and stored as a table in the shared work folder.
    """
    rows = model_jobs.feature_table(spark, folder).where(F.col("direction_break").isin("inside", "outside") & F.col("week").isNotNull())
    counts = sorted((int(r["week"]), r["count"]) for r in rows.groupBy("week").count().collect())
    out = new_work_folder(spark, "season-replay")

    def job(i: int):
        week, n_train = counts[i][0], sum(n for _, n in counts[:i])
        return lambda: week_scores(rows, week, n_train, seed).write.parquet(f"{out}/scores/part={week}")

    if len(counts) < 2:
        return spark.createDataFrame([], COLUMNS)
    models.run_fits([job(i) for i in range(1, len(counts))], parallelism)
    scored = spark.read.schema(COLUMNS).parquet(f"{out}/scores/part=*")
    week_errors(scored).write.parquet(f"{out}/errors")
    for r in spark.read.parquet(f"{out}/errors").orderBy("week").collect():
        log.warning("week %s: auc %s, rmse %s", r.week, r.auc, r.rmse)
    return scored
