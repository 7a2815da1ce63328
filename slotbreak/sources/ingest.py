"""Ingest raw tracking into a week-partitioned table.

Rows are rebalanced by week before the write, so each week is written by a few
evenly sized tasks (adaptive execution splits a large week) instead of every task
writing a small file into every week; within a file rows are sorted by play and
frame, which keeps Parquet min/max statistics selective for single-play reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.schemas import TRACKING, TRACKING_MEASURES
from slotbreak.sources.tables import nan_to_null, read_with_schema


def tracking_with_week(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Tracking rows (NaN measures as NULL) with the week of their game; NULL week if the game is unknown."""
    weeks = games.select("gameId", "week").dropDuplicates(["gameId"])
    cols = [f.name for f in TRACKING.fields]
    return nan_to_null(tracking.select(*cols), TRACKING_MEASURES).join(weeks, ["gameId"], "left").select(*cols, "week")


def write_week_partitioned(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", "week")
     # The write sorts by week; sorted so already, the rows keep the order of the plays.
     .sortWithinPartitions("week", "gameId", "playId", "nflId", "frameId")
     .write.mode("errorifexists").partitionBy("week").parquet(path))


def ingest_tracking(spark: SparkSession, tracking_path: str, games: DataFrame, out_path: str) -> DataFrame:
    """Read tracking with its declared schema, attach the week, store by week and read it back."""
    raw = read_with_schema(spark, tracking_path, TRACKING)
    write_week_partitioned(tracking_with_week(raw, games), out_path)
    cols = [f.name for f in TRACKING.fields]
    return spark.read.parquet(out_path).select(*cols, F.col("week").cast("int").alias("week"))
