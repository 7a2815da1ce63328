"""Distance between each slot receiver and the man defender at the snap, the break and the throw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.operators.motion import ENTITY

PLAY = ["gameId", "playId"]
MOMENTS = ("snap", "break", "throw")


def slot_separation(tracking: DataFrame, covered: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per slot receiver with a defender: the frames of the three moments and the yards between the two.

    ``covered`` has a defender_nflId per receiver, ``labels`` the route direction and the frame of its break.
    A separation is NULL if the moment is missing or either player has no position on its frame. The few
    receivers and defenders are joined to tracking first; positions then meet in one aggregate per receiver,
    which repeated rows don't change.
    """
    pairs = covered.where(F.col("defender_nflId").isNotNull()).select(*ENTITY, "defender_nflId").distinct()
    snaps = tracking.where(F.col("frameType") == "SNAP").groupBy(*ENTITY).agg(F.max("frameId").alias("snap_frame"))
    throws = tracking.where(F.col("event") == "pass_forward").groupBy(*PLAY).agg(F.min("frameId").alias("throw_frame"))
    timed = (pairs.join(snaps, ENTITY, "left").join(throws, PLAY, "left")
             .join(labels.select(*ENTITY, "direction_break", "break_frame"), ENTITY, "left"))
    players = timed.withColumn("player", F.explode(F.array("nflId", "defender_nflId")))
    spots = tracking.select(*PLAY, F.col("nflId").alias("player"), "frameId", "x", "y")
    placed = players.join(spots, [*PLAY, "player"], "left")

    def gap(moment: str):
        def spot(player: str, axis: str):
            return F.max(F.when((F.col("player") == F.col(player)) & (F.col("frameId") == F.col(f"{moment}_frame")), F.col(axis)))
        return F.hypot(*[spot("nflId", axis) - spot("defender_nflId", axis) for axis in ("x", "y")]).alias(f"sep_{moment}")

    return placed.groupBy(*ENTITY, "defender_nflId", "direction_break", "break_frame", "throw_frame").agg(*map(gap, MOMENTS))
