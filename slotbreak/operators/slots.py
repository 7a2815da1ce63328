"""Slot receivers at the snap.

A slot is an offensive player who, on the rows of the ``ball_snap`` event, lines up
strictly inside the formation's lateral extent (which includes the ball), runs a
route, stands more than 5 yards laterally from the ball and no more than 3 yards
behind the line of scrimmage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.functions import field
from slotbreak.operators.motion import FRAME_KEY, normalize_direction
from slotbreak.operators.roles import ROLE_KEY, distinct_roles

SNAP_EVENT = "ball_snap"
BALL_CLUB = "football"
# A slot must be farther than this from the ball laterally, and may stand at most
# this far behind the line of scrimmage.
BALL_CLEARANCE = 5.0
MAX_DEPTH_BEHIND_LINE = 3.0


def snap_event_rows(tracking: DataFrame, scope: DataFrame) -> DataFrame:
    """Distinct, normalised ``ball_snap`` rows of the offence and the ball of in-scope plays.

    The event filter reaches the Parquet scan, so only a small share of tracking is read.
    """
    # One exchange by play serves both the de-duplication (its key contains the play)
    # and the per-play formation window that follows.
    rows = (tracking.where(F.col("event") == SNAP_EVENT)
            .select(*FRAME_KEY, "displayName", "club", "playDirection", "x", "y")
            .repartition("gameId", "playId")
            .dropDuplicates(FRAME_KEY))
    rows = normalize_direction(rows)
    ctx = scope.select("gameId", "playId", "possessionTeam", "absoluteYardlineNumber", "timeInTackleBox")
    return (rows.join(ctx, ["gameId", "playId"], "inner")
            .where((F.col("club") == F.col("possessionTeam")) | (F.col("club") == BALL_CLUB)))


def formation_extent(snap_rows: DataFrame) -> DataFrame:
    """Per play: lateral extent of offence and ball, and the ball's position (NULL without a ball row)."""
    return snap_rows.groupBy("gameId", "playId").agg(
        F.min("x").alias("left"), F.max("x").alias("right"),
        F.max(F.when(F.col("club") == BALL_CLUB, F.col("x"))).alias("ball_x"))


def with_formation_extent(snap_rows: DataFrame) -> DataFrame:
    """Snap rows with the formation extent of their play."""
    w = Window.partitionBy("gameId", "playId")
    return snap_rows.withColumns({
        "left": F.min("x").over(w),
        "right": F.max("x").over(w),
        # With no ball row the ball counts as minus infinity, so no player is too close to it.
        "ball_x": F.coalesce(F.max(F.when(F.col("club") == BALL_CLUB, F.col("x"))).over(w),
                             F.lit(float("-inf"))),
    })


def slots_among(rows: DataFrame) -> DataFrame:
    """The slot receivers among rows with formation extent and route flag, with their distances."""
    yl = field.normalized_yardline(F.col("absoluteYardlineNumber"), F.col("playDirection"))
    x, bx = F.col("x"), F.col("ball_x")
    cond = ((F.col("left") < x) & (x < F.col("right"))
            & (F.col("wasRunningRoute") == F.lit(True))
            & ((x < bx - BALL_CLEARANCE) | (x > bx + BALL_CLEARANCE))
            & ~(F.col("yl") - F.col("y") > MAX_DEPTH_BEHIND_LINE))
    return (rows.withColumn("yl", yl).where(cond)
            .withColumns({
                "dist_football": F.abs(x - bx),
                "dist_outside": F.least(F.abs(x - F.col("left")), F.abs(x - F.col("right"))),
            }))


def detect_slots_full(tracking: DataFrame, scope: DataFrame, player_play: DataFrame) -> DataFrame:
    """Slot rows with the working columns later steps need (yl, frameId, play context)."""
    roles = distinct_roles(player_play).select(*ROLE_KEY, "wasRunningRoute")
    return slots_among(with_formation_extent(snap_event_rows(tracking, scope)).join(roles, ROLE_KEY, "left"))


SLOT_COLUMNS = ["gameId", "playId", "nflId", "club", "x", "y", "dist_football", "dist_outside"]


def detect_slots(tracking: DataFrame, scope: DataFrame, player_play: DataFrame) -> DataFrame:
    """One row per slot receiver and ``ball_snap`` row of an in-scope play."""
    return detect_slots_full(tracking, scope, player_play).select(*SLOT_COLUMNS)


def snap_formation_extent(tracking: DataFrame, scope: DataFrame) -> DataFrame:
    """Per in-scope play with ``ball_snap`` rows: left, right and ball_x."""
    return formation_extent(snap_event_rows(tracking, scope))
